"""Corpus operators against brute force, exact round trips and held-out texts, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caddie.llm.chat_format import conversation_digests, format_conversations, read_turns
from caddie.llm.jaccard_join import similar_groups
from caddie.llm.language_id import identify_languages, learn_languages, text_features, trigram_counts
from caddie.llm.line_dedup import drop_boilerplate
from caddie.llm.packing import pack_documents
from caddie.llm.quality_rules import assess_quality
from caddie.llm.sentencepiece_codec import decode_ids, encode_texts
from caddie.llm.set_links import _able_pairs
from caddie.llm.sharding import assign_shards, write_shards
from caddie.llm.topk_search import quantised, top_k
from caddie.llm.warc import archive_records, register_warc
from corpus_pipeline import keep_known_languages
from corpus_support import ODD_TEXTS, documents, edited_copies, sentence, tokenizer, word_groups

def test_similar_groups_equal_brute_force(spark):
    texts = [*ODD_TEXTS, *edited_copies(random.Random(3), (4, 30, 120))]
    docs = documents(spark, texts)
    want = {(i, *found) for i, found in word_groups(texts, 5, 75).items()}
    got = similar_groups(docs).collect()
    assert len(got) == len(texts) + 1
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == want
    assert similar_groups(docs.limit(0)).count() == 0


def test_nodes_that_share_many_tokens_are_paired_once(spark):
    signed = "long, size long, bits array<long>, wide array<long>"
    nodes = spark.createDataFrame([(n, 50, [7] * 16, None) for n in (1, 2, 3)], f"node {signed}")
    rows = [(t, n, n, 3) for t in range(40) for n in (1, 2, 3)]
    apart = spark.createDataFrame(rows, "token long, node long, component long, main long")
    assert sorted(map(tuple, _able_pairs(apart, nodes, 75).collect())) == [(1, 2), (1, 3), (2, 3)]


def test_piece_ids_equal_the_library(spark):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*ODD_TEXTS, "The quick  brown\nfox's 1,234.50 €"]
    for r in decode_ids(encode_texts(documents(spark, texts), path), path).collect():
        ids = library.encode(r.text or "")
        assert (r.piece_ids, r.decoded) == (ids, library.decode(ids))


def test_packing_holds_every_token_once(spark):
    import numpy as np
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    texts = [*ODD_TEXTS, *(sentence(random.Random(i), 40 * i) for i in range(30))]
    rows = pack_documents(documents(spark, texts).coalesce(1), tokenizer("byte_bpe_50k.tiktoken"), capacity=256).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.tokens, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        copies = 2 if i == len(texts) - 1 else 1
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        found = Counter((start + k, x) for start, part in pieces[i] for k, x in enumerate(part))
        assert found == Counter({(k, x): copies for k, x in enumerate(ids)})
    for parts in sequences.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:], strict=False)) and parts[0][0] == 0
        assert sum(n for _, n in parts) <= 256
    assert len(sequences) * 256 - sum(r.length for r in rows) < 256


def test_search_equals_brute_force(spark):
    rng = random.Random(5)
    vectors = [[rng.gauss(0, 0.2) for _ in range(40)] for _ in range(300)]
    vectors[7] = vectors[8]
    odd = [(900, None), (901, [None] * 40), (902, [float("nan")] * 40), (None, vectors[0]), (903, [])]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<float>")
    whole = quantised(table, "vec_id", "embedding")
    known = {r.vec_id: r.vector for r in whole.collect()}
    assert sorted(known) == list(range(300))
    got = {}
    for r in top_k(whole.where("vec_id % 20 = 0"), whole, 5).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    for q in range(0, 300, 20):
        scores = sorted((-sum(a * b for a, b in zip(known[q], v, strict=True)), i) for i, v in known.items() if i != q)
        assert sorted(got[q]) == [(n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)]


def test_search_with_repeated_ids_finds_k_different_neighbours(spark):
    rng = random.Random(8)
    rows = [(i, [rng.randrange(-50, 50) for _ in range(20)]) for i in range(60)]
    rows += rows[:30] + [(i, [rng.randrange(-50, 50) for _ in range(20)]) for i in range(0, 60, 3)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {}
    for r in top_k(table.where("vec_id < 10"), table, 5).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    for q in range(10):
        best = {}
        for v in (v for i, v in rows if i == q):
            for i, w in rows:
                if i != q:
                    best[i] = max(best.get(i, -(10**9)), sum(a * b for a, b in zip(v, w, strict=True)))
        nearest = sorted(best.items(), key=lambda x: (-x[1], x[0]))[:5]
        assert sorted(got[q]) == [(n, i, s) for n, (i, s) in enumerate(nearest, 1)]


def test_chat_round_trip(spark):
    # Made-up turns that hold the template's own marks.
    texts = [r"\### user: </turn> ok", "<next>", "\\", "\\\\e", "", None, "plain", r"\h \p"]
    rows = [(1, i, ("user", "user", "assistant", None, "odd: role", "assistant", "assistant", "user")[i], t) for i, t in enumerate(texts)]
    table = spark.createDataFrame([*reversed(rows), (2, None, "assistant", "hi")], "conv_id long, turn long, role string, text string")
    formatted = format_conversations(table)
    turns = formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns")).where("conv_id = 1").first().turns
    assert [(t.role, t.text) for t in turns] == [(r or "", t or "") for _, _, r, t in rows]
    digests = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    learned = "\\plain"
    assert digests[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest() and digests[1].n_turns == 8
    assert digests[2].loss_chars == 2


def test_archive_round_trip_and_filters(spark, tmp_path):
    register_warc(spark)
    long = "<p>é</p>" * 50
    rows = [(3, "http://a.test/\r\nx", long), (1, None, long), (2, "http://b.test/", "short"), (4, "http://b.test/2", "short"), (5, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = str(tmp_path / "archive")
    archive_records(pages).write.format("warc").mode("append").save(path)
    back = {r.record_id: r for r in spark.read.format("warc").load(path).collect()}
    assert {k: r.record_type for k, r in back.items()} == {
        f"<urn:page:{i}>": "revisit" if i == 3 else "response" for i in range(1, 6)
    }
    assert back["<urn:page:1>"].payload.decode() == long and back["<urn:page:5>"].payload == b""
    assert back["<urn:page:3>"].refers_to == "<urn:page:1>" and back["<urn:page:3>"].payload_length == len(long.encode())
    headers = spark.read.format("warc").schema("record_id string, record_type string").load(path)
    assert headers.where("record_type = 'revisit'").count() == 1


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(2)
    prose = [" ".join(rng.choice(["the", "of", "and", "in", *sentence(rng, 6).split()]) for _ in range(200)) for _ in range(20)]
    texts = [*ODD_TEXTS, *prose, "### $$$ %%% " * 100, "a b c a b c\na b c a b c\n" + sentence(rng, 60), None]
    docs = documents(spark, texts).withColumn("lang", F.lit("en"))
    got = {r.doc_id: r.quality for r in assess_quality(docs).collect()}
    start = len(ODD_TEXTS)
    assert all(got[i].kept for i in range(start, start + 20))
    assert not got[start + 20].kept and got[start + 20].n_symbols == 900
    assert (got[start + 21].n_words, got[start + 21].n_repeat_words, got[start + 21].n_dup_lines) == (72, 12, 1)
    assert got[0].base_failed and got[0].n_words == 0


def test_good_text_of_any_language_is_kept(spark):
    # Made-up prose: a language with its own common words, one with too few documents for a reference, and no language.
    rng = random.Random(6)
    prose = lambda common: " ".join(rng.choice([*common, *sentence(rng, 4).split()]) for _ in range(400))
    rows = [(prose(["the", "of", "and", "in"]), "en") for _ in range(30)] + [(prose(["ja", "on", "ei", "se"]), "fi") for _ in range(30)]
    rows += [(prose(["az", "és", "egy", "nem"]), "hu"), (prose(["ve", "bir", "bu", "da"]), None), (sentence(rng, 400), "en")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.quality.kept for r in assess_quality(docs).collect()}
    assert [i for i, kept in got.items() if not kept] == [len(rows) - 1]
    assert assess_quality(docs.withColumn("lang", F.lit(None).cast("string"))).where("NOT quality.kept").count() == 0


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(i, f"Menu\nown line {i}\n\n" + ("quote" if i == 1 else "text"), "big") for i in range(40)]
    rows = [(i, t.replace("text", f"text {i}"), s) for i, t, s in rows] + [(90 + i, f"Menu\n{i}", "small") for i in range(5)]
    rows += [(95 + i, f"Shared\n{i}" if i < 2 else f"{i}", "pair") for i in range(4)]
    rows += [(100, None, "big"), (101, "Menu", None), (102, "Menu", "big"), (102, "Menu", "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = drop_boilerplate(docs).collect()
    assert len(got) == len(rows)
    text = {r.doc_id: (r.text, r.n_dropped_lines) for r in got}
    assert text[1] == ("own line 1\n\nquote", 1) and text[90] == ("0", 1)
    assert text[95] == ("Shared\n0", 0)
    assert (text[100], text[101], text[102]) == ((None, 0), ("Menu", 0), ("", 1))


def test_shards_fit_their_limit(spark, tmp_path):
    rows = [(i, "x" * (i % 50), i) for i in range(2000)] + [(7, "y" * 40, 0)] * 200 + [(None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _hash int").repartition(4)
    written = write_shards(assign_shards(docs, "doc_id", F.length("text"), 2000), str(tmp_path / "shards"))
    assert written.count() == len(rows)
    held = {r.shard: r.n for r in written.groupBy("shard").agg(F.sum(F.length("text")).alias("n")).collect()}
    assert max(n or 0 for n in held.values()) <= 2000 and len(held) > 20


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    common = {"en": "the of and ing with wh th", "de": "der die sch ung ein ch", "fr": "les eau que ou été", "es": "los ción que ar ñ"}
    row = lambda code: (" ".join(rng.choice(common[code].split()) + rng.choice(["", "a", "e"]) for _ in range(60)), code)
    train = spark.createDataFrame([row(c) for c in common for _ in range(30)] + [(None, "en"), ("x", None)], "text string, lang string")
    model = learn_languages(train)
    test = spark.createDataFrame([row(c) for c in common for _ in range(10)] + [(None, "und"), ("12 !", "und")], "text string, lang string")
    assert identify_languages(test, model).where("lang_pred <> lang OR score < 0 OR score > 1").count() == 0
    assert {r.lang_pred for r in identify_languages(test, learn_languages(train.limit(0))).collect()} == {"und"}


def test_only_letters_make_trigrams():
    assert [int(trigram_counts(t).sum()) for t in ("", "12 !", "🤷🎉 🤷🎉🎉", "a", "7 a.", "𠀀", " ab  c")] == [0, 0, 0, 1, 1, 1, 4]


def test_unlearned_languages_go_and_wrong_labels_change(spark):
    # Made-up words of four known languages and of one that no row is labelled with.
    rng = random.Random(4)
    common = {"en": "the of and ing with wh th", "de": "der die sch ung ein ch", "fr": "les eau que ou été", "es": "los ción que ar ñ"}
    text = lambda parts: " ".join(rng.choice(parts.split()) + rng.choice(["", "a", "e"]) for _ in range(80))
    rows = [(text(common[c]), c, c) for c in common for _ in range(40)]
    rows += [(text(common["de"]), "en", "de"), (text(common["es"]), None, "es"), (text("kyll mää joki vuo tää"), None, None)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string, truth string")
    got = {r.doc_id: r.lang for r in keep_known_languages(spark, docs, "").collect()}
    assert got == {i: truth for i, (_, _, truth) in enumerate(rows) if truth}


def test_trigrams_are_counted_once(spark, capsys):
    text_features(spark.createDataFrame([("en", "some text")], "lang string, text string")).explain()
    assert capsys.readouterr().out.count("EvalPython") == 1
