"""Each stage of the corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from corpus_pipeline import drop_site_boilerplate, keep_good_text, keep_one_of_similar, pack_sequences
from corpus_support import WORDS, documents, edited_copies, sentence, tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _words string, _quality string"


def rows(spark, texts):
    """Documents with columns that a stage might name its own ones after."""
    return spark.createDataFrame([(i, t, "xx", "s", len(t or ""), "mine", "mine") for i, t in texts], SCHEMA)


def test_good_text_stays_and_other_columns_survive(spark):
    rng = random.Random(1)
    common = [sentence(rng, 1) for _ in range(10)]
    good = [" ".join(rng.choice([rng.choice(common), rng.choice(WORDS)]) for _ in range(200)) + "." for _ in range(60)]
    bad = [None, "", "short text", "buy now " * 100, "$$ %% ## " * 100]
    docs = rows(spark, enumerate([*good, *bad]))
    kept = keep_good_text(spark, docs, "")
    assert kept.columns == docs.columns
    found = kept.collect()
    assert {r.doc_id for r in found} == set(range(60)) and {r["_words"] for r in found} == {"mine"}
    assert keep_good_text(spark, docs.limit(0), "").count() == 0


def test_a_language_of_few_documents_is_judged_like_one_of_many(spark):
    """Clean texts stay whether their language has one, 19 or 20 documents."""
    rng = random.Random(2)
    texts = [(lang, sentence(rng, 150)) for lang, n in (("aa", 1), ("bb", 19), ("cc", 20), ("dd", 60)) for _ in range(n)]
    docs = rows(spark, enumerate(t for _, t in texts)).drop("lang").join(
        spark.createDataFrame([(i, lang) for i, (lang, _) in enumerate(texts)], "doc_id long, lang string"), "doc_id"
    )
    assert keep_good_text(spark, docs, "").count() == 100


def test_boilerplate_goes_and_lengths_follow(spark):
    rng = random.Random(3)
    docs = rows(spark, [(i, f"Home | Shop | Contact\n{sentence(rng, 30)}") for i in range(12)])
    cleaned = drop_site_boilerplate(spark, docs, "")
    assert cleaned.columns == docs.columns
    assert all("Home" not in r.text and r.n_chars == len(r.text) for r in cleaned.collect())


def test_one_of_each_group_stays_also_where_ids_repeat(spark):
    """Ids 3 and 5 have nearly the same text; id 5 has a second text, and one near copy has no id."""
    base, other = edited_copies(random.Random(4), (200,))[:3:2], sentence(random.Random(5), 200)
    texts = [(5, base[0]), (3, base[1]), (5, other), (5, other), (None, base[0] + " end"), (7, None), (8, "")]
    docs = rows(spark, texts)
    kept = keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == sorted([(3, base[1]), (5, other), (7, ""), (8, "")])


def test_packed_sequences_hold_all_documents(spark):
    tokenizer("byte_bpe_50k.tiktoken")
    docs = documents(spark, [sentence(random.Random(i), 200) for i in range(20)])
    pieces = pack_sequences(spark, docs, "")
    lengths = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens"))
    assert lengths.count() == 20 and pieces.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048
    assert lengths.where("n <> tokens AND doc_id <> 19").count() == 0
