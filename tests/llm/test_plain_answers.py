"""Corpus operators on whole tables with odd rows, against answers worked out in plain Python."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from caddie.llm.chat_format import conversation_digests, format_conversations
from caddie.llm.line_dedup import drop_boilerplate
from caddie.llm.quality_rules import assess_quality
from caddie.llm.queries import archived_pages, document_languages
from caddie.llm.sharding import assign_shards
from corpus_support import words


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_archived_pages(spark, odd):
    pages = {r.page_id: (r.html or "").encode() for r in table(spark, odd, "pages").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    got = {r.page_id: tuple(r)[1:5] for r in archived_pages(spark, odd).collect()}
    for i, body in pages.items():
        origin = first[body] if len(body) >= 100 and first[body] != i else None
        assert got.pop(i) == (len(body), hashlib.sha256(body).hexdigest(), "revisit" if origin is not None else "response", origin)
    assert not got


def test_formatted_conversations(spark, odd):
    rows = table(spark, odd, "conversations")
    turns = defaultdict(list)
    for r in rows.collect():
        turns[r.conv_id].append((r.turn is not None, r.turn, r.role or "", r.text or ""))
    got = {r.conv_id: r for r in conversation_digests(format_conversations(rows)).collect()}
    assert set(got) == set(turns)
    for i, found in turns.items():
        found.sort()
        learned = "".join(text for *_, role, text in found if role == "assistant")
        expected = (len(found), digest("".join(f"{role}\n{text}\n" for *_, role, text in found)), len(learned), digest(learned))
        assert tuple(got[i])[1:5] == expected


def test_quality_counts(spark, odd):
    docs = table(spark, odd, "documents").select("doc_id", "text", "lang")
    for r in assess_quality(docs).collect():
        ws, seen, duplicates = words(r.text), set(), 0
        for line in (r.text or "").split("\n"):
            duplicates += bool(words(line)) and line in seen
            seen.add(line)
        windows = Counter(zip(ws, ws[1:], ws[2:]))
        repeated = {i + k for i, w in enumerate(zip(ws, ws[1:], ws[2:])) if windows[w] > 1 for k in range(3)}
        q = r.quality
        assert (q.n_words, q.word_chars, q.n_dup_lines, q.n_repeat_words) == (len(ws), sum(map(len, ws)), duplicates, len(repeated))
        assert q.n_symbols == sum(c in "#*$%&|<>" for c in r.text or "")
        assert q.base_failed == (len(ws) < 50 or 100 * len(repeated) > 50 * len(ws))


def test_boilerplate(spark, odd):
    docs = table(spark, odd, "documents").select("doc_id", "text", "source")
    rows = docs.collect()
    pages = defaultdict(set)
    for r in rows:
        if r.source is not None and r.text is not None:
            pages[r.source].add(r.text)
    common = {}
    for site, texts in pages.items():
        on = Counter(line for t in texts for line in {x.strip(" ") for x in t.split("\n")} - {""})
        common[site] = {line for line, n in on.items() if n >= 3 and n > 0.1 * len(texts)}
    got = {r.doc_id: r.text for r in drop_boilerplate(docs).collect()}
    for r in rows:
        lines = None if r.text is None else [x for x in r.text.split("\n") if x.strip(" ") not in common.get(r.source, ())]
        assert got[r.doc_id] == (None if lines is None else "\n".join(lines))
    assert any(common.values())


def test_shards_split_only_where_needed(spark, odd):
    """Every shard is the shortest hash prefix whose rows fit, also where a heavy key lies close to others."""
    docs = table(spark, odd, "documents").select("doc_id", F.octet_length("text").alias("size"))
    heavy = spark.range(40).select(F.lit(1).cast("long").alias("doc_id"), F.lit(9000).alias("size"))
    docs, limit = docs.unionByName(heavy), 100_000
    got = assign_shards(docs, "doc_id", F.col("size"), limit).select(F.xxhash64("doc_id").alias("hash"), "size", "shard").collect()
    bits = lambda h: f"{h % 2**64:064b}"
    held = Counter()
    for r in got:
        for n in range(65):
            held[bits(r.hash)[:n]] += r.size or 0
    shards = Counter()
    for r in got:
        whole = bits(r.hash)
        depth = next((n for n in range(65) if held[whole[:n]] <= limit), 64)
        assert r.shard.split("-")[0] == "s" + whole[:depth] and ("-" in r.shard) == (held[whole] > limit)
        shards[r.shard] += r.size or 0
    assert max(shards.values()) <= limit and len(shards) > 10


def test_languages_of_documents_held_out(spark, sf001):
    labels = table(spark, sf001, "documents").select("doc_id", "lang")
    found = document_languages(spark, sf001).where("held_out").join(labels.where("lang IS NOT NULL"), "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.98 and n > 200
