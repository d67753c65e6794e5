"""Language of whole texts: first the language family, then the language within it.

Texts become shares of hashed character trigrams.  Linear support vector
machines separate each pair of families, and each pair of languages within a
family, so closely related languages are told apart by a model that saw only
them.  A profile of each language tells how unusual a text is for it, so text in
a language that was not learned gets a low confidence.  Fitting uses a bounded
sample of labelled rows; prediction reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from caddie.llm.batches import by_bytes
from caddie.llm.expressions import free_name
from caddie.session import new_work_dir

UNKNOWN = "und"
# Families of common language codes; any other code is a family of its own.
FAMILIES = {
    "da": "germanic", "de": "germanic", "en": "germanic", "nl": "germanic", "no": "germanic", "sv": "germanic",
    "ca": "romance", "es": "romance", "fr": "romance", "it": "romance", "pt": "romance", "ro": "romance",
    "cs": "slavic", "pl": "slavic", "ru": "slavic", "sk": "slavic", "uk": "slavic",
}
_BUCKETS = 2**14
# Share of a profile that is spread over all buckets, so that no trigram is impossible.
_UNSEEN = 0.05
# A text is judged as if it had so many more, typical trigrams: a few odd words say little in a short one.
_PRIOR_TRIGRAMS = 50
# Letters of the basic plane as themselves, letters beyond it as one shared code, everything else as 0.
_LETTERS = np.array([min(c, 0x10000) if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint32)


def trigram_counts(text: str) -> np.ndarray:
    """How often each bucket's trigrams occur; all zero for a text without a letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate((_LETTERS[codes], np.zeros(2, np.uint32)))
    codes = codes[(codes != 0) | (np.roll(codes, 1) != 0)]  # one gap after each word
    codes = np.concatenate((np.zeros(1, np.uint32), codes))  # and one before the first
    if len(codes) < 3:
        return np.zeros(_BUCKETS, np.int64)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA6B) ^ codes[2:] * np.uint32(0xC2B2AE35)
    return np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(18), minlength=_BUCKETS)


@dataclass(frozen=True)
class Profile:
    """How surprising each bucket's trigrams are in a language, in bits.

    ``typical`` is the mean surprise of its usual texts, ``limit`` how far above
    it a text may be and still be taken for the language.
    """

    bits: np.ndarray
    typical: float
    limit: float

    def confidence(self, counts: np.ndarray) -> float:
        """From 0 to 1, and 0.5 at the limit."""
        total = counts.sum()
        excess = (counts @ self.bits - total * self.typical) / (total + _PRIOR_TRIGRAMS)
        return _logistic(1 - excess / self.limit)


def _logistic(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(3 * margin, -30, 30))))


@dataclass(frozen=True)
class LanguageModel:
    """Languages by family, and a weight row (bias last) for each pair of families or of sister languages.

    A positive score speaks for the first of a pair.  ``profiles`` has one entry per language.
    """

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    profiles: dict[str, Profile]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of ``text`` and a confidence from 0 to 1; ``und`` and 0 without a letter or a model.

        Below 0.5 the text is unlike those of every learned language.
        """
        counts = trigram_counts(text or "")
        total = counts.sum()
        if not total or not self.families:
            return UNKNOWN, 0.0
        scores = dict(zip(self.pairs, self.weights[:, :-1] @ np.sqrt(counts / total) + self.weights[:, -1], strict=True))
        family, sure = self._winner([*self.families], scores)
        language, sure_within = self._winner(self.families[family], scores)
        code = language.removeprefix("language:")
        return code, min(sure, sure_within, self.profiles[code].confidence(counts))

    @staticmethod
    def _winner(names: list[str], scores: dict[tuple[str, str], float]) -> tuple[str, float]:
        """Who wins most of its pairs, and how surely it wins the closest of them."""
        margins = {n: [scores[p] if p[0] == n else -scores[p] for p in combinations(names, 2) if n in p] for n in names}
        best = max(names, key=lambda n: (sum(m > 0 for m in margins[n]), min(margins[n], default=0.0)))
        return best, _logistic(min(margins[best], default=3.0))


def learn_languages(
    labelled: DataFrame, text: str = "text", language: str = "lang", rows_per_language: int = 1500, seed: int = 7
) -> LanguageModel:
    """Fit the machines on about ``rows_per_language`` random rows of each language.

    Rows without a language or a letter are ignored, and so are rows too unusual
    for their own label.  Without any, the model knows no language and predicts
    ``und``.
    """
    rows = labelled.select(F.col(f"`{language}`").alias("lang"), F.col(f"`{text}`").alias("text")).where(
        "lang IS NOT NULL AND text IS NOT NULL"
    )
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    families: dict[str, list[str]] = {}
    for code in sorted(counts):
        families.setdefault(FAMILIES.get(code, code), []).append(f"language:{code}")
    spark = labelled.sparkSession
    path = new_work_dir(spark, "language-sample")
    sample = rows.sampleBy("lang", {c: min(1.0, rows_per_language / n) for c, n in counts.items()}, seed)
    text_features(sample).write.parquet(path)
    profiles, measured, fits = _learn_profiles(spark.read.parquet(path).coalesce(4))
    families = {f: known for f, names in families.items() if (known := [n for n in names if n.removeprefix("language:") in profiles])}
    rows = measured.where(fits).select("lang", "features").cache()
    pairs, weights = [], []
    for names in [[*families], *families.values()]:
        for a, b in combinations(names, 2):
            members = [[x.removeprefix("language:") for x in families.get(n, [n])] for n in (a, b)]
            both = rows.where(F.col("lang").isin(members[0] + members[1]))
            target = F.col("lang").isin(members[0]).cast("double").alias("label")
            fitted = LinearSVC(maxIter=25, regParam=1e-4, standardization=False).fit(both.select(target, "features"))
            pairs.append((a, b))
            weights.append(np.append(fitted.coefficients.toArray(), fitted.intercept))
    rows.unpersist()
    measured.unpersist()
    return LanguageModel(families, pairs, np.array(weights, np.float64).reshape(len(pairs), _BUCKETS + 1), profiles)


def text_features(rows: DataFrame) -> DataFrame:
    """``lang``, ``features`` and ``size`` of all ``rows`` (``lang``, ``text``) that have a letter."""
    schema = StructType([StructField("features", VectorUDT()), StructField("size", LongType())])
    # Called deterministic, it would run twice for each text: once more for the condition, in a process of its own.
    features = F.udf(_features, schema).asNondeterministic()
    return rows.select("lang", features("text").alias("f")).select("lang", "f.*").where("size > 0")


def _features(text: str):
    counts = trigram_counts(text)
    at = np.flatnonzero(counts)
    return Vectors.sparse(_BUCKETS, at, np.sqrt(counts[at] / max(counts.sum(), 1))), int(counts.sum())


def _surprise(shares: np.ndarray, texts: int) -> np.ndarray:
    """Bits per bucket, from the summed trigram shares of ``texts`` texts."""
    return -np.log2((1 - _UNSEEN) * np.maximum(shares, 0) / max(texts, 1) + _UNSEEN / _BUCKETS)


def _learn_profiles(rows: DataFrame) -> tuple[dict[str, Profile], DataFrame, Column]:
    """A profile of each language, the cached rows, and whether a row is usual enough for its label.

    Every text is held against a profile of the others of its language.  The
    limit lies two thirds of the way to the texts of the nearest other language,
    so that a text half in each stays below it, or further where the language's
    own texts vary more than that.
    """

    # Features are roots of shares, so the squares of their norm by bucket are the summed shares.
    summary = Summarizer.metrics("count", "normL2").summary(F.col("features")).alias("s")
    sums = {r["lang"]: (r["s"]["count"], np.square(r["s"]["normL2"].toArray())) for r in rows.groupBy("lang").agg(summary).collect()}
    codes = sorted(sums)
    bits = {c: _surprise(sums[c][1], sums[c][0]) for c in codes}

    def against_all(lang: str, features) -> list[float]:
        at, share = features.indices, np.square(features.values)
        n, shares = sums[lang]
        return [float(share @ (_surprise(shares[at] - share, n - 1) if c == lang else bits[c][at])) for c in codes]

    measured = rows.withColumn("bits", F.udf(against_all, "array<double>")("lang", "features")).cache()
    found: dict[str, list[tuple[int, list[float]]]] = {c: [] for c in codes}
    for r in measured.select("lang", "size", "bits").collect():
        found[r["lang"]].append((r["size"], r["bits"]))
    profiles, fits = {}, F.lit(False)
    for i, code in enumerate(codes):
        typical = float(np.median([b[i] for _, b in found[code]]))
        excess = lambda c: [(b[i] - typical) * n / (n + _PRIOR_TRIGRAMS) for n, b in found[c]]
        nearest = min((float(np.median(excess(c))) for c in codes if c != code), default=0.0)
        limit = max(nearest * 2 / 3, 4 * float(np.quantile(excess(code), 0.9)), 1.0)
        profiles[code] = Profile(bits[code], typical, limit)
        own = (F.col("bits")[i] - typical) * F.col("size") / (F.col("size") + _PRIOR_TRIGRAMS)
        fits = fits | ((F.col("lang") == code) & (own <= limit))
    return profiles, measured, fits


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang_pred", score: str = "score"
) -> DataFrame:
    """``docs`` with the predicted language and its confidence; rows are judged one by one."""
    rest = docs.drop(language, score)
    body = free_name(rest, "_body")
    own = rest.withColumn(body, F.col(f"`{text}`"))
    at = len(own.columns) - 1
    schema = rest.withColumn(language, F.lit("")).withColumn(score, F.lit(0.0)).schema
    for name in (language, score):
        schema[name].nullable = True

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, at):
            found = [model.predict(t) for t in batch.column(at).to_pylist()]
            new = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], *new], schema.names)

    return own.mapInArrow(identify, schema)
