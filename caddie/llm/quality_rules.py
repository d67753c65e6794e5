"""Document quality by how far its histograms lie from those of real text in its language.

A document is described by two histograms: its character classes (lower case,
upper case, digits, blanks, punctuation, symbols, the rest) and how often each
common word of a language occurs in it.  Common words are counted in the
documents themselves, and the references are the mean histograms of all
documents of each language.  A document is kept when its Jensen-Shannon distance
to the nearest reference is within the limits, and when it is long enough and
not mostly repeated phrases.  Where its language has no reference, words are not
judged.  Every measure is a Spark expression over one row: measuring neither
shuffles nor leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caddie.llm.expressions import free_name, let, with_spaces, words_of
from caddie.session import new_work_dir

# Characters counted as symbols, as the inside of a regular expression's character class.
SYMBOLS = "#*$%&|<>"
N_CLASSES = 7
# How many typical documents each language's character histogram is averaged with.
_TYPICAL_DOCUMENTS = 20


@dataclass(frozen=True)
class Limits:
    """When a document is rejected.

    ``min_words`` and ``max_repeated_percent`` are the base rules.  Character
    histograms are judged from ``min_chars`` characters on.  How often common
    words occur varies more the shorter a text is, so the distance allowed
    there is ``max_word_distance`` + ``word_spread`` / sqrt(number of words).
    A reference from few documents says little, so ``document_spread`` /
    sqrt(number of documents in the language) comes on top.  Distances lie
    between 0 and 1.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    min_chars: int = 200
    max_char_distance: float = 0.3
    max_word_distance: float = 0.06
    word_spread: float = 2.2
    document_spread: float = 0.3


@dataclass(frozen=True)
class References:
    """Common words by language, and mean histograms: character classes and common words (the last bin is every other word)."""

    common: dict[str, list[str]] = field(default_factory=dict)
    chars: dict[str, list[float]] = field(default_factory=dict)
    words: dict[str, list[float]] = field(default_factory=dict)
    documents: dict[str, int] = field(default_factory=dict)


# Bits that hold a window's place beside its hash; longer texts keep the two apart.
_PLACE_BITS = 17


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs more than once, the first included.

    Windows are sorted by hash, so equal ones become neighbours.
    """

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - s, F.lit(width))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def hashes(w: Column, entry) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - width)
        return F.sort_array(F.transform(starts, lambda i: entry(F.xxhash64(*(F.get(w, i + k) for k in range(width))), i)))

    def packed(entries: Column) -> Column:
        same = lambda x, i: F.shiftright(x.bitwiseXOR(F.get(entries, i)), _PLACE_BITS) == 0
        twice = F.filter(entries, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.transform(twice, lambda x: x.bitwiseAND(F.lit(2**_PLACE_BITS - 1)).cast("int"))

    def apart(entries: Column) -> Column:
        same = lambda x, i: x["hash"] == F.get(entries, i)["hash"]
        twice = F.filter(entries, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.transform(twice, lambda x: x["start"])

    def of_words(w: Column) -> Column:
        short = hashes(w, lambda h, i: F.shiftleft(h, _PLACE_BITS).bitwiseOR(i.cast("long")))
        long = hashes(w, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))
        starts = F.when(F.size(w) < 2**_PLACE_BITS, let(short, packed)).otherwise(let(long, apart))
        return F.when(F.size(w) < width, F.lit(0).cast("long")).otherwise(let(F.sort_array(starts), covered))

    return let(words, of_words)


def character_classes(text: Column, blanks: Column) -> Column:
    """Counts of blanks, lower-case letters, upper-case letters, digits, punctuation, symbols and other characters.

    ``blanks`` is the number of characters between words.  Plain letters, most
    of any text, go first; the later steps scan only what is left.
    """
    patterns = [r"[\p{Ll}\p{Lo}]+", r"\p{Lu}+", r"\p{N}+", r"[.,;:!?'\"()\-]+", f"[{SYMBOLS}]+"]

    def count(left: Column, rest: list[str]) -> Column:
        if not rest:
            return F.array(F.char_length(left))
        return let(
            F.regexp_replace(left, rest[0], ""),
            lambda after: F.concat(F.array(F.char_length(left) - F.char_length(after)), count(after, rest[1:])),
        )

    def counts(other: Column) -> Column:
        plain = F.char_length(text) - blanks - F.char_length(other)
        return F.concat(
            F.array(blanks),
            let(count(other, patterns), lambda c: F.concat(F.array(plain + F.get(c, F.lit(0))), F.slice(c, 2, len(patterns)))),
        )

    return let(F.regexp_replace(text, r"[a-zß-öø-ÿ\x20\x09-\x0D]+", ""), counts)


def learn_common_words(
    docs: DataFrame, text: str = "text", language: str = "lang", size: int = 10, limits: Limits = Limits()
) -> dict[str, list[str]]:
    """The ``size`` most common words of every language, by their mean share of a document.

    Every document weighs the same, so one that repeats a word a million times
    does not make it common, and a word has a letter.  Only documents long
    enough to be judged count.
    """
    lang = F.col(f"`{language}`")
    rows = docs.where(lang.isNotNull()).select(lang.alias("lang"), words_of(with_spaces(F.col(f"`{text}`"))).alias("words"))
    rows = rows.where(F.size("words") >= limits.min_words)
    # Whole numbers add up to the same sum in any order.
    weighed = rows.select("lang", F.floor(F.lit(1e9) / F.size("words")).alias("weight"), F.explode("words").alias("word"))
    order = Window.partitionBy("lang").orderBy(F.desc("weight"), "word")
    top = (
        weighed.groupBy("lang", "word")
        .agg(F.sum("weight").alias("weight"))
        .where(F.col("word").rlike(r"\p{L}"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= size)
        .collect()
    )
    return {code: sorted(r["word"] for r in top if r["lang"] == code) for code in sorted({r["lang"] for r in top})}


def _vocabulary(common: dict[str, list[str]]) -> list[str]:
    return sorted({w for words in common.values() for w in words})


def common_word_counts(words: Column, known: list[str]) -> Column:
    """How often each word of ``known`` occurs."""
    if not known:
        return F.array().cast("array<int>")
    return let(
        F.filter(words, lambda x: x.isin(known)),
        lambda hits: F.transform(F.array(*map(F.lit, known)), lambda c: F.size(hits) - F.size(F.array_remove(hits, c))),
    )


def _word_histogram(measures: Column, common: dict[str, list[str]], code: str) -> Column:
    """Counts of the common words of language ``code``, and of all other words."""
    place = {w: i for i, w in enumerate(_vocabulary(common))}
    counts = [F.get(measures["common"], F.lit(place[w])) for w in common[code]]
    return F.array(*counts, (measures["n_words"] - sum(counts[1:], counts[0])).cast("int"))


def _shares(counts: Column) -> Column:
    return let(
        counts,
        lambda c: let(
            F.greatest(F.aggregate(c, F.lit(0).cast("double"), lambda a, b: a + b), F.lit(1.0)),
            lambda total: F.transform(c, lambda x: x / total),
        ),
    )


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two histograms of equal length that sum to 1."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))
    terms = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def measure_text(docs: DataFrame, common: dict[str, list[str]], text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into``: word, symbol and repetition counts and both histograms of each row."""
    names = {stem: free_name(docs, f"_{stem}") for stem in ("spaced", "words", "blanks")}
    spaced, words, blanks = (F.col(name) for name in names.values())
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    prepared = (
        docs.withColumn(names["spaced"], with_spaces(F.col(f"`{text}`")))
        .withColumn(names["words"], words_of(spaced))
        .withColumn(names["blanks"], F.char_length(spaced) - F.char_length(F.replace(spaced, F.lit(" "), F.lit(""))))
    )
    classes = character_classes(body, blanks)
    measures = F.struct(
        F.size(words).cast("long").alias("n_words"),
        (F.char_length(body) - blanks).cast("long").alias("word_chars"),
        (F.char_length(body) - F.char_length(F.regexp_replace(body, f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(words).alias("n_repeat_words"),
        classes.alias("classes"),
        common_word_counts(words, _vocabulary(common)).alias("common"),
    )
    return prepared.withColumn(into, measures).drop(*names.values())


def learn_references(
    measured: DataFrame,
    common: dict[str, list[str]],
    language: str = "lang",
    measures: str = "quality",
    limits: Limits = Limits(),
) -> References:
    """Mean histograms of all measured documents of each language that are long enough to be judged.

    Documents without a language, or in one that has no list of common words,
    take no part.  What reaches the driver is one number per language and bin.
    """
    languages, m = sorted(common), F.col(measures)
    if not languages:
        return References()
    rows = measured.where(F.col(f"`{language}`").isin(languages) & (m["n_words"] >= limits.min_words)).select(
        F.col(f"`{language}`").alias("lang"), m.alias("m")
    )
    counts = F.coalesce(*(F.when(F.col("lang") == code, _word_histogram(F.col("m"), common, code)) for code in languages))
    means = (
        rows.select("lang", F.posexplode(F.concat(_shares(F.col("m")["classes"]), _shares(counts))).alias("bin", "share"))
        .groupBy("lang", "bin")
        .agg(F.avg("share").alias("share"), F.count("*").alias("documents"))
        .collect()
    )
    found: dict[str, dict[int, float]] = {}
    for r in means:
        found.setdefault(r["lang"], {})[r["bin"]] = r["share"]
    whole = {code: [shares[i] for i in sorted(shares)] for code, shares in sorted(found.items())}
    n = {r["lang"]: r["documents"] for r in means}
    # A language of few documents is taken to be written much like all others.
    typical = [sum(n[c] * v[i] for c, v in whole.items()) / max(sum(n.values()), 1) for i in range(N_CLASSES if n else 0)]
    chars = {
        c: [(n[c] * x + _TYPICAL_DOCUMENTS * y) / (n[c] + _TYPICAL_DOCUMENTS) for x, y in zip(v[:N_CLASSES], typical, strict=True)]
        for c, v in whole.items()
    }
    return References(common, chars, {c: v[N_CLASSES:] for c, v in whole.items()}, n)


def judge(
    measured: DataFrame, references: References, language: str = "lang", measures: str = "quality", limits: Limits = Limits()
) -> DataFrame:
    """``measured`` with distances and the verdict ``kept`` in place of the histograms.

    Common words count only where the document's language has a reference.
    Without references (no labelled text at all) the base rules decide alone.
    """
    m, languages = F.col(measures), sorted(references.words)
    literal = lambda values: F.array(*map(F.lit, values))
    nearest = lambda distances: F.array_min(F.array(*distances)) if languages else F.lit(0.0)
    chars = let(_shares(m["classes"]), lambda p: nearest(jensen_shannon(p, literal(references.chars[x])) for x in languages))
    words = nearest(jensen_shannon(_shares(_word_histogram(m, references.common, x)), literal(references.words[x])) for x in languages)
    failed = (m["n_words"] < limits.min_words) | (
        100 * m["n_repeat_words"] > limits.max_repeated_percent * m["n_words"]
    )
    char_limit = F.when(m["n_words"] + m["word_chars"] >= limits.min_chars, limits.max_char_distance).otherwise(1.0)
    few = F.coalesce(
        *(F.when(F.col(f"`{language}`") == x, limits.document_spread / references.documents[x] ** 0.5) for x in languages), F.lit(0.0)
    )
    word_limit = limits.max_word_distance + limits.word_spread / F.sqrt(F.greatest(m["n_words"], F.lit(1))) + few
    has_reference = F.coalesce(F.col(f"`{language}`").isin(languages), F.lit(False))
    counts = [m[x].alias(x) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    by_chars, by_words = free_name(measured, "_chars"), free_name(measured, "_words")
    verdict = ~failed & (F.col(by_chars) <= char_limit) & (~has_reference | (F.col(by_words) <= word_limit))
    return (
        measured.withColumns({by_chars: chars, by_words: words})
        .withColumn(
            measures,
            F.struct(
                *counts,
                failed.alias("base_failed"),
                verdict.alias("kept"),
                F.col(by_chars).alias("char_distance"),
                F.col(by_words).alias("word_distance"),
            ),
        )
        .drop(by_chars, by_words)
    )


def assess_quality(
    docs: DataFrame, text: str = "text", language: str = "lang", into: str = "quality", keep_text: bool = True
) -> DataFrame:
    """``docs`` with counts, distances and verdict of each row in the struct column ``into``.

    Common words and references are learned from the same rows.  Texts are read
    twice, for their common words and for their measures; the measures are
    written to the shared checkpoint folder, with the other columns (the text
    only if ``keep_text``), and judged from there.  Repeated rows get equal
    verdicts; a NULL or empty text fails the base rules.
    """
    common = learn_common_words(docs, text, language)
    measured = measure_text(docs, common, text, into)
    path = new_work_dir(docs.sparkSession, "quality")
    (measured if keep_text else measured.drop(text)).write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    return judge(measured, learn_references(measured, common, language, into), language, into)
