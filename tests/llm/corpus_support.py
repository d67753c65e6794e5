"""Small tables made up for the tests of the corpus operators, and plain answers to compare with."""

from __future__ import annotations

import os
import random
import re

import pytest

ODD_TEXTS = [None, "", " ", "\n\n", "Ab", "é\t日本 語\x0b🤷", "word " * 3000, "x" * 5000, "a\\b ▁ <|endoftext|> "]
WORDS = [a + b + c for a in "bdfglmnr" for b in "aeiou" for c in ("n", "st", "r", "")]


def tokenizer(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts):
    """Documents with a repeated row and a column whose name an operator might use itself."""
    rows = [(i, t, "site", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, source string, _words long")


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def edited_copies(rng: random.Random, sizes: tuple[int, ...]) -> list[str]:
    """For each size a text, a copy, and further copies with one to six words changed."""
    texts = []
    for size in sizes:
        base = sentence(rng, size).split()
        for edits in (0, 0, 1, 2, 3, 4, 5, 6):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    return texts


def word_groups(texts: list[str | None], width: int, percent: int) -> dict[int, tuple[int, int]]:
    """Number of shingles and smallest linked place of every text, comparing all pairs."""
    sets = {}
    for i, t in enumerate(texts):
        w = words("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}
