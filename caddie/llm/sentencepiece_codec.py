"""SentencePiece BPE ids of whole texts, and texts from ids.

Encoding does not merge pairs one by one.  An Aho-Corasick automaton finds the
longest piece at every position; pieces are taken greedily from left to right,
as long as each pair of neighbours is one that merging would leave apart.
Where no piece fits, the last one is taken back for a shorter one, and a
bitfield remembers the positions from which no encoding exists.  The result is
the encoding that merging by score gives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caddie.llm.batches import by_bytes
from caddie.llm.expressions import free_name

SPACE = "▁"
# Entries kept of each memo (about 20 MB in all); they are dropped beyond it and computed again.
_MEMO = 60_000
# Bytes of text encoded at a time.
_BLOCK = 2_000_000


class PieceEncoder:
    """Encoder of one BPE model with byte fallback, given as the bytes of its file."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = {i for i in range(len(sp)) if sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)}
        self.ids = {sp.id_to_piece(i): i for i in range(len(sp)) if i not in special}
        if sp.normalize("a  Ｂ ") != f"{SPACE}a{SPACE}{SPACE}Ｂ{SPACE}" or any(
            re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids
        ):
            raise ValueError("only models that keep texts as they are and whose pieces end at a space are supported")
        self.scores = {p: sp.get_score(i) for p, i in self.ids.items()}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._sides: dict[str, tuple[list, list] | None] = {}
        self.names = [sp.id_to_piece(i) for i in range(len(sp))]
        self.sizes = [len(name) for name in self.names]
        reached = {p: i for p, i in self.ids.items() if self._merged(p)}
        # For each piece the longest shorter one that begins it, or -1.
        self.shorter = [-1] * len(sp)
        self.automaton = ahocorasick.Automaton()
        for piece, i in reached.items():
            self.automaton.add_word(piece, (len(piece), i))
            self.shorter[i] = next((reached[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in reached), -1)
        self.automaton.make_automaton()
        single = "".join(re.escape(p) for p in reached if len(p) == 1)
        self.known = re.compile(f"([{single}]+)")
        joined = {c for p in self.ids if len(p) > 1 for c in p}
        # Bytes of characters that never merge with a neighbour.
        self.alone = np.array([b < 128 and b != 32 and chr(b) not in joined for b in range(256)])
        self._pairs: dict[int, bool] = {}
        self._words: dict[str, list[int]] = {}

    def _merged(self, piece: str) -> tuple[list, list] | None:
        """The parts at both ends of a piece while merging builds it; None if merging never gives the piece.

        Each part comes with the score of the merge that takes it in: a list
        for the right end and one for the left end, in the order of merging.
        """
        if piece in self._sides:
            return self._sides[piece]
        parts, right, left = list(piece), [], []
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            score = max(scores)
            if score == -np.inf:
                break
            at = scores.index(score)
            if at == len(parts) - 2:
                right.append((parts[-1], score))
            if at == 0:
                left.append((parts[0], score))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        found = ([*right, (piece, -np.inf)], [*left, (piece, -np.inf)]) if len(parts) == 1 else None
        self._sides[piece] = found
        return found

    def _stay_apart(self, before: str, piece: str) -> bool:
        """Whether merging the characters of both pieces together ends in exactly these two.

        Both are merged again side by side; they do not stay apart if at any
        time the parts that touch would merge before either is taken in.
        """
        (lefts, _), (_, rights) = self._merged(before), self._merged(piece)
        i = j = 0
        while True:
            (a, a_score), (b, b_score) = lefts[i], rights[j]
            across = self.scores.get(a + b)
            if across is not None and across > a_score and across >= b_score:
                return False
            if a_score >= b_score and i + 1 < len(lefts):
                i += 1
            elif j + 1 < len(rights):
                j += 1
            else:
                return True

    def _encode_run(self, run: str) -> list[int]:
        """The ids of characters that all have a piece."""
        longest = [0] * len(run)
        for end, (size, i) in self.automaton.iter(run):  # for one start, longer pieces come later
            longest[end - size + 1] = i
        sizes, pairs = self.sizes, self._pairs
        taken: list[int] = []
        failed = at = 0
        piece, last = longest[0], 0
        while True:
            end = at + sizes[piece]
            fits = not failed >> end & 1
            if fits and taken:
                fits = pairs.get(last << 32 | piece)
                if fits is None:
                    fits = pairs[last << 32 | piece] = self._stay_apart(self.names[last], self.names[piece])
            if fits:
                taken.append(piece)
                if end == len(run):
                    return taken
                at, last, piece = end, piece, longest[end]
                continue
            while (piece := self.shorter[piece]) < 0:  # nothing fits here: take the last piece back
                failed |= 1 << at
                piece = taken.pop()
                at -= sizes[piece]
                last = taken[-1] if taken else 0

    def _word_ids(self, word: str) -> list[int]:
        found = self._words.get(word)
        if found is None:
            found = []
            for run in self.known.split(word.replace(" ", SPACE)):
                if self.known.fullmatch(run):
                    found += self._encode_run(run)
                else:
                    found += [self.bytes[b] for b in run.encode()]
            if max(len(self._words), len(self._pairs)) > _MEMO:
                self._words.clear()
                self._pairs.clear()
            if len(word) < 100:
                self._words[word] = found
        return found

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, without begin or end ids.

        Nothing merges across the start of a run of spaces, so each distinct
        word is encoded once and its ids are copied to where it occurs.
        """
        texts = pc.replace_substring(texts.cast(pa.string()).fill_null(""), SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
        if bounds[-1] == bounds[0]:
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        data = np.frombuffer(texts.buffers()[2], np.uint8)[: bounds[-1]]
        space, alone = data == 32, self.alone[data]
        cut = space | alone
        cut[1:] &= ~space[:-1] | alone[1:]
        cut[1:] |= alone[:-1]
        cut[bounds[bounds < len(data)]] = True
        starts = np.flatnonzero(cut).astype(np.int32)
        ends = pa.py_buffer(np.append(starts, np.int32(len(data))))
        words = pa.StringArray.from_buffers(len(starts), ends, texts.buffers()[2]).dictionary_encode()
        ids = pa.array([self._word_ids(w) for w in words.dictionary.to_pylist()], pa.list_(pa.int32()))
        found = ids.take(words.indices)
        before = np.append(0, np.cumsum(pc.list_value_length(found).to_numpy()))
        return pa.ListArray.from_arrays(
            pa.array(before[np.searchsorted(starts, bounds)].astype(np.int32)), found.flatten()
        )


class PieceDecoder:
    """Decoder of the same models.  It knows the text of each id and nothing else, which takes little memory."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = {i for i in range(len(sp)) if sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)}
        byte_of = {sp.piece_to_id(f"<0x{b:02X}>"): bytes([b]) for b in range(256)}
        names = {i: " ⁇ " if sp.is_unknown(i) else "" for i in special}
        self.texts = pa.array(
            [byte_of.get(i) or names.get(i, sp.id_to_piece(i).replace(SPACE, " ")).encode() for i in range(len(sp))],
            pa.binary(),
        )
        self.spaced = np.array([i not in special and sp.id_to_piece(i).startswith(SPACE) for i in range(len(sp))])

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each id array, without the space that encoding puts before it; NULL gives the empty text."""
        flat = ids.flatten()
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        parts = self.texts.take(flat)
        if not len(flat):
            return [""] * len(ids)
        offsets = np.frombuffer(parts.buffers()[1], np.int32)[parts.offset :][: len(parts) + 1]
        data, spaced = memoryview(parts.buffers()[2]), self.spaced[flat.to_numpy()]
        ends = np.cumsum(lengths)
        return [
            str(data[offsets[a] + bool(spaced[a]) : offsets[b]], "utf-8", "replace") if b > a else ""
            for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)
        ]


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@lru_cache(maxsize=1)
def _decoder(model: bytes) -> PieceDecoder:
    return PieceDecoder(model)


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model_path: str, text: str = "text", into: str = "piece_ids") -> DataFrame:
    """``docs`` with the ids of each whole text in ``into``; NULL counts as empty and has no ids.

    The model file is read where the query is planned and sent along, so
    executors need no copy of it.
    """
    model = _read(model_path)
    rest = docs.drop(into)
    at = rest.columns.index(text)
    schema = T.StructType([*rest.schema.fields, T.StructField(into, T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in by_bytes(batches, at, _BLOCK):
            yield pa.RecordBatch.from_arrays([*batch.columns, encoder.encode(batch.column(at))], schema.names)

    return rest.mapInArrow(encode, schema)


def decode_ids(docs: DataFrame, model_path: str, ids: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the text of each id array in ``into``; a NULL array gives the empty text."""
    model = _read(model_path)
    rest = docs.drop(into)
    at = rest.columns.index(ids)
    schema = T.StructType([*rest.schema.fields, T.StructField(into, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(model)
        for batch in batches:
            texts = pa.array(decoder.decode(batch.column(at)), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], schema.names)

    return rest.mapInArrow(decode, schema)


def roundtrip_digests(docs: DataFrame, model_path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: how many ids it has, and digests of its ids and of the text decoded from them."""
    own = docs.select(F.col(f"`{id}`").alias(id), F.col(f"`{text}`").alias(free_name(docs, "_body")))
    body = own.columns[1]
    decoded = decode_ids(encode_texts(own, model_path, body).drop(body), model_path)
    return decoded.select(
        id,
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
