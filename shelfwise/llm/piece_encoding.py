"""Exact encoding of texts into the pieces of a merge-type SentencePiece model, and back.

Merge-type encoding joins the best-scored adjacent pair again and again. Its
result can be recognised without replaying the merges: a split into pieces is
the encoding when every two neighbours, merged afresh on their own, come out
as the same two pieces. The encoder therefore walks through a text taking the
longest piece at each place, found by one Aho-Corasick scan, accepts it only
if it is compatible with the piece before, and otherwise tries shorter ones
or steps back. A bitfield marks the places from which no continuation exists,
so none is tried twice and the walk is linear in the text.

No piece of a usable model holds a space behind another character, so words
are encoded on their own and remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.texts import documents, map_texts

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Characters and spaces that the usual normalisers change.
NORMALISED = "\ufb01 \uff21  e\u0301 \u2460\tA "
REMEMBERED = 300_000
REMEMBERED_LENGTH = 64
LONE_SPACE = re.compile(f"(?<=[^ {SPACE}]) (?=[^ {SPACE}])")


class PieceEncoder:
    """Encodes and decodes with the vocabulary and scores of one model file's content."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.end = library.eos_id()
        self.bytes = {int(library.id_to_piece(i)[3:5], 16): i for i in ids if library.is_byte(i)}
        special = {i for i in ids if library.is_byte(i) or library.is_control(i) or library.is_unknown(i)}
        pieces = {i: library.id_to_piece(i) for i in ids if i not in special}
        self.id_of = {p: i for i, p in pieces.items()}
        self.shown = dict.fromkeys(ids, b"") | {i: p.replace(SPACE, " ").encode() for i, p in pieces.items()}
        self.shown |= {i: bytes([b]) for b, i in self.bytes.items()}
        self.score = {p: library.get_score(i) for p, i in self.id_of.items()}
        if len(self.bytes) < 256 or any(SPACE in p.lstrip(SPACE) for p in self.id_of):
            raise ValueError("need a merge-type model with byte pieces and spaces at the start of pieces only")
        if library.normalize(NORMALISED) != SPACE + NORMALISED.replace(" ", SPACE):
            raise ValueError("need a model that takes texts as they are, without a normaliser")
        self.automaton = ahocorasick.Automaton()
        for piece in self.id_of:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        # The next shorter piece that a piece starts with, found through the longest one of each beginning.
        longest: dict[str, str] = {}
        self.shorter: dict[str, str] = {}
        for piece in sorted(self.id_of, key=len):
            for stop in range(1, len(piece)):
                longest.setdefault(piece[:stop], longest.get(piece[: stop - 1], ""))
            self.shorter[piece] = longest.get(piece[:-1], "")
            longest[piece] = piece
        self.packed = {p: np.int32(i).tobytes() for p, i in self.id_of.items()}
        self.compatible = lru_cache(maxsize=1 << 19)(self._compatible)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by plain merging: best score first, leftmost among equals."""
        parts = list(text)
        while True:
            pairs = ((-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score)
            best = min(pairs, default=None)
            if best is None:
                return parts
            parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]

    def _compatible(self, left: str, right: str) -> bool:
        return self.merged(left + right) == [left, right]

    def split(self, text: str) -> list[str]:
        """The pieces of a text; characters outside the vocabulary stand as they are."""
        shorter, compatible = self.shorter, self.compatible
        # One scan reports every piece in the text, by rising end: the last one to begin at a place is its longest.
        longest = [1] * len(text)
        for end, length in self.automaton.iter(text):
            longest[end - length + 1] = length
        failed = bytearray(len(text) + 1)
        pieces: list[str] = []
        start, before, piece = 0, "", None
        while start < len(text):
            if piece is None:
                piece = text[start : start + longest[start]]
            while piece and (failed[start + len(piece)] or before and not compatible(before, piece)):
                piece = shorter.get(piece, "")
            if piece:
                pieces.append(piece)
                start += len(piece)
                before, piece = piece, None
            else:
                failed[start] = 1
                start -= len(before)
                piece = shorter.get(pieces.pop(), "")
                before = pieces[-1] if pieces else ""
        return pieces

    def encode_word(self, word: str) -> bytes:
        """Ids of a word as packed 32-bit integers."""
        return b"".join([self.packed.get(p) or self.packed_bytes(p) for p in self.split(word)])

    def packed_bytes(self, piece: str) -> bytes:
        return np.array([self.bytes[b] for b in piece.encode()], np.int32).tobytes()

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids: spaces for their marks, bytes joined to characters, one leading space dropped."""
        text = b"".join([self.shown[i] for i in ids]).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


def words(text: str) -> list[str]:
    """A text cut at its lone spaces; longer runs of spaces stay inside a word, as their marks may join."""
    if "  " in text or SPACE in text or text != text.strip(" "):
        return LONE_SPACE.split(text)
    return text.split(" ") if text else []


class KnownWords(dict):
    """Ids of the words met so far; starts anew when full, and never keeps very long words."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def text_encoder(model: bytes) -> tuple[PieceEncoder, Callable[[str], bytes]]:
    """A model's encoder and a function giving a text's packed ids, the end id last; kept between a worker's tasks."""
    encoder = PieceEncoder(model)
    known = KnownWords(lambda word: encoder.encode_word(SPACE + word.replace(" ", SPACE)))
    end = np.int32(encoder.end).tobytes()

    def encode(text: str) -> bytes:
        return b"".join([known[w] for w in words(text)]) + end

    return encoder, encode


def with_pieces(
    docs: DataFrame, model_path: str, keep: Iterable[str] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """Per row: the ``keep`` columns, ``ids`` (with the end id last) and ``decoded``, the text those ids give.

    NULL and empty texts encode as the end id alone and decode to an empty
    text; repeated rows are encoded each; an empty table gives no rows. A
    kept column named like an output gives way to it.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def prepare():
        encoder, encode = text_encoder(model)

        def run(texts: pa.Array) -> list[pa.Array]:
            done = [encode(t) for t in texts.to_pylist()]
            offsets = pa.array([0, *accumulate(len(ids) // 4 for ids in done)], pa.int32())
            ids = np.frombuffer(b"".join(done), np.int32)
            decoded = [encoder.decode(np.frombuffer(ids, np.int32).tolist()) for ids in done]
            return [pa.ListArray.from_arrays(offsets, pa.array(ids)), pa.array(decoded, pa.string())]

        return run

    return map_texts(docs, "ids array<int>, decoded string", prepare, keep=list(keep), text=text)


def piece_digests(encoded: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per encoded row: how many ids, and digests of the ids and of the decoded text."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select(
        id_column,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded for training and decoded again, as digests that show both are exact."""
    return piece_digests(with_pieces(documents(spark, base), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)))
