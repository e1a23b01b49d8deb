"""Packing tokenized documents into training windows of one length, with next to no padding.

Documents arrive one by one and are placed at once, by the sum-of-squares
rule: of all fill levels that leave room for a document, it goes to a window
at the level for which the squared counts of partially filled windows, summed
over the levels, end up smallest. That keeps windows of every level in stock,
so that most later documents find one they fill exactly. One array holds the
number of windows at each level.

A document longer than a window is cut into full windows and a rest. Windows
that never fill up are joined at the end of a task by cutting at the window
length; what then remains is cut into lengths that are powers of two, which
need no padding. Each task packs the documents it reads, without a shuffle.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.texts import documents, slices
from shelfwise.llm.token_counts import TOKENIZER_FILE, byte_letters, long_defined, split_pattern

WINDOW = 2048
END_ID = 1
ID_BYTES = 4
#: Characters of the longest chunk whose ids are remembered.
LONGEST_REMEMBERED = 48
#: Chunks, and words in them, remembered at a time.
REMEMBERED = 800_000
#: Partially filled windows a task may hold before it joins them.
MOST_OPEN = 4096


@lru_cache(maxsize=1)
def encoder(settings_text: str) -> Callable[[str], bytes]:
    """A function that gives a text's token ids as little-endian 32-bit numbers, given the tokenizer's JSON.

    No pre-token reaches over a space, so a text is encoded chunk by chunk
    between its spaces and line breaks, and the ids of short chunks are
    remembered, also for the later tasks of a Python worker.
    """
    settings = json.loads(settings_text)
    tokenizer = Tokenizer.from_str(settings_text)
    letters = str.maketrans({b: c for c, b in byte_letters().items()})
    find = regex.compile(split_pattern(settings)).findall
    added = [t["content"] for t in settings["added_tokens"]]
    if find(" \n"):
        raise ValueError("need a tokenizer that drops white space")

    numbers = [i.to_bytes(ID_BYTES, "little") for i in range(tokenizer.get_vocab_size())]

    class Words(dict):
        def __missing__(self, piece: str) -> bytes:
            if not long_defined(piece):
                raise ValueError(piece)
            tokens = tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(letters))
            ids = b"".join([numbers[t.id] for t in tokens])
            if len(piece) <= LONGEST_REMEMBERED:
                self[piece] = ids
            return ids

    class Chunks(dict):
        def __missing__(self, chunk: str) -> bytes:
            # Lower-casing is by character here: a capital sigma never becomes a final one.
            plain = chunk if chunk.isascii() else unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
            ids = b"".join([words[piece] for piece in find(plain.lower())])
            if len(chunk) <= LONGEST_REMEMBERED:
                self[chunk] = ids
            return ids

    words, chunks = Words(), Chunks()

    def encode(text: str) -> bytes:
        for remembered in (words, chunks):
            if len(remembered) > REMEMBERED:
                remembered.clear()
        if not any(a in text for a in added):  # the library cuts these out before it looks at words
            try:
                return b"".join(map(chunks.__getitem__, text.replace("\n", " ").split(" ")))
            except ValueError:
                pass
        return b"".join([numbers[i] for i in tokenizer.encode(text, add_special_tokens=False).ids])

    return encode


class Packer:
    """Windows being filled. A piece is (document id, start, ids, tokens of the document); ``done`` gets full windows."""

    def __init__(self, window: int, first_window: int) -> None:
        self.window = window
        self.next_window = first_window
        self.counts = np.zeros(window + 1, np.int64)
        self.levels: list[list[list[tuple]]] = [[] for _ in range(window)]
        self.done: list[tuple] = []

    def level_for(self, size: int) -> int:
        """The fill level to which ``size`` more tokens go; the fullest of equally good ones."""
        before, after = self.counts[: self.window - size + 1], self.counts[size:]
        growth = 2 * (after - before) + 2
        growth[-1] -= 1  # a window that fills up leaves the count,
        growth[0] -= 1  # and a new one only enters it
        growth[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return len(growth) - 1 - int(growth[::-1].argmin())

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // ID_BYTES
            self.done.append((doc_id, start, length, ids, total, self.next_window, offset))
            offset += length
        self.next_window += 1

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, whole = len(ids) // ID_BYTES, self.window * ID_BYTES
        full = len(ids) - len(ids) % whole
        for at in range(0, full, whole):
            self.close([(doc_id, at // ID_BYTES, ids[at : at + whole], total)])
        if full == len(ids):
            return
        size = total - full // ID_BYTES
        level = self.level_for(size)
        pieces = self.levels[level].pop() if level else []
        self.counts[level] -= level > 0
        pieces.append((doc_id, full // ID_BYTES, ids[full:], total))
        if level + size == self.window:
            self.close(pieces)
            return
        self.levels[level + size].append(pieces)
        self.counts[level + size] += 1
        if self.counts.sum() > MOST_OPEN:
            self.join()

    def join(self) -> None:
        """Close all open windows: full ones, cut from their pieces in a row, and a rest in powers of two."""
        row = [piece for level in reversed(self.levels) for pieces in level for piece in pieces]
        left = sum(len(ids) for _, _, ids, _ in row) // ID_BYTES
        self.levels = [[] for _ in range(self.window)]
        self.counts[:] = 0
        room, pieces = 0, []
        for doc_id, start, ids, total in row:
            while ids:
                room = room or min(self.window, 1 << (left.bit_length() - 1))
                taken, ids = ids[: room * ID_BYTES], ids[room * ID_BYTES :]
                length = len(taken) // ID_BYTES
                pieces.append((doc_id, start, taken, total))
                start, room, left = start + length, room - length, left - length
                if not room:
                    self.close(pieces)
                    pieces = []


def packed_documents(
    docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID,
    id_column: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Per piece of a document: where it was cut and where it went.

    ``start`` counts the document's tokens before the piece, ``length`` its
    own, ``ids`` holds them as little-endian unsigned 32-bit numbers,
    ``doc_tokens`` counts the whole document with its end id, and
    ``sequence_id`` and ``offset`` say in which window the piece stands and
    after how many tokens. Windows are filled without gaps. NULL and empty
    texts consist of their end id; repeated rows are packed each; an empty
    table gives no rows. ``window`` must be a power of two.
    """
    if window & (window - 1):
        raise ValueError("the window must be a power of two")
    with open(tokenizer_path, encoding="utf-8") as file:
        settings_text = file.read()
    kind = dict(docs.dtypes)[id_column]
    schema = f"{id_column} {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    end = end_id.to_bytes(ID_BYTES, "little")
    source = docs.select(id_column, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(settings_text)
        packer = Packer(window, TaskContext.get().partitionId() << 33)
        id_type = None

        def finished() -> pa.RecordBatch:
            columns = zip(*packer.done)
            kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = [id_column, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
            packer.done = []
            return batch

        for batch in batches:
            id_type = batch.column(0).type
            for part in slices(batch, 1):
                for doc_id, content in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    packer.add(doc_id, encode(content) + end)
                if packer.done:
                    yield finished()
        packer.join()
        if packer.done:
            yield finished()

    return source.mapInArrow(pack, schema)


def document_windows(spark: SparkSession, base: str) -> DataFrame:
    """Where every document's tokens go in training windows, with a checksum of each piece's ids."""
    packed = packed_documents(documents(spark, base), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
