"""Token counts of whole texts, merging only the words that need it.

Most words of a text are single entries of the tokenizer's vocabulary. Which
vocabulary strings really come out as one token when they stand alone is
proven once, by encoding each of them. Counting then splits a text into the
tokenizer's pre-tokens, counts one for every proven string, and runs the
merges only for the others, remembering what they gave.

A tokenizer qualifies when its pre-tokens are the matches of one split
pattern, so that each pre-token encodes alike alone and inside a text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.texts import documents, map_texts

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
REMEMBERED = 400_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary, and the byte.

    Printable Latin-1 characters stand for themselves, all other bytes in
    ascending order for the characters from U+0100.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def whole_tokens(tokenizer: Tokenizer, suffix: str) -> frozenset[str]:
    """Vocabulary strings that the tokenizer, given them alone, encodes as exactly one token."""
    letters = byte_letters()
    words = []
    for piece in tokenizer.get_vocab(with_added_tokens=False):
        if piece.endswith(suffix) and all(c in letters for c in piece.removesuffix(suffix)):
            raw = bytes(letters[c] for c in piece.removesuffix(suffix))
            try:
                words.append(raw.decode())
            except UnicodeDecodeError:
                continue  # part of a character: never a pre-token
    encoded = tokenizer.encode_batch(words, add_special_tokens=False)
    return frozenset(w for w, e in zip(words, encoded) if len(e.ids) == 1)


def split_pattern(settings: dict) -> str:
    """The pattern whose matches are the tokenizer's pre-tokens."""
    steps = settings["pre_tokenizer"].get("pretokenizers", [])
    kinds = [n["type"] for n in (settings["normalizer"] or {}).get("normalizers", [])]
    if not steps or steps[0]["type"] != "Split" or not steps[0]["invert"] or kinds != ["NFC", "Replace", "Lowercase"]:
        raise ValueError("need a tokenizer with lower-cased NFC text and one split pattern")
    return steps[0]["pattern"]["Regex"]


def counter(settings_text: str, whole: Iterable[str]) -> Callable[[str], int]:
    """A function that counts the tokens of a text, given the tokenizer's JSON and its whole tokens."""
    settings = json.loads(settings_text)
    tokenizer = Tokenizer.from_str(settings_text)
    merge = tokenizer.model.tokenize
    letters = str.maketrans({b: c for c, b in byte_letters().items()})
    find = regex.compile(split_pattern(settings)).findall
    added = [t["content"] for t in settings["added_tokens"]]
    proven = dict.fromkeys(whole, 1)
    known = dict(proven)

    def count(text: str) -> int:
        if any(a in text for a in added):  # the library cuts these out before it looks at words
            return len(tokenizer.encode(text, add_special_tokens=False).ids)
        # Lower-casing is by character here: a capital sigma never becomes a final one.
        pieces = find(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        try:
            return sum(map(known.__getitem__, pieces))
        except KeyError:
            pass
        if len(known) > len(proven) + REMEMBERED:
            known.clear()
            known.update(proven)
        for piece in pieces:
            if piece not in known:
                if not long_defined(piece):
                    return len(tokenizer.encode(text, add_special_tokens=False).ids)
                known[piece] = len(merge(piece.encode().decode("latin-1").translate(letters)))
        return sum(map(known.__getitem__, pieces))

    return count


def long_defined(piece: str) -> bool:
    """Whether every character was defined in Unicode 3.2, so that all libraries class it alike."""
    return piece.isascii() or all(unicodedata.ucd_3_2_0.category(c) != "Cn" for c in piece)


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts are those of the tokenizer's own library without added begin or
    end tokens. NULL and empty texts have 0 bytes and 0 tokens; repeated rows
    are counted each; an empty table gives no rows.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        settings_text = file.read()
    suffix = json.loads(settings_text)["model"]["end_of_word_suffix"]
    whole = whole_tokens(Tokenizer.from_str(settings_text), suffix)

    def prepare():
        count = counter(settings_text, whole)
        return lambda texts: [
            pc.cast(pc.binary_length(texts), pa.int64()),
            pa.array([count(t) for t in texts.to_pylist()], pa.int64()),
        ]

    counted = map_texts(docs, "n_bytes long, n_tokens long", prepare, keep=[id_column], text=text)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of every document, to budget a training run and find texts beyond the context length."""
    return with_token_counts(documents(spark, base), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
