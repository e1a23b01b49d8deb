"""From raw documents to training data, one written stage after another.

Low-quality documents go, lines repeated from other documents go, one document
of each near-duplicate group stays, documents that hold benchmark passages go,
and the rest is encoded. Every stage takes (spark, docs, tables folder) and
all but the last return the columns they were given, so that stages can be
left out or run again. Rows without a doc_id are judged by their text but take
no part in comparisons; an empty table stays empty.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.contamination import with_contamination
from shelfwise.llm.line_quality import fit_quality, with_quality
from shelfwise.llm.near_duplicates import near_duplicate_groups
from shelfwise.llm.piece_encoding import MODEL_FILE, with_pieces
from shelfwise.llm.repeated_lines import without_repeated_lines
from shelfwise.llm.texts import documents
from shelfwise.plans.common import fresh_folder, store_table
from shelfwise.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def where_text(docs: DataFrame, judge: Callable[..., DataFrame], condition: str) -> DataFrame:
    """Rows that meet a condition on what ``judge`` says of their text, whatever other columns are called."""
    own = {name: f"own_{i}" for i, name in enumerate(docs.columns)}
    judged = judge(docs.withColumnsRenamed(own), keep=list(own.values()), text=own["text"])
    return judged.where(condition).select(*[F.col(new).alias(name) for name, new in own.items()])


def good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    field = fit_quality(documents(spark, base), read_table(spark, base, "labels"))
    return where_text(docs, lambda d, **columns: with_quality(d, field, **columns), "predicted = 1")


def new_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the lines that earlier ones hold; ``n_chars`` follows the text."""
    left = without_repeated_lines(docs.select("doc_id", "text", F.struct(*docs.columns).alias("given")))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast(dict(docs.dtypes).get("n_chars", "int"))}
    return left.select(*[changed.get(c, F.col("given")[c]).alias(c) for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    others = near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no considerable part of the benchmark's items."""
    benchmark = read_table(spark, base, "benchmark")
    return where_text(docs, lambda d, **columns: with_contamination(d, benchmark, **columns), "not contaminated")


def encoded_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Per document its piece ids, ready for training, and the text they decode to."""
    return with_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES: list[tuple[str, Stage]] = [
    ("quality", good_documents),
    ("repeated_lines", new_lines),
    ("near_duplicates", distinct_documents),
    ("contamination", uncontaminated_documents),
    ("pieces", encoded_documents),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents of a tables folder, each written and read again as the next one's input."""
    folder = fresh_folder(spark, "corpus_pipeline")
    docs = documents(spark, base)
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, base), f"{folder}/{name}")
    return docs
