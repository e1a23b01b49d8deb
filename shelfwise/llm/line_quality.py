"""Quality of texts from a linear-chain conditional random field over their lines.

Every line is good or bad. The field scores a line by its own shape (length,
capitals, symbols, digits, repeated words) and that of the lines beside it,
and scores neighbouring labels together. Forward and backward sums give each
line's probability of being good; their mean, weighted by line length, and
the worst line's are turned into the text's score.

Only whole texts are labelled, so training goes in turns: lines first take
their text's label, then the lines of bad texts that the field itself finds
good are relabelled, and it is fitted again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.texts import documents, map_texts
from shelfwise.sources.tables import read_table

#: The labelled sample a field is fitted to: texts, and bytes they hold together.
SAMPLE_TEXTS = 4000
SAMPLE_BYTES = 64 << 20
#: Lines that training follows in one piece; longer texts are followed in several.
PIECE_LINES = 50
GOOD_FROM = 0.3
HELD_OUT_OF = 5
SYMBOLS = b"#$%&*|<>{}[]\\^~_=+@/"
KINDS = [str.isupper, str.islower, str.isdigit, lambda c: not c.isalnum() and not c.isspace()]
BYTE_KINDS = np.array(
    [[b < 128 and kind(chr(b)) for b in range(256)] for kind in KINDS] + [[b in SYMBOLS for b in range(256)]], np.uint8
)
N_OWN = 8
N_FEATURES = 3 * N_OWN + 1


def line_features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line (own, of the line before, of the line after, 1), line lengths, and lines per text."""
    parts = [t.encode().split(b"\n") for t in texts]
    counts = np.array([len(p) for p in parts], np.int64)
    lines = [line for p in parts for line in p]
    length = np.array([len(line) for line in lines], np.float64)
    letters = np.frombuffer(b"\n".join([*lines, b""]), np.uint8)
    starts = np.concatenate([[0], np.cumsum(length[:-1] + 1)]).astype(np.int64)
    upper, lower, digits, marks, symbols = (np.add.reduceat(k[letters], starts, dtype=np.int64) for k in BYTE_KINDS)
    words = [line.split() for line in lines]
    n_words = np.array([len(w) for w in words], np.float64)
    distinct = np.array([len(set(w)) for w in words], np.float64)
    some = np.maximum(length, 1)
    own = np.stack(
        [
            np.log1p(length), upper / np.maximum(upper + lower, 1), digits / some, marks / some, symbols / some,
            distinct / np.maximum(n_words, 1), np.minimum(length / np.maximum(n_words, 1), 40) / 10, length == 0,
        ],
        axis=1,
    )
    ends = np.cumsum(counts)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[ends - counts] = 0
    after[ends - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1))]), length, counts


@dataclass(frozen=True)
class Field:
    """Weights of the features for a good line, scores of neighbouring labels, and of the text's three summaries."""

    weights: np.ndarray
    pairs: np.ndarray
    summary: np.ndarray

    def marginals(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every line's probability of being good, and the expected number of each pair of neighbouring labels."""
        unary = np.zeros((len(features), 2))
        unary[:, 1] = features @ self.weights
        unary = np.exp(unary - unary.max(axis=1, keepdims=True))
        step = np.exp(self.pairs)
        order = np.argsort(-counts, kind="stable")
        first = (np.cumsum(counts) - counts)[order]
        alive = [int(n) for n in np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")]
        forward, backward = np.ones_like(unary), np.ones_like(unary)
        for t, n in enumerate(alive):
            at = first[:n] + t
            value = unary[at] * (forward[at - 1] @ step if t else 1)
            forward[at] = value / value.sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(len(alive) - 1, 0, -1):
            at = first[: alive[t]] + t
            ahead = unary[at] * backward[at]
            value = ahead @ step.T
            both = forward[at - 1][:, :, None] * step * ahead[:, None, :]
            expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            backward[at - 1] = value / value.sum(axis=1, keepdims=True)
        good = forward * backward
        return good[:, 1] / good.sum(axis=1), expected

    def summaries(self, features: np.ndarray, length: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Per text: the length-weighted mean of its lines' probabilities, the lowest one, and 1."""
        good, _ = self.marginals(features, counts)
        starts = np.cumsum(counts) - counts
        weight = length + 1
        mean = np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)
        return np.stack([mean, np.minimum.reduceat(good, starts), np.ones(len(counts))], axis=1)

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        return logistic(self.summaries(*line_features(texts)) @ self.summary) if texts else np.empty(0)


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -40, 40)))


def ascend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Gradient ascent with a step size of its own for every parameter."""
    value, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for i in range(1, steps + 1):
        g = gradient(value)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        value += rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-9)
    return value


def fit(texts: Sequence[str], labels: Sequence[int], turns: int = 2, steps: int = 100) -> Field:
    """Fit a field to whole texts labelled 1 (good) or 0; without texts of both labels every text scores alike."""
    label = np.asarray(labels, np.float64)
    field = Field(np.zeros(N_FEATURES), np.zeros((2, 2)), np.array([0, 0, 4.0 * label.mean() - 2 if len(label) else 0]))
    if len(set(labels)) < 2:
        return field
    features, length, counts = line_features(texts)
    scale = np.maximum(features.std(axis=0), 1e-3)
    scale[-1] = 1
    scaled = features / scale
    of_text = np.repeat(label, counts)
    pieces = np.concatenate([np.diff([*range(0, n, PIECE_LINES), n]) for n in counts])
    inner = np.ones(len(scaled), bool)
    inner[np.cumsum(pieces) - pieces] = False  # lines with one before them in the same piece
    given = of_text
    parameters = np.zeros(N_FEATURES + 4)
    for _ in range(turns):
        pair = (2 * np.roll(given, 1) + given)[inner].astype(int)
        seen = np.bincount(pair, minlength=4).reshape(2, 2)

        def gradient(p: np.ndarray, given: np.ndarray = given, seen: np.ndarray = seen) -> np.ndarray:
            good, expected = Field(p[:-4], p[-4:].reshape(2, 2), field.summary).marginals(scaled, pieces)
            return np.concatenate([(given - good) @ scaled, (seen - expected).ravel()]) / len(scaled) - 1e-4 * p

        parameters = ascend(gradient, parameters, steps, 0.1)
        fitted = Field(parameters[:-4], parameters[-4:].reshape(2, 2), field.summary)
        good, _ = fitted.marginals(scaled, counts)
        worst = np.repeat(np.minimum.reduceat(good, np.cumsum(counts) - counts), counts)
        given = np.where((of_text == 0) & (good > 0.5) & (good > worst), 1.0, of_text)
    fitted = Field(parameters[:-4] / scale, fitted.pairs, field.summary)
    summaries = fitted.summaries(features, length, counts)
    summary = ascend(lambda s: (label - logistic(summaries @ s)) @ summaries / len(label) - 1e-4 * s, np.zeros(3), 600, 0.1)
    return Field(fitted.weights, fitted.pairs, summary)


def training_sample(docs: DataFrame, labels: DataFrame, most: int, most_bytes: int, id_column: str, text: str) -> list:
    """Labelled (text, quality) rows of any length, chosen by a hash of their ids.

    At most ``most`` labels count, and of their texts as many as hold
    ``most_bytes`` together, the first one in any case.
    """
    order = F.xxhash64(F.col(id_column).cast("string"))
    known = labels.where("quality in (0, 1)").select(id_column, "quality").orderBy(order, id_column).limit(most)
    named = docs.select(id_column, F.coalesce(F.col(text), F.lit("")).alias("_text")).join(F.broadcast(known), id_column)
    before = Window.orderBy(order, id_column).rowsBetween(Window.unboundedPreceding, -1)
    sizes = named.select(id_column, F.octet_length("_text").alias("_size"))
    past = sizes.withColumn("_before", F.sum("_size").over(before)).where(F.col("_before") + F.col("_size") > most_bytes)
    chosen = named.join(F.broadcast(past.select(id_column)), id_column, "left_anti")
    return sorted(chosen.select("_text", "quality").collect())


def held_out(id_column: str = "doc_id"):
    """Whether a row is kept from training: one in ``HELD_OUT_OF``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % HELD_OUT_OF == 0, F.lit(False))


def fit_quality(
    docs: DataFrame, labels: DataFrame, most: int = SAMPLE_TEXTS, most_bytes: int = SAMPLE_BYTES,
    id_column: str = "doc_id", text: str = "text",
) -> Field:
    """Fit on a bounded sample of the labelled texts that are not held out; ``most`` and ``most_bytes`` set its bound."""
    rows = training_sample(docs, labels.where(~held_out(id_column)), most, most_bytes, id_column, text)
    return fit([r[0] for r in rows], [r[1] for r in rows])


def with_quality(docs: DataFrame, field: Field, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Per row: the ``keep`` columns, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``GOOD_FROM`` on).

    NULL and empty texts are one empty line and get a score like any other;
    an empty table gives no rows.
    """

    def prepare():
        return lambda texts: [pa.array(field.scores(texts.to_pylist()), pa.float64())]

    scored = map_texts(docs, "score double", prepare, keep=keep, text=text)
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, from a classifier fitted to the labelled ones."""
    docs = documents(spark, base)
    scored = with_quality(docs, fit_quality(docs, read_table(spark, base, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
