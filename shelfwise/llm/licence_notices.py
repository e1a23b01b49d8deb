"""Finding licence notices in texts with a trained classifier of short passages.

A softmax regression on single words and word pairs tells the licence
families and ordinary text apart. It learns from short notices and standard
licence texts, whole and in parts, against ordinary passages of the corpus, and
a temperature fitted on passages kept from training makes its probabilities,
that of unknown text included, mean what they say. A predicted family is
confirmed by comparing the passage with that family's wording.

A passage is a sentence of a line, or overlapping runs of words of a long one,
so a notice counts the same alone, inside a paragraph or wrapped over lines.

Scoring is one projection of SQL functions, and nothing is shuffled. Every
telling term has a telling word, so texts and lines without one are ordinary
by construction and are not scored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.licence_texts import CONTRADICTED_BY, NAMED_BY, NOTICES, STANDARD_TEXTS
from shelfwise.llm.texts import documents

FAMILIES = tuple(NOTICES)
UNKNOWN = "unknown"
SAMPLE_TEXTS = 1000
ORDINARY_SHARE = 0.01
#: How often training sees each whole notice, so that families with long standard texts don't lose their short ones.
NOTICE_TIMES = 40
ALIKE = 0.5
#: Longer sentences are read in runs of ``RUN`` words, each starting ``STEP`` words after the one before.
RUN, STEP = 24, 12
#: Share of word pairs that makes a passage hold a notice, or a standard text hold the passage.
HELD = 0.75
#: Passages are held against a standard text as if they had at least and at most so many pairs.
FEWEST, MOST = 4, 12


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def strings(values: Iterable[str]) -> Column:
    """An array of strings without line breaks, as one literal."""
    joined = "\n".join(values)
    return F.split(F.lit(joined), "\n") if joined else F.array().cast("array<string>")


def words_of(text: Column) -> Column:
    """Lower-cased words; an empty one may stand at either end."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def passages_of(line: Column) -> Column:
    """The words of each sentence, in overlapping runs if it is long."""

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - STEP, F.lit(1)), F.lit(STEP))
        return F.transform(starts, lambda start: F.slice(words, start, RUN))

    sentences = F.split(line, r"(?<=[.!?])\s+")
    return F.flatten(F.transform(sentences, lambda s: bound(F.filter(words_of(s), lambda w: w != ""), runs)))


def terms_of(words: Column) -> Column:
    """Distinct words and pairs of adjacent words."""
    pairs = F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda p: p.isNotNull())))


def pairs_in(terms: Iterable[str]) -> frozenset[str]:
    return frozenset(t for t in terms if " " in t)


@dataclass(frozen=True)
class NoticeModel:
    """Telling terms, their weight for each family and for unknown text (last), and the weights of no term at all.

    ``templates`` has the terms of each family's notices, ``texts`` the word pairs of its whole wording.
    """

    terms: tuple[str, ...]
    weights: np.ndarray
    base: np.ndarray
    templates: dict[str, tuple[frozenset[str], ...]]
    texts: dict[str, frozenset[str]]


def excerpts(notice: str) -> list[str]:
    """A notice and its runs of five or more words that start or end with it."""
    words = notice.split()
    parts = {" ".join(words[i:]) for i in range(len(words) - 4)} | {" ".join(words[:i]) for i in range(5, len(words))}
    return sorted(parts | {notice})


def wrapped(text: str) -> list[str]:
    """Runs of words as they stand on the lines of a wrapped text, and longer ones."""
    words = text.split()
    return [" ".join(words[i : i + n]) for n in (STEP, RUN) for i in range(0, max(len(words) - n // 2, 1), n // 3)]


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def fit_notices(docs: DataFrame, sample: int = SAMPLE_TEXTS, text: str = "text") -> NoticeModel:
    """Fit to the known wording and to the passages of at most ``sample`` texts, chosen by a hash of the text.

    Terms that more than ``ORDINARY_SHARE`` of the ordinary passages hold
    tell nothing and are left out, as are passages that hold a notice or
    stand in a standard text.
    """
    spark = docs.sparkSession
    short = [(notice, k) for k, family in enumerate(FAMILIES) for notice in NOTICES[family]]
    long = [(line, k) for k, family in enumerate(FAMILIES) for line in STANDARD_TEXTS[family].strip().split("\n")]
    known = [(part, k) for notice, k in short for part in excerpts(notice)] + [(part, k) for line, k in long for part in wrapped(line)]
    known += short * NOTICE_TIMES
    lines = [line for line, _ in short + long + known]
    whole = F.filter(words_of(F.col("line")), lambda w: w != "")
    given = spark.range(1).select(F.posexplode(strings(lines)).alias("place", "line"))
    held = [frozenset(r[1]) for r in sorted(given.select("place", terms_of(whole)).collect())]
    texts = {f: frozenset().union(*[pairs_in(h) for h, (_, k) in zip(held[len(short) :], long) if FAMILIES[k] == f]) for f in FAMILIES}
    templates = {f: tuple(h for h, (_, k) in zip(held, short) if FAMILIES[k] == f) for f in FAMILIES}
    notices = [(h, k) for h, (_, k) in zip(held[len(short) + len(long) :], known)]
    every = sorted(frozenset().union(*held))

    def noticed(terms: frozenset[str], size: int, n_pairs: int) -> bool:
        pairs = pairs_in(terms)
        return (
            any(len(pairs & t) >= HELD * min(max(n_pairs, FEWEST), MOST) for t in texts.values())
            or any(len(terms & t) >= ALIKE * size or len(pairs & t) >= HELD * len(pairs_in(t)) for ts in templates.values() for t in ts)
        )

    hashed = docs.where(F.col(text).isNotNull()).select(F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    fewest = F.broadcast(hashed.select("hash").distinct().orderBy("hash").limit(sample))
    chosen = hashed.join(fewest, "hash", "left_semi").groupBy("hash").agg(F.min("text").alias("text"))
    passages = chosen.select(F.explode(F.split("text", "\n", -1)).alias("line")).select(F.explode(passages_of(F.col("line"))).alias("words"))
    termed = passages.select(terms_of(F.col("words")).alias("t"))
    found = termed.select(F.array_intersect("t", strings(every)), F.size("t"), F.size(F.filter("t", lambda t: t.contains(" ")))).collect()
    ordinary = [terms for terms, size, n_pairs in ((frozenset(r[0]), r[1], r[2]) for r in found) if not terms or not noticed(terms, size, n_pairs)]
    often = Counter(t for o in ordinary for t in o)
    rare = {t for t in every if often[t] <= ORDINARY_SHARE * len(ordinary)}
    terms = [t for t in every if t in rare and rare & {*t.split()}]
    place = {t: i for i, t in enumerate(terms)}
    rows = [(frozenset(place[t] for t in held if t in place), k) for held, k in notices + [(o, len(FAMILIES)) for o in ordinary]]

    def table(rows: list[tuple[frozenset[int], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features and family of each distinct row, and how often it stands there."""
        distinct = Counter(rows)
        features, target = np.zeros((len(distinct), len(terms) + 1)), np.zeros((len(distinct), len(FAMILIES) + 1))
        for i, (held, family) in enumerate(distinct):
            features[i, [*held, -1]] = target[i, family] = 1
        return features, target, np.array([*distinct.values()], float)[:, None]

    train, goal, times = table([r for i, r in enumerate(rows) if i % 5])
    weights = np.zeros((train.shape[1], goal.shape[1]))
    for _ in range(400):
        weights += 1.0 * (train.T @ (times * (goal - softmax(train @ weights))) / np.sqrt(times.sum()) / 4 - 1e-3 * weights)
    kept_out, truth, times = table(rows[::5])
    scores, truth = kept_out @ weights, truth.astype(bool)
    loss = {t: (-np.log(softmax(scores * t)[truth] + 1e-12) * times[:, 0]).sum() for t in np.geomspace(0.2, 5, 25)}
    weights = weights * min(loss, key=loss.get)
    return NoticeModel(tuple(terms), weights[:-1], weights[-1], templates, texts)


def numbers(values: np.ndarray) -> Column:
    return strings(repr(float(v)) for v in values.ravel()).cast("array<double>")


def with_licence_notices(
    docs: DataFrame, model: NoticeModel, keep: Sequence[str] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """Per row: the ``keep`` columns and ``notices``, an array of (line, family, probability, confirmed).

    ``line`` counts from 0. Only families that a passage of the line is
    likelier to belong to than to unknown text are listed, once per line and
    with the highest probability; ``confirmed`` says that such a passage
    holds one of the family's notices, consists of its terms by half, or
    stands in the family's standard text and in no other's as much, and does
    not lack the family's name or bear another licence's. A licence of no
    known family is never confirmed. NULL and empty texts have none, repeated
    rows are judged each, and an empty table gives no rows.
    """
    telling = strings(model.terms)
    telling_words = strings(t for t in model.terms if " " not in t)
    weights, width = numbers(model.weights), len(FAMILIES) + 1
    names = strings((*FAMILIES, UNKNOWN))

    def classed(terms: Column) -> Column:
        def weight(term: Column) -> Column:
            return F.slice(weights, ((F.array_position(telling, term) - 1) * width + 1).cast("int"), width)

        scores = F.aggregate(
            F.array_intersect(terms, telling), numbers(model.base), lambda sums, t: F.zip_with(sums, weight(t), lambda a, b: a + b)
        )
        return bound(F.transform(scores, F.exp), lambda r: F.struct(
            F.element_at(names, F.array_position(r, F.array_max(r)).cast("int")).alias("family"),
            (F.array_max(r) / F.aggregate(r, F.lit(0.0), lambda a, v: a + v)).alias("probability"),
            terms.alias("terms"),
            F.filter(terms, lambda t: t.contains(" ")).alias("pairs"),
        ))

    def shared(terms: Column, known: Iterable[str]) -> Column:
        return F.size(F.array_intersect(terms, strings(sorted(known))))

    def holds_notice(passage: Column) -> Column:
        out = F.lit(False)
        for family in FAMILIES:
            held = F.lit(False)
            for t in model.templates[family]:
                pairs = pairs_in(t)
                alike = shared(passage["terms"], t) >= ALIKE * F.size(passage["terms"])
                alike = alike | (shared(passage["pairs"], pairs) >= HELD * len(pairs))
                if t.intersection(NAMED_BY.get(family, ())):
                    alike = alike & (shared(passage["terms"], NAMED_BY[family]) > 0)
                held = held | alike
            out = out | ((passage["family"] == family) & held)
        return out

    def contradicted(passage: Column) -> Column:
        return reduce(
            Column.__or__,
            [(passage["family"] == f) & (shared(passage["terms"], words) > 0) for f, words in CONTRADICTED_BY.items()],
        )

    def confirmed(passage: Column) -> Column:
        """Whether the passage is the family's wording, and no other standard text holds it better."""

        def settled(shares: Column) -> Column:
            own = F.element_at(shares, F.array_position(names, passage["family"]).cast("int"))
            enough = HELD * F.least(F.greatest(F.size(passage["pairs"]), F.lit(FEWEST)), F.lit(MOST))
            better = F.exists(shares, lambda s: (s > own) & (s >= enough))
            standard = (own >= enough) & (F.size(F.filter(shares, lambda s: s >= own)) == 1)
            return ~contradicted(passage) & ~better & (holds_notice(passage) | standard)

        return bound(F.array(*[shared(passage["pairs"], model.texts[f]) for f in FAMILIES]), settled)

    def per_family(line: Column, likely: Column) -> Column:
        def merged(family: Column) -> Column:
            return bound(F.filter(likely, lambda p: p["family"] == family), lambda same: F.struct(
                line.alias("line"), family.alias("family"), F.array_max(same["probability"]).alias("probability"),
                F.exists(same, confirmed).alias("confirmed"),
            ))

        return F.transform(F.array_distinct(likely["family"]), merged)

    def found(line: Column) -> Column:
        passages = F.filter(passages_of(line["text"]), lambda words: F.arrays_overlap(words, telling_words))
        likely = F.filter(F.transform(passages, lambda w: bound(terms_of(w), classed)), lambda p: p["family"] != UNKNOWN)
        return bound(likely, lambda p: per_family(line["line"], p))

    def worth_a_look(text: Column) -> Column:
        return F.arrays_overlap(words_of(text), telling_words)

    lines = F.when(worth_a_look(F.col(text)), F.split(text, "\n", -1)).otherwise(F.array().cast("array<string>"))
    numbered = F.transform(lines, lambda line, i: F.struct(i.alias("line"), line.alias("text")))
    notices = F.flatten(F.transform(F.filter(numbered, lambda line: worth_a_look(line["text"])), found))
    return docs.select(*[c for c in keep if c.lower() != "notices"], notices.alias("notices"))


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in every document and the families they confirm, so that unusable works can be left out."""
    docs = documents(spark, base)
    found = with_licence_notices(docs, fit_notices(docs))
    confirmed = F.filter("notices", lambda n: n["confirmed"])
    return found.withColumn("families", F.array_sort(F.array_distinct(F.transform(confirmed, lambda n: n["family"]))))
