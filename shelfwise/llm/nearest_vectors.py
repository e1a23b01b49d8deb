"""Nearest neighbours of many query vectors through a forest of random-projection trees.

Each tree halves the space again and again at the median along a random
direction, until a leaf holds few vectors. The trees are fitted to a bounded
sample; every vector of the table is then filed in one leaf of each. A query
walks all trees at once with one priority queue that always opens the most
promising branch of any tree, and collects leaves until they hold a set share
of the filed vectors. Within a leaf, and then over all leaves, exact distances
on the original vectors decide.

Queries and vectors meet leaf by leaf, both in blocks of bounded size. A
query's neighbours in the sample already bound how far its nearest vectors can
be, so all but the first leaves return only what lies within that distance. Of
identical vectors only as many as can be asked for are filed, those with the
smallest ids, and identical queries are searched once, so a vector that fills
a third of the table is no burden.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.sources.tables import read_table

NEAREST = 10
TREES = 8
SAMPLE = 20_000
LEAF_ROWS = 400
MOST_LEVELS = 10
#: Queries that meet the vectors of a leaf at once, on average.
QUERY_BLOCK = 20_000
SEARCHED_SHARE = 0.15


@dataclass(frozen=True)
class Tree:
    """A complete binary tree: node i has the children 2i + 1 and 2i + 2; ``sizes`` counts the sample in each leaf."""

    directions: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, levels: int, chance: np.random.Generator) -> Tree:
        directions, offsets, groups = [], [], [sample]
        for _ in range(levels):
            halves = []
            for group in groups:
                ends = group[chance.integers(len(group), size=2)] if len(group) else np.zeros((2, sample.shape[1]))
                direction = ends[0] - ends[1]
                along = group @ direction
                offset = float(np.median(along)) if len(group) else 0.0
                directions.append(direction)
                offsets.append(offset)
                halves += [group[along <= offset], group[along > offset]]
            groups = halves
        shape = (len(directions), sample.shape[1])
        return cls(np.array(directions).reshape(shape), np.array(offsets), np.array([len(g) for g in groups]))

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), np.int64)
        while len(node) and node[0] < len(self.offsets):
            right = np.einsum("ij,ij->i", vectors, self.directions[node]) > self.offsets[node]
            node = 2 * node + 1 + right
        return node - len(self.offsets)


def visits(forest: Sequence[Tree], vector: np.ndarray, share: float) -> Iterator[tuple[int, int]]:
    """(tree, leaf) in the order of a priority queue shared by all trees, until ``share`` of all filed rows is met."""
    margins = [tree.directions @ vector - tree.offsets for tree in forest]
    wanted = share * sum(tree.sizes.sum() for tree in forest)
    queue = [(-np.inf, t, 0) for t in range(len(forest))]
    while queue and wanted > 0:
        distance, t, node = heapq.heappop(queue)
        inner = len(margins[t])
        if node >= inner:
            wanted -= forest[t].sizes[node - inner]
            yield t, node - inner
            continue
        margin = margins[t][node]
        heapq.heappush(queue, (max(distance, margin), t, 2 * node + 1))
        heapq.heappush(queue, (max(distance, -margin), t, 2 * node + 2))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long lists of numbers as rows of doubles."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = pc.min_max(pc.list_value_length(lists))
    if lengths["min"] != lengths["max"]:
        raise ValueError(f"vectors have lengths from {lengths['min']} to {lengths['max']}")
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(lists), -1) if len(lists) else np.empty((0, 0))


def nearest_in_leaf(most: int):
    def run(queries: pa.Table, filed: pa.Table) -> pa.Table:
        ids, vectors = filed["id"].to_numpy(), matrix(filed["vector"])
        found = []
        asked = zip(queries["id"].to_pylist(), queries["within"].to_pylist(), matrix(queries["vector"])) if len(ids) else ()
        for query, within, vector in asked:
            distance = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
            near = np.flatnonzero(distance <= within)
            if len(near) > most:
                near = near[distance[near] <= np.partition(distance[near], most - 1)[most - 1]]
            near = near[np.lexsort((ids[near], distance[near]))[:most]]
            found.append((np.full(len(near), query), ids[near], distance[near]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, int), np.empty(0, int), np.empty(0)]
        return pa.table(columns, names=["asked", "vec_id", "score"])

    return run


def usable_vectors(table: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of rows whose vector is finite, without NULLs, and not zero."""
    named = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return named.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))


def fit_forest(
    vectors: DataFrame, rows: int, sample: int = SAMPLE, trees: int = TREES
) -> tuple[list[Tree], np.ndarray]:
    """Trees fitted to at most ``sample`` vectors, chosen by a hash of their ids, and those vectors."""
    chosen = matrix(vectors.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()["vector"])
    levels = min(MOST_LEVELS, max(0, int(np.log2(max(rows, 1) / LEAF_ROWS)) + 1 if rows > LEAF_ROWS else 0))
    chance = np.random.default_rng(7)
    return [Tree.fit(chosen, levels, chance) for _ in range(trees)], chosen


def distance_within(sample: np.ndarray, vector: np.ndarray, most: int) -> float:
    """A distance within which at least ``most`` vectors lie, as the sample shows; infinite for a smaller sample."""
    if len(sample) < most:
        return float("inf")
    return float(np.sqrt(np.partition(((sample - vector) ** 2).sum(axis=1), most - 1)[most - 1])) * (1 + 1e-9)


def nearest_vectors(
    table: DataFrame, queries: DataFrame, nearest: int = NEAREST, share: float = SEARCHED_SHARE,
    id_column: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """For each query row its ``nearest`` found rows of ``table`` other than itself: query_id, rank, vec_id, score.

    ``score`` is the Euclidean distance in double precision; equal distances
    go by the smaller id. Vectors of different lengths are an error. NULL and zero
    vectors and those with NULL or non-finite components take no part, as
    queries or results. Ids must be unique. A greater ``share`` finds more of
    the true neighbours and compares more vectors.
    """
    spark = table.sparkSession
    same = Window.partitionBy("vector").orderBy("id")
    filed = (
        usable_vectors(table, id_column, vector)
        .withColumn("_nth", F.row_number().over(same)).where(F.col("_nth") <= nearest + 1).drop("_nth")
    )
    asked = usable_vectors(queries, id_column, vector)
    distinct = asked.groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector")
    rows = filed.count()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fitted = spark.sparkContext.broadcast(fit_forest(filed, rows))
    blocks = 1 + rows // (LEAF_ROWS * 8 << MOST_LEVELS)
    parts = 1 + int(distinct.count() * share) // QUERY_BLOCK
    kind = dict(filed.dtypes)["vector"]
    schema = f"tree int, leaf int, id long, vector {kind}"

    def spread(batch: pa.RecordBatch, places: list[tuple[int, int, int]]) -> pa.RecordBatch:
        tree, leaf, row = np.array(places, np.int64).reshape(-1, 3).T
        took = batch.take(pa.array(row))
        columns = [pa.array(tree, pa.int32()), pa.array(leaf, pa.int32()), *took.columns]
        return pa.RecordBatch.from_arrays(columns, names=["tree", "leaf", "id", "vector"])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t, tree in enumerate(fitted.value[0]):
                leaves = tree.leaves(matrix(batch.column(1)))
                yield spread(batch, [(t, leaf, row) for row, leaf in enumerate(leaves)])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest, sample = fitted.value
        for batch in batches:
            for row, query in enumerate(matrix(batch.column(1))):
                met = spread(batch, [(t, leaf, row) for t, leaf in visits(forest, query, share)])
                within = np.full(met.num_rows, distance_within(sample, query, nearest + 1))
                within[: len(forest)] = np.inf  # enough neighbours, should the search miss some of the nearest
                yield met.append_column("within", pa.array(within))

    key = ["tree", "leaf", "block", "part"]
    shelves = filed.mapInArrow(file, schema).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    shelves = shelves.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    walks = distinct.mapInArrow(walk, f"{schema}, within double").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    walks = walks.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    met = walks.groupBy(*key).cogroup(shelves.groupBy(*key)).applyInArrow(
        nearest_in_leaf(nearest + 1), "asked long, vec_id long, score double"
    )
    best = Window.partitionBy("asked").orderBy("score", "vec_id")
    found = met.distinct().withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= nearest + 1)
    named = asked.select("vector", F.col("id").alias("query_id")).join(
        distinct.select("vector", F.col("id").alias("asked")), "vector"
    )
    own = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        named.drop("vector").join(found, "asked").where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= nearest)
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, to watch how close a corpus's texts lie."""
    table = read_table(spark, base, "embeddings")
    return nearest_vectors(table, table.where(F.col("vec_id") % 100 == 0))
