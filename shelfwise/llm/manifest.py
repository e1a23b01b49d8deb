"""A Merkle manifest of a dataset: one root hash, and for every row a proof that it belongs under it.

Each row is a leaf. Rows of one group (a source, say) form a tree in the
order of their ids, where every ``FANOUT`` consecutive nodes hash to one; the
groups' roots form one more tree in the same way.

A group may hold a third of all rows, so its leaves are dealt out in aligned
blocks of ``FANOUT ** BLOCK_LEVELS``. A block hashes its own subtree in one
task. What lies above is exchanged as in a butterfly: in each round, every
block trades the root it knows for those of its neighbours in an aligned
group, and hashes the common ancestor itself. After a number of rounds that
grows with the logarithm of the blocks, every block knows the root and its own
proof, and nothing has to be sent down again.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.texts import documents
from shelfwise.operators.movement import rank_across_tasks
from shelfwise.plans.common import fresh_folder, store_table

FANOUT = 3
BLOCK_LEVELS = 7
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Siblings on the way from a node to the root, level by level: those before it and those after it, joined.
PROOF = "array<struct<before:string,after:string>>"


def hashed(*parts: Column) -> Column:
    """SHA-256 of the parts' joined text, in lowercase hex."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_hash(*values: Column) -> Column:
    """Hash of a row's values, each with its length in bytes, so that no two rows are written alike."""
    texts = [v.cast("string") for v in values]
    return hashed(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, level: hashed(level["before"], node, level["after"]))


def proof_hash(proof: Column) -> Column:
    """One hash for all siblings of a proof."""
    return hashed(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""))


def subtree(nodes: list[str], levels: int | None) -> tuple[str, list[list[dict[str, str]]]]:
    """The root over ``nodes`` and each one's proof; ``levels`` None stops where one node remains."""
    proofs: list[list[dict[str, str]]] = [[] for _ in nodes]
    width = 1
    while len(nodes) > 1 if levels is None else levels > 0:
        runs = [nodes[i : i + FANOUT] for i in range(0, len(nodes), FANOUT)]
        sides = [
            {"before": "".join(run[:i]), "after": "".join(run[i + 1 :])} for run in runs for i in range(len(run))
        ]
        for i, proof in enumerate(proofs):
            proof.append(sides[i // width])
        nodes = [sha256("".join(run).encode()).hexdigest() for run in runs]
        width *= FANOUT
        levels = None if levels is None else levels - 1
    return nodes[0], proofs


def exchanged(nodes: DataFrame) -> DataFrame:
    """Root and proof of every node, for nodes (tree, place, size, node) with places 0 to size - 1 in each tree.

    In the round where nodes stand for ``span`` places each, the places under
    one node all know its hash. Each sends it to the place in the same
    position under the neighbouring nodes; where a node at the end of a tree
    has fewer places, these serve the missing ones in turn.
    """
    known = nodes.withColumn("proof", F.array().cast(PROOF))
    largest = nodes.agg(F.max("size")).first()[0] or 0
    span = 1
    while span < largest:
        width = F.lit(span).cast("long")
        known = known.withColumn("at", F.floor(F.col("place") / width)).withColumn("digit", F.col("at") % FANOUT)
        own, within = F.least(width, F.col("size") - F.col("at") * width), F.col("place") % width
        receivers = []
        for digit in range(FANOUT):
            start = (F.col("at") - F.col("digit") + digit) * width
            theirs = F.least(width, F.col("size") - start)
            receivers.append(
                F.when(F.col("digit") == digit, F.array("place"))
                .when(within < theirs, F.sequence(start + within, start + theirs - 1, own))
                .otherwise(F.array().cast("array<long>"))
            )
        sent = known.withColumn("to", F.explode(F.concat(*receivers))).select(
            "tree", "size", F.col("to").alias("place"), F.struct("digit", "node").alias("heard"),
            F.when(F.col("to") == F.col("place"), F.struct("digit", "proof")).alias("own"),
        )
        met = sent.groupBy("tree", "place").agg(
            F.first("size").alias("size"), F.array_sort(F.collect_list("heard")).alias("run"),
            F.first("own", ignorenulls=True).alias("own"),
        )

        def side(keep) -> Column:
            return F.array_join(F.transform(F.filter("run", keep), lambda h: h["node"]), "")

        level = F.struct(
            side(lambda h: h["digit"] < F.col("own.digit")).alias("before"),
            side(lambda h: h["digit"] > F.col("own.digit")).alias("after"),
        )
        unfinished = F.col("size") > width
        known = met.select(
            "tree", "place", "size",
            F.when(unfinished, hashed(side(lambda h: F.lit(True)))).otherwise(F.col("run")[0]["node"]).alias("node"),
            F.when(unfinished, F.concat("own.proof", F.array(level))).otherwise(F.col("own.proof")).alias("proof"),
        )
        span *= FANOUT
    return known.select("tree", "place", F.col("node").alias("root"), "proof")


def with_proofs(leaves: DataFrame, group: str, order: str, leaf: str = "leaf", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``subroot`` (its group's root), ``root`` and ``proof`` to every row of ``leaves``.

    ``proof`` lists the siblings from the leaf to the root. Groups stand in
    binary order with NULL first, rows by ``order`` with NULL first, and rows
    that tie there by their leaf. An empty table gives no rows.
    """
    folder = fresh_folder(leaves.sparkSession, "manifest")
    named = leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("order"), F.col(leaf).alias("node"), F.struct(*leaves.columns).alias("given"),
    )

    def store(name: str):
        return lambda df: store_table(df, f"{folder}/{name}")

    placed = rank_across_tasks(named, ["tree"], ["order", "node"], [False, False], store("leaves"), out="place")
    sizes = store_table(placed.groupBy("tree").agg(F.max("place").cast("long").alias("size")), f"{folder}/sizes")
    block = FANOUT**block_levels
    dealt = placed.join(sizes, "tree").select(
        "tree", "size", F.floor((F.col("place") - 1) / block).alias("block"), "place", "node", "given"
    )

    def climb(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        root, proofs = subtree(rows["node"].to_pylist(), block_levels if rows["size"][0].as_py() > block else None)
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return rows.drop_columns(["place", "node"]).append_column("below", pa.array(proofs, kind)).append_column(
            "node", pa.array([root] * len(proofs))
        )

    given = placed.schema["given"].dataType.simpleString()
    schema = f"tree string, size long, block long, given {given}, below {PROOF}, node string"
    blocks = store_table(dealt.groupBy("tree", "block").applyInArrow(climb, schema), f"{folder}/blocks")
    tops = blocks.groupBy("tree", "block").agg(
        F.ceil(F.first("size") / block).alias("size"), F.first("node").alias("node")
    )
    tops = exchanged(tops.withColumnRenamed("block", "place")).withColumnRenamed("place", "block")
    tops = store_table(tops.withColumnsRenamed({"root": "subroot", "proof": "within"}), f"{folder}/groups")
    roots = tops.where("block = 0").select(F.lit("").alias("all"), "tree", "subroot")
    roots = rank_across_tasks(roots, ["all"], ["tree"], [False], store("roots"), out="place")
    roots = roots.select("tree", (F.col("place") - 1).alias("place"), F.col("subroot").alias("node"))
    total = F.lit(roots.count()).cast("long")
    above = exchanged(roots.select(F.lit("").alias("tree"), "place", total.alias("size"), "node")).drop("tree")
    paths = tops.join(roots.join(above, "place").select("tree", "root", F.col("proof").alias("above")), "tree")
    kept = [F.col("given")[c].alias(c) for c in leaves.columns if c.lower() not in ("subroot", "root", "proof")]
    return blocks.drop("node").join(paths, ["tree", "block"]).select(
        *kept, "subroot", "root", F.concat("below", "within", "above").alias("proof")
    )


def verified_documents(spark: SparkSession, base: str) -> DataFrame:
    """A manifest of all documents by source, tried out on texts that have lost their line breaks.

    Every document gets its leaf, proof hash and roots. For every document
    whose id has an even CRC-32, the root is worked out again from a copy of
    its text without line breaks, as a careless export would leave it; such a
    copy must fail ``verified`` unless the text had no line breaks.
    """
    values = {name: F.col(name) for name in DOCUMENT_FIELDS}
    careless = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    exported = values | {"text": F.when(careless, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))}
    leaves = documents(spark, base).select(
        "doc_id", "source", leaf_hash(*values.values()).alias("leaf"), leaf_hash(*exported.values()).alias("exported")
    )
    proven = with_proofs(leaves, "source", "doc_id")
    checked = proven.withColumn("folded_root", folded(F.col("exported"), F.col("proof")))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", proof_hash(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
