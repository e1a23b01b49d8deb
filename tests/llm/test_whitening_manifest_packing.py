"""Whitening against NumPy, manifests against a plain recursive tree, and packing against the tokens themselves."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.manifest import DOCUMENT_FIELDS, folded, leaf_hash, proof_hash, with_proofs
from shelfwise.llm.packing import packed_documents
from shelfwise.llm.token_counts import TOKENIZER_FILE
from shelfwise.llm.whitening import eigenvalues_above, leading_components, whitened_vectors

VECTORS = "vec_id long, embedding array<float>, whitened string"


def test_eigenvalue_counts_and_components():
    chance = np.random.default_rng(5)
    for n in (1, 2, 7, 40):
        turned, _ = np.linalg.qr(chance.standard_normal((n, n)))
        for values in (chance.standard_normal(n), np.repeat([4.0, 1.0], n)[::2][:n], np.arange(n) + 1.0):
            matrix = (turned * values) @ turned.T
            matrix = (matrix + matrix.T) / 2
            for shift in (-0.7, 0.1, 2.5):
                assert eigenvalues_above(matrix, shift) == (values > shift).sum()
            square = matrix @ matrix
            found, vectors = leading_components(square, 4)
            assert np.allclose(found, np.sort(values**2)[::-1][:4], rtol=1e-12, atol=0)
            assert np.allclose(square @ vectors.T, vectors.T * found, atol=1e-11)
            assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1
    assert len(leading_components(np.zeros((3, 3)))[0]) == 0


def test_whitened_vectors(spark):
    chance = np.random.default_rng(2)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(chance.standard_normal((300, 6)) * [3, 2, 1.5, 1, 0.5, 0.1])]
    rows += [(300 + i, rows[0][1], "copy") for i in range(50)] + [(400, [0.0] * 6, None), (None, rows[1][1], None)]
    odd = [(500, None, "x"), (501, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (502, [float("nan")] * 6, "x"), (503, [float("inf")] * 6, "x")]
    table = spark.createDataFrame(rows + odd, VECTORS).repartition(5)
    got = whitened_vectors(table).collect()
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v, _ in rows}
    distinct = np.unique(np.array(list(whole.values())), axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(got) == 4 * len(rows) and n == 301
    signs = {}
    for row in got:
        e, v = values[-row.component], vectors[:, -row.component]
        want = (whole[row.vec_id] - total / n) @ v / np.sqrt(e)
        sign = signs.setdefault(row.component, np.sign(want * row.whitened))
        assert row.whitened == pytest.approx(sign * want, abs=1e-9)
        assert row.n == n and row.deviation == int(((n * whole[row.vec_id] - total) ** 2).sum())
        assert row.explained == pytest.approx(e / values.sum(), rel=1e-10) and row.identity_error < 1e-9


def test_whitening_without_spread_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], VECTORS)
    assert whitened_vectors(same).count() == whitened_vectors(same.limit(0)).count() == 0
    far = spark.createDataFrame([(i, [i * 1e8, 0.0], "x") for i in range(40)], VECTORS)
    assert [r.deviation for r in whitened_vectors(far).where("vec_id = 0").collect()] == [None]  # past a long
    with pytest.raises(ValueError):
        whitened_vectors(same.union(spark.createDataFrame([(3, [1.0], "x")], VECTORS)))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """Root and every leaf's joined siblings."""
    around, places = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for leaf, at in enumerate(places):
            around[leaf] += "".join(n for i, n in enumerate(runs[at // 3]) if i != at % 3)
        nodes, places = [digest("".join(run)) for run in runs], [at // 3 for at in places]
    return nodes[0], around


@pytest.mark.parametrize("block_levels", [1, 2])
def test_manifest(spark, block_levels):
    chance = random.Random(4)
    sizes = {None: 2, "a": 1, "": 3, "B": 29, "é": 82, "zz": 10, "~": 4}
    rows = [[source, "en", 3, chance.choice(["x\ny", "", None, "é\n", "plain"])] for source, n in sizes.items() for _ in range(n)]
    chance.shuffle(rows)
    rows = [[i if i else None, *row, "clash"] for i, row in enumerate(rows)]
    rows += [list(rows[5]), list(rows[6])]  # repeated rows
    schema = "doc_id long, source string, lang string, n_chars int, text string, root string"
    docs = spark.createDataFrame(rows, schema).repartition(4)
    leaves = docs.withColumn("leaf", leaf_hash(*[F.col(c) for c in DOCUMENT_FIELDS]))
    proven = with_proofs(leaves, "source", "doc_id", block_levels=block_levels)
    got = proven.withColumns({"folded": folded(F.col("leaf"), F.col("proof")), "around": proof_hash(F.col("proof"))}).collect()

    def written(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups: dict = {}
    for row in rows:
        leaf = digest("".join(map(written, row[:5])))
        groups.setdefault(row[1], []).append((-1 if row[0] is None else row[0], leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, leaf in sorted(groups[s])]) for s in names}
    root, above = plain_tree([trees[s][0] for s in names])
    want = sorted(
        (leaf, trees[s][0], digest(around + above[k]))
        for k, s in enumerate(names) for (_, leaf), around in zip(sorted(groups[s]), trees[s][1])
    )
    assert sorted((r.leaf, r.subroot, r.around) for r in got) == want
    assert {(r.root, r.folded) for r in got} == {(root, root)}
    assert with_proofs(leaves.limit(0), "source", "doc_id").count() == 0


def test_packing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    chance = random.Random(1)
    texts = [" ".join(chance.choices(["a", "tree", "don't", "ΟΔΟΣ", "日本", "unfoldingly"], k=chance.randint(0, 90))) for _ in range(400)]
    texts += [None, "", "word " * 5000, "<|endoftext|> x", texts[0], "\U0001fae8 new"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, START string")
    tokenizer = Tokenizer.from_file(path)
    pieces: dict = {}
    windows: dict = {}
    for row in packed_documents(docs.repartition(3), path, window=64).collect():
        pieces.setdefault(row.doc_id, []).append(row)
        windows.setdefault(row.sequence_id, []).append(row)
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r.start)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    for rows in windows.values():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == np.cumsum([0, *[r.length for r in rows]])[:-1].tolist()
        total = sum(r.length for r in rows)
        assert total <= 64 and total & (total - 1) == 0  # full, or a power of two: no padding
    assert packed_documents(docs.limit(0), path).count() == 0
