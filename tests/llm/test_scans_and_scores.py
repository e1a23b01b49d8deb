"""Secret, contamination and licence scans, text quality and nearest vectors on rows built for the tests.

All credentials, notices and texts are made up.
"""

import random
import textwrap
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm.contamination import with_contamination
from shelfwise.llm.licence_notices import fit_notices, with_licence_notices
from shelfwise.llm.licence_texts import STANDARD_TEXTS
from shelfwise.llm.line_quality import N_FEATURES, Field, fit, fit_quality, held_out, training_sample, with_quality
from shelfwise.llm.nearest_vectors import nearest_vectors
from shelfwise.llm.secret_scan import RULES, trigram_query, with_secrets

DOCS = "doc_id long, text string"


def test_secrets(spark):
    texts = {
        0: 'é PassWord = "hunter22" and token: abc', 1: "key AKIA" + "B7" * 8 + " AKIA123", 2: "f" * 23 + " " + "0a" * 12,
        3: None, 4: "", 5: "API_KEY:sk-12345.6 api-key=nothing1", 6: "ſecret=notascii", 7: "secret: token: abcdefgh",
    }
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in with_secrets(spark.createDataFrame(list(texts.items()), DOCS)).collect()}
    assert got == {
        0: [("assign", 2, 22)], 1: [("access", 4, 24)], 2: [("hex", 24, 48)], 3: [], 4: [], 5: [("assign", 0, 18)], 6: [], 7: [],
    }
    assert [trigram_query(r.pattern) is None for r in RULES] == [False, False, True]


def test_secrets_are_those_that_every_rule_finds_in_every_text(spark):
    chance = random.Random(12)
    bits = ["pass", "word", "Token", "secret", "api", "_", "key", "=", ": ", '"', "AKIA", "Q7Z", "0af3", "9c", "é", " ", "\n", "x"]
    texts = ["".join(chance.choices(bits, k=chance.randint(0, 90))) for _ in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], DOCS)
    got = with_secrets(docs).collect()
    assert len(got) == 401 and with_secrets(docs.limit(0)).count() == 0
    found = 0
    for row in got:
        want = []
        for order, rule in enumerate(RULES):
            for match in rule.compiled().finditer(texts[row.doc_id]):
                if len(match[rule.group]) >= rule.shortest:
                    want.append((match.start(), order, match.end()))
        assert [tuple(s) for s in row.secrets] == [(RULES[o].kind, a, b) for a, o, b in sorted(want)]
        found += len(want)
    assert found > 50


def test_line_marginals_equal_those_of_all_labellings():
    chance = np.random.default_rng(1)
    field = Field(chance.normal(size=N_FEATURES), chance.normal(size=(2, 2)), np.zeros(3))
    counts = np.array([3, 1, 7, 2])
    features = chance.normal(size=(counts.sum(), N_FEATURES))
    good, expected = field.marginals(features, counts)
    want, pairs, start = [], np.zeros((2, 2)), 0
    for n in counts:
        scores = features[start : start + n] @ field.weights
        labellings = np.array(list(product([0, 1], repeat=int(n))))
        weight = np.exp(labellings @ scores + field.pairs[labellings[:, :-1], labellings[:, 1:]].sum(axis=1))
        weight /= weight.sum()
        want.extend(weight @ labellings)
        np.add.at(pairs, (labellings[:, :-1], labellings[:, 1:]), weight[:, None])
        start += n
    assert np.allclose(good, want) and np.allclose(expected, pairs)


def test_contamination(spark):
    item = "One two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    benchmark = spark.createDataFrame([(1, item), (2, "tiny item"), (3, None), (4, "?!"), (1, item)], "item_id long, text string")
    inside = item.lower().replace(" ", " - ")
    docs = spark.createDataFrame(
        [(0, f"É so: {inside}!"), (1, "a TINY, item"), (2, "tiny items"), (3, None), (4, "w " * 60 + "tiny item")], DOCS
    )
    got = {r.doc_id: r for r in with_contamination(docs, benchmark).collect()}
    assert [(got[i].n_words, got[i].n_hit, got[i].items, got[i].contaminated) for i in range(5)] == [
        (16, 14, ["1"], True), (3, 2, ["2"], True), (2, 0, [], False), (0, 0, [], False), (62, 2, ["2"], False),
    ]
    assert [tuple(s) for s in got[0].spans] == [(6, 6 + len(inside))]
    assert not with_contamination(docs, benchmark.limit(0)).where("contaminated").count()


def test_contamination_in_parts_and_against_every_window(spark):
    chance = random.Random(6)
    words = ["Alpha", "beta", "Gamma-", "delta9", "é", "zeta"]

    def text(n: int) -> str:
        return chance.choice([" ", "\n", ", "]).join(chance.choices(words, k=n))

    items = [(i, text(chance.choice([0, 1, 2, 5, 20]))) for i in range(40)]
    texts = [text(chance.randint(0, 60)) for _ in range(40)] + [f"{text(9)} {t} {text(9)}" for _, t in items]

    def plain(t: str) -> list[str]:
        return "".join(c if c.isalnum() else " " for c in t.lower()).split()

    benchmark, docs = spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(enumerate(texts), DOCS)
    one = {r.doc_id: r for r in with_contamination(docs, benchmark, window=4).collect()}
    for i, t in enumerate(texts):
        own, hit, found = plain(t), set(), set()
        for item, other in items:
            other = plain(other)
            n = min(4, len(other))
            windows = [other[k : k + n] for k in range(len(other) - n + 1)] if n else []
            for at in range(len(own)):
                if own[at : at + n] in windows:
                    hit |= set(range(at, at + n))
                    found.add(str(item))
        assert (one[i].n_words, one[i].n_hit, one[i].items) == (len(own), len(hit), sorted(found))
    parts = {r.doc_id: r for r in with_contamination(docs, benchmark, window=4, part_bytes=600).collect()}
    assert parts == one


def test_licences_are_not_mistaken_for_others(spark):
    chance = random.Random(2)
    prose = [" ".join("".join(chance.choices("aeorst", k=5)) for _ in range(12)) for _ in range(200)]
    wanted = {
        "Licensed under CC BY-SA 4.0.": {"cc-by-sa"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": {"cc-by-sa"},
        "Licensed under CC BY-ND 4.0.": {"cc-by-nd"},
        "Licensed under CC BY 4.0.": {"cc-by"},
        "Licensed under CC BY-NC-SA 4.0.": set(),
        "This library is licensed under the GNU Lesser General Public License.": {"lgpl"},
        "Licensed under the GNU Lesser General Public License, version 2.1.": {"lgpl"},
        "This work is licensed under the GNU General Public License, version 2.": {"gpl"},
        "Released under the ISC License.": {"isc"},
        "Released under the MIT License.": {"mit"},
        "Licensed under the Eclipse Public License, Version 2.0.": set(),
        "Released under the Zlib License.": set(),
        "Mozilla Public License, v. 2.0": {"mpl"},
    }
    docs = spark.createDataFrame(list(enumerate([*wanted, *wanted, *prose])), DOCS)
    model = fit_notices(docs.where(f"doc_id >= {2 * len(wanted)}"))
    got = {r.doc_id: {n.family for n in r.notices if n.confirmed} for r in with_licence_notices(docs, model).collect()}
    assert {text: got[i] for i, text in enumerate(wanted)} == wanted
    assert [got[i + len(wanted)] for i in range(len(wanted))] == list(wanted.values())  # repeated rows
    assert with_licence_notices(docs.limit(0), model).count() == 0


def test_licence_notices(spark):
    chance = random.Random(2)
    prose = [" ".join("".join(chance.choices("aeorst", k=5)) for _ in range(12)) for _ in range(200)]
    texts = [f"{prose[0]}\nReleased under the MIT License.\n{prose[1]}", "All rights reserved.", None, "", *prose]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = {r.doc_id: [(n.line, n.family, n.confirmed) for n in r.notices] for r in with_licence_notices(docs, fit_notices(docs)).collect()}
    assert got[0] == [(1, "mit", True)] and got[1] == [(0, "reserved", True)]
    assert not any(got[i] for i in range(2, len(texts)))


def test_standard_licence_texts_and_notices_inside_paragraphs(spark):
    chance = random.Random(6)

    def prose(n: int) -> str:
        return " ".join("".join(chance.choices("aeorst", k=5)) for _ in range(n))

    copyright = "Copyright (c) 2020 A. Person\n\n"  # an invented holder
    texts, expected = [prose(30) for _ in range(200)], [[]] * 200
    for family in ("mit", "gpl", "apache", "bsd"):
        whole = STANDARD_TEXTS[family].strip()
        wrapped = "\n".join(line for paragraph in whole.split("\n") for line in textwrap.wrap(paragraph, 76))
        for text in (whole, wrapped, whole.replace("\n", " "), f"{prose(90)} {whole.split(chr(10))[0]} {prose(90)}"):
            texts.append(copyright + text)
            expected.append([family])
    texts.append(f"{prose(20)}. Licensed under CC BY 4.0. {prose(300)}")
    texts.append(f"{prose(50)} licensed under CC BY-NC 4.0 {prose(50)}. All rights reserved. {prose(9)}")
    texts.append("All the rights of any person, and the terms of use of the software, without limitation.")
    expected += [["cc-by"], ["cc-by-nc", "reserved"], []]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = with_licence_notices(docs, fit_notices(docs)).collect()
    assert {r.doc_id: sorted({n.family for n in r.notices if n.confirmed}) for r in found} == dict(enumerate(expected))


def test_quality_is_learnt_from_texts_of_every_length(spark):
    chance = random.Random(7)
    good = ["\n".join("".join(chance.choices("aeorst  ", k=60)) for _ in range(120)) for _ in range(30)]
    bad = [" ".join([chance.choice(["BUY!!", "###"])] * 20) for _ in range(30)]
    docs = spark.createDataFrame(enumerate([*good, *bad]), DOCS)
    labels = docs.selectExpr("doc_id", "int(doc_id < 30) quality")
    scored = with_quality(docs, fit_quality(docs, labels)).collect()
    assert all(r.predicted == (r.doc_id < 30) for r in scored)
    assert len(training_sample(docs, labels, 40, 30_000, "doc_id", "text")) < 40


def test_quality_of_texts_not_trained_on(spark):
    chance = random.Random(4)

    def text(bad: bool) -> str:
        lines = [" ".join("".join(chance.choices("aeorst", k=chance.randint(2, 9))) for _ in range(15)) for _ in range(5)]
        if bad:
            lines[chance.randrange(5)] = " ".join([chance.choice(["BUY!!", "###", "go go"])] * 20)
        return "\n".join(lines)

    labels = [i % 3 != 0 for i in range(300)]
    field = fit([text(not good) for good in labels], [int(good) for good in labels])
    rows = [(i, text(i % 2 == 0)) for i in range(100)] + [(100, None), (101, "")]
    scored = {r.doc_id: r for r in with_quality(spark.createDataFrame(rows, DOCS), field).collect()}
    assert sum(scored[i].predicted == i % 2 for i in range(100)) >= 95
    assert scored[100].score == scored[101].score and 0 <= scored[100].score <= 1
    assert fit([], []).scores(["x"]).shape == (1,)
    held = spark.range(1000).select(held_out("id").alias("h")).where("h").count()
    assert 150 < held < 250


def test_nearest_vectors(spark):
    chance = np.random.default_rng(5)
    vectors = chance.normal(size=(1500, 16)).round(3)
    vectors[100:400] = vectors[0]  # one vector with many copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2100, [0.0] * 16), (2200, [float("nan")] * 16), (2300, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in nearest_vectors(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 1500, 100))
    hits = 0
    for query, found in got.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        true = [int(i) for i in np.lexsort((np.arange(1500), distance)) if i != query][:10]
        hits += len({i for i, _ in found} & set(true))
        assert len(found) == 10 and found == sorted(found, key=lambda f: (f[1], f[0]))
        assert all(abs(score - distance[i]) < 1e-12 for i, score in found)
        if query in (0, 100, 200, 300):
            assert [i for i, _ in found] == true
    assert hits >= 0.9 * 10 * len(got)
    few = table.where("vec_id < 5")
    assert nearest_vectors(few, few.where("vec_id = 0")).count() == 4
    assert nearest_vectors(table.limit(0), table).count() == 0
