"""Deduplication against brute force on small made-up texts with copies, edits, blanks and ties."""

import hashlib
import random
from collections import Counter
from itertools import combinations

import pytest

from shelfwise.llm.components import connected_components
from shelfwise.llm.loser_tree import front_coded, merge_runs, shared_length
from shelfwise.llm.near_duplicates import near_duplicate_groups, near_duplicate_links, rare_pairs
from shelfwise.llm.repeated_lines import without_repeated_lines
from shelfwise.llm.repeated_passages import SHORTEST, without_repeated_passages


def made_texts() -> list[str | None]:
    chance = random.Random(3)

    def prose(n: int) -> str:
        return " ".join("".join(chance.choices("abcdeé", k=chance.randint(2, 7))) for _ in range(n))

    base, passage = prose(150), prose(60)
    edited = []
    for _ in range(12):
        words = base.split(" ")
        for _ in range(chance.randint(0, 6)):
            words[chance.randrange(len(words))] = prose(1)
        edited.append(" ".join(words))
    shared = [f"{prose(chance.randint(0, 40))}\n{passage}\n{prose(20)}" for _ in range(6)]
    lines = ["  A repeated LINE here ", "a repeated line here", "short", "short"]
    odd = [None, "", " \t", "one", "ONE", "aaaa " * 200, "aaaa " * 90, "x" * 450, "\n\n\n", "\n".join(lines)]
    return [*edited, *shared, *odd, "\n".join([*lines, prose(5)]), edited[0], edited[0].upper()]


TEXTS = made_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, n_lines string").repartition(3)


def smallest_reachable(nodes, links) -> dict:
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicate_groups(docs):
    sets = []
    for text in TEXTS:
        words = (text or "").lower().split() if text is None or text.isascii() else text.encode().lower().decode().split()
        n = min(5, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    links = [(a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    label = smallest_reachable(range(len(sets)), links)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_links_between_the_last_members_of_a_bucket(spark):
    sets = {i: [100 * i + k for k in range(8)] for i in range(12)}
    sets[11] = [*sets[10][:7], 5000]
    members = spark.createDataFrame([(b, i, 8) for b in (1, 2) for i in sets], "bucket long, id long, n long")
    shingles = spark.createDataFrame(list(sets.items()), "id long, shingles array<long>")
    groups = near_duplicate_links(members, shingles, lambda df, _: df.checkpoint())
    assert [tuple(r) for r in groups.collect()] == [(11, 10)]


def test_links_in_a_bucket_of_copies_edited_up_to_the_threshold(spark):
    chance = random.Random(8)
    sets = {}
    for i in range(240):
        base = 1000 * (i % 3)
        kept = chance.sample(range(base, base + 40), chance.randint(28, 40))
        other = chance.sample(range(base + 500, base + 520), chance.randint(0, 6))
        sets[i] = sorted({*kept, *other, *range(9000, 9005), *([10_000 + i] * (i % 2))})  # all share five
    links = [(a, b) for a, b in combinations(sets, 2) if 100 * len({*sets[a]} & {*sets[b]}) >= 75 * len({*sets[a]} | {*sets[b]})]
    label = smallest_reachable(sets, links)
    members = spark.createDataFrame([(1, i, len(s)) for i, s in sets.items()], "bucket long, id long, n long")
    shingles = spark.createDataFrame(list(sets.items()), "id long, shingles array<long>")
    groups = near_duplicate_links(members, shingles, lambda df, _: df.checkpoint())
    assert {r.id: r.component for r in groups.collect()} == {i: c for i, c in label.items() if i != c}


def test_a_shared_passage_brings_no_pairs(spark):
    sets = {i: [*range(60), *range(100 * (i + 1), 100 * (i + 1) + 40)] for i in range(50)}  # three fifths in common
    members = spark.createDataFrame([(i, 100, i) for i in sets], "id long, n long, component long")
    shingles = spark.createDataFrame(list(sets.items()), "id long, shingles array<long>")
    assert rare_pairs(members, shingles, lambda df, _: df.checkpoint()).count() == 0


def test_repeated_lines(docs):
    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()

    first: dict[str, int] = {}
    for i, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    for row in without_repeated_lines(docs, bits=1 << 16).collect():
        lines = (TEXTS[row.doc_id] or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == row.doc_id]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_a_common_line_and_a_text_of_very_many_repeated_lines(spark):
    long = "\n".join(f"number {i} of the repeated lines" for i in range(60_000))
    rows = [(7, long), (8, f"mine alone\n{long}\n"), *[(i, f"held by very many\n{i}") for i in range(100, 400)]]
    got = {r.doc_id: r for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[7].text == long and got[7].n_dropped == 0
    assert (got[8].text, got[8].n_lines, got[8].n_dropped) == ("mine alone\n", 60_002, 60_000)
    assert got[100].text == "held by very many\n100"
    assert all(got[i].text == str(i) for i in range(101, 400))


def test_repeated_passages(docs):
    data = [(t or "").encode() for t in TEXTS]
    seen = Counter(d[i : i + SHORTEST] for d in data for i in range(len(d) - SHORTEST + 1))
    for row in without_repeated_passages(docs).collect():
        text = data[row.doc_id]
        gone = [False] * len(text)
        for i in range(len(text) - SHORTEST + 1):
            if seen[text[i : i + SHORTEST]] > 1:
                gone[i : i + SHORTEST] = [True] * SHORTEST
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert hashlib.sha256(bytes(row.kept)).digest() == hashlib.sha256(kept).digest()
        assert sum(s.stop - s.start for s in row.removed) == sum(gone)
        assert len(row.removed) == sum(g and not before for g, before in zip(gone, [False, *gone]))
    assert without_repeated_passages(docs.limit(0)).count() == 0


def test_loser_tree_merges_and_knows_shared_prefixes():
    chance = random.Random(1)
    for count in (0, 1, 2, 5, 9):
        runs = [["".join(chance.choices("ab", k=chance.randint(0, 12))).encode() for _ in range(chance.randint(0, 30))] for _ in range(count)]
        merged = list(merge_runs([front_coded([(s, s) for s in run]) for run in runs]))
        strings = [s for _, s, _ in merged]
        assert strings == sorted(s for run in runs for s in run) == [v for _, _, v in merged]
        assert [n for n, _, _ in merged[1:]] == [shared_length(a, b) for a, b in zip(strings, strings[1:])]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, i) for i in range(40, 60)] + [(70, 70), (81, 80)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), lambda df, _: df.checkpoint())
    label = smallest_reachable({n for link in links for n in link}, links)
    assert {r.id: r.component for r in got.collect()} == {n: c for n, c in label.items() if n != c}
