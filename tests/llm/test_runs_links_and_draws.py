"""Periodic runs, close vectors and importance resampling against plain versions.

All texts and vectors are made up for the tests.
"""

import hashlib
import math
import random
from zlib import crc32

import numpy as np
import pytest

from stagewise.llm import cover_tree, importance, periodic, radix
from stagewise.llm.queries import periodic_run_digests


def plain_runs(words):
    """Every run, by trying all periods at all places."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[start : end + period]
            long_enough = len(stretch) >= max(6, 4 * period)
            if long_enough and not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.append((start, len(stretch), period))
            start = max(end, start + 1)
    return sorted(found)


def test_runs_equal_those_of_all_periods_tried():
    draw = random.Random(1)
    total = 0
    for _ in range(400):
        words = []
        for _ in range(draw.randint(0, 9)):
            unit = [draw.randrange(draw.choice([2, 3, 9])) for _ in range(draw.randint(1, 12))]
            words += unit * draw.randint(1, 7)
        expected = plain_runs(words)
        total += len(expected)
        assert periodic.periodic_runs(np.array(words, np.int64)) == expected
    assert total > 300


def test_runs_with_a_period_whose_words_all_repeat_within_it():
    # Every five words of the period occur twice in it, so the next occurrence of a short gram is too near.
    unit = list(map(int, "0000011111" "0000010111110011010100110110001110010101100011101001010001"))
    assert periodic.periodic_runs(np.array(unit * 5)) == plain_runs(unit * 5)


def test_runs_of_odd_texts(spark):
    texts = [None, "", " \n ", "a", "go " * 9 + "on", "a b c d " * 5, "a b c d " * 5, "x y z\t" * 4 + "漢 字", "no runs here at all"]
    rows = [(i, text, "kept", 1) for i, text in enumerate(texts)] + [(None, "la la la la la la", "kept", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string, runs int").repartition(3)
    found = {row.text: row for row in periodic.find_periodic_runs(docs).collect()}
    assert [tuple(r) for r in found["go " * 9 + "on"].runs] == [(0, 9, 1)]
    assert found["go " * 9 + "on"].collapsed == "go on" and found["a b c d " * 5].collapsed == "a b c d"
    assert found["x y z\t" * 4 + "漢 字"].collapsed == "x y z 漢 字"
    assert found["no runs here at all"].runs == [] and found[None].collapsed == ""
    assert all(row.other == "kept" for row in found.values())

    digests = {row.doc_id: row for row in periodic_run_digests(docs).collect()}
    row = digests[5]
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (1, 0, 20, 4, 5000)
    assert row.runs_sha256 == hashlib.sha256(b"0,20,4\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"a b c d").hexdigest()
    assert digests[0].start is None and digests[0].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_run_digests(docs.limit(0)).collect() == []


def plain_links(rows, threshold):
    """(id, links, component) of each row by comparing all pairs."""
    usable = [i for i, (key, v, label) in enumerate(rows) if None not in (key, v, label) and np.isfinite(v).all() and any(v)]
    width = max(len(rows[i][1]) for i in usable)
    table = np.array([rows[i][1] + [0.0] * (width - len(rows[i][1])) for i in usable])
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    labels = np.array([rows[i][2] for i in usable])
    linked = (table @ table.T >= threshold) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    least = np.array([rows[i][0] for i in usable])
    for _ in usable:
        least = np.minimum(least, np.where(linked, least, 1 << 60).min(axis=1))
    found = [(row[0], 0, row[0]) for row in rows]
    for i, n, component in zip(usable, linked.sum(axis=1), least, strict=True):
        found[i] = (rows[i][0], int(n), int(component))
    return sorted(map(str, found))


def test_close_vectors_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "BLOCK", 60)
    monkeypatch.setattr(cover_tree, "CENTRES", 3)
    draw = np.random.default_rng(3)
    vectors = []
    for label in (0, 1):
        for spread in (0.01, 0.1, 0.2, 0.4) * 3:
            centre = draw.normal(size=8)
            vectors += [((centre + spread * draw.normal(size=8)).tolist(), label) for _ in range(draw.integers(1, 40))]
        vectors += [(draw.normal(size=8).tolist(), label) for _ in range(50)]
    first = vectors[0][0]
    vectors += [(first, 0)] * 20 + [([3 * x for x in first], 0), (first, None), (None, 1), ([0.0] * 8, 1)]
    vectors += [([math.nan] * 8, 1), ([], 1), ([1.0], 1), ([1.0, 0.1], 1)]
    rows = [(i, v, label) for i, (v, label) in enumerate(vectors)] + [(None, first, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)
    found = cover_tree.near_duplicate_vectors(table, 0.93).collect()
    assert sorted(str((r.vec_id, r.n_links, r.component_id)) for r in found) == plain_links(rows, 0.93)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found if r.vec_id is not None)


def test_close_vectors_without_any_and_with_repeated_ids(spark):
    schema = "vec_id long, embedding array<float>, label int, n_links string"
    assert cover_tree.near_duplicate_vectors(spark.createDataFrame([], schema), 0.93).collect() == []
    rows = [(1, [1.0, 0.0], 0, ""), (1, [0.0, 1.0], 0, ""), (2, [0.0, 2.0], 0, ""), (2, [0.0, 2.0], 0, "")]
    found = cover_tree.near_duplicate_vectors(spark.createDataFrame(rows, schema), 0.93).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(1, 0, 1), (1, 2, 1), (2, 2, 1), (2, 2, 1)]


def test_tight_and_distant_nodes_are_settled_without_their_members(monkeypatch):
    draw = np.random.default_rng(0)
    near, far = (c + 0.001 * draw.normal(size=(500, 4)) for c in (np.eye(4)[0], np.eye(4)[1]))
    tree = cover_tree.CoverTree(cover_tree.unit_vectors([*near, *far]))
    compared = []
    plain = cover_tree._distances
    monkeypatch.setattr(cover_tree, "_distances", lambda a, b: compared.append(len(a) * len(b)) or plain(a, b))
    links = cover_tree.tree_links(tree, None, np.ones(1000, np.int64), 0.93)
    assert (links.counts == 499).all() and len(set(links.leader)) == 2
    assert sum(compared) < 1000


@pytest.mark.parametrize("bits", [2, 12])
def test_radix_ranks_equal_a_sort(spark, monkeypatch, bits):
    monkeypatch.setattr(radix, "DIGIT_BITS", bits)
    monkeypatch.setattr(radix, "BLOCK_BITS", 4)
    draw = random.Random(5)
    keys = [(draw.randint(-9, 9), i) for i in range(200)] if bits == 2 else [
        (draw.choice([-(1 << 63), -1, 0, (1 << 63) - 1]), draw.randint(-(1 << 62), 1 << 62)) for _ in range(200)
    ]
    rows = spark.createDataFrame([(*key, "x") for key in keys], "a long, b long, rank string").repartition(5)
    found = radix.radix_ranks(rows, ["a", "b"]).orderBy("rank").collect()
    assert [(r.a, r.b) for r in found] == sorted(keys) and [r["rank"] for r in found] == list(range(1, 201))


def test_radix_ranks_of_equal_keys_and_none(spark):
    rows = spark.createDataFrame([(7, 1)] * 10, "a long, b long").repartition(3)
    assert sorted(r["rank"] for r in radix.radix_ranks(rows, ["a", "b"]).collect()) == list(range(1, 11))
    assert radix.radix_ranks(rows.limit(0), ["a", "b"]).collect() == []


def plain_features(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = "".join(c if not c.isascii() or c.isalnum() else " " for c in lowered).split(" ")
    words = [word for word in words if word]
    return len(words), [crc32(x.encode()) % 10_000 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_resampling_equals_a_plain_draw(spark):
    draw = random.Random(2)
    words = "alpha Beta gamma_delta É漢 x9 y it's z".split(" ")
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 60))) for _ in range(120)] + [None, "", "?!", "Beta " * 25]
    target = ["alpha alpha Beta", None, "x9"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "z " * 30)], "doc_id long, text string").repartition(4)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    found = {r.doc_id: r for r in importance.resample(docs, goal, percent=25, seed=7).collect()}

    features = dict(enumerate(map(plain_features, texts)))
    have, want = np.zeros(10_000), np.zeros(10_000)
    for _, buckets in [*features.values(), plain_features("z " * 30)]:
        np.add.at(have, buckets, 1)
    for text in target:
        np.add.at(want, plain_features(text)[1], 1)
    sizes = have.sum() + 10_000, want.sum() + 10_000
    expected = {}
    for i, (n, buckets) in features.items():
        gains = [math.floor(1000 * math.log((want[b] + 1) * sizes[0] / ((have[b] + 1) * sizes[1]))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = (n, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    order = sorted((i for i in expected if expected[i][0] >= 20), key=lambda i: (-expected[i][3], i))
    ranks = {i: rank for rank, i in enumerate(order[: 25 * len(order) // 100], 1)}
    for i, values in expected.items():
        assert tuple(found[i]) == (i, *values, ranks.get(i))
    assert found[None]["rank"] is None and found[None].score is None
    assert importance.resample(docs.limit(0), goal, percent=25, seed=7).collect() == []
