"""States as of a time, and samples with estimated totals."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from stagewise.operators.ordering import with_last_known
from stagewise.operators.sampling import priority_sample


def test_last_known_values_cross_the_borders_of_a_hot_key(spark):
    draw = random.Random(3)
    rows = [("hot" if draw.random() < 0.9 else f"k{draw.randint(0, 5)}", i, i if draw.random() < 0.01 else None) for i in range(4000)]
    frame = spark.createDataFrame(rows, "k string, t long, v long").repartition(5)
    found = with_last_known(frame, "k", ["t"], "v", "known", "early", partitions=6)
    last, first = {}, {}
    expected = {}
    for k, t, v in rows:
        if v is not None:
            last[k] = v
            first.setdefault(k, v)
        expected[t] = last.get(k)
    assert {r.t: (r.known, r.early) for r in found.collect()} == {t: (expected[t], first.get(k)) for k, t, _ in rows}
    spread = frame.repartitionByRange(6, "k", "t").filter("k = 'hot'").select(F.spark_partition_id()).distinct().count()
    assert spread >= 4


def test_sample_is_repeatable_and_estimates_totals(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice(["A", "A", "A", None]), round(draw.lognormvariate(3, 2), 2) * draw.choice([1, -1])) for i in range(9000)]
    rows = [r for r in rows if r[2]] + [(9000 + i, "few", float(i + 1)) for i in range(50)]
    frame = spark.createDataFrame(rows, "id long, g string, amount double")
    found = priority_sample(frame, "g", "id", "amount", 500).collect()
    assert sorted(found) == sorted(priority_sample(frame.repartition(7, "amount"), "g", "id", "amount", 500).collect())
    amounts = {i: amount for i, _, amount in rows}
    groups, totals = defaultdict(list), defaultdict(float)
    for _, g, amount in rows:
        totals[g] += abs(amount)
    for r in found:
        groups[r.g].append(r)
        assert r.amount == amounts[r.id] and r.estimate >= abs(r.amount)
    assert {g: len({r.id for r in taken}) for g, taken in groups.items()} == {"A": 500, None: 500, "few": 50}
    for g, taken in groups.items():
        assert abs(sum(r.estimate for r in taken) - totals[g]) <= (0 if g == "few" else 0.15 * totals[g])
    # Large amounts are likelier: the sample holds far more of the total than of the rows.
    assert sum(abs(r.amount) for r in groups["A"]) > 0.5 * totals["A"]
    assert priority_sample(frame.limit(0), "g", "id", "amount", 5).collect() == []
