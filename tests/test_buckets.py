"""A keyed target of base and deltas holds what its batches leave, and writes only what they touch."""

import os
import random

from pyspark.sql import types as T

from stagewise.streaming.buckets import COMPACT_AFTER, BucketedTarget

SCHEMA = T.StructType().add("k", "long").add("v", "string").add("op", "string")


def folders(root, kind, version):
    path = f"{root}/{kind}/version={version}"
    return {name for name in os.listdir(path) if name.startswith("bucket=")} if os.path.exists(path) else set()


def test_batches_touch_only_their_buckets(spark, scratch):
    target, draw, held = BucketedTarget(spark, scratch, SCHEMA, "k", buckets=5), random.Random(2), {}
    compacted = set()
    for batch_id in range(COMPACT_AFTER + 3):
        keys = draw.sample(range(30), 12) if batch_id % 3 else [7]
        rows = [(k, f"{batch_id}", draw.choice("IUUD")) for k in keys]
        batch = spark.createDataFrame(rows, SCHEMA)
        for _ in range(1 + (batch_id % 4 == 0)):  # a restart applies some batches twice
            target.apply(batch, batch_id)
        for k, v, op in rows:
            held[k] = v
            if op == "D":
                del held[k]
        if len(keys) == 1:
            assert len(folders(scratch, "deltas", batch_id)) == 1
        compacted |= folders(scratch, "base", batch_id)
        assert len(folders(scratch, "base", batch_id)) < 5 or len(keys) > 1
    assert compacted
    found = target.read().collect()
    assert len(found) == len(held) and {r.k: r.v for r in found} == held
    assert found[0].asDict().keys() == {"k", "v"}


def test_an_empty_target(spark, scratch):
    target = BucketedTarget(spark, scratch, SCHEMA, "k")
    assert target.read().collect() == []
    target.apply(spark.createDataFrame([], SCHEMA), 0)
    assert target.read().collect() == []
    for batch_id in range(1, COMPACT_AFTER + 1):
        target.apply(spark.createDataFrame([(1, "gone", "D")], SCHEMA), batch_id)
    assert target.read().collect() == []
