"""Importance resampling: draw documents that resemble a target collection.

Words are runs of ASCII letters and digits and of other non-ASCII characters, with A-Z
lower-cased; features are all single words and pairs of neighbours, hashed into buckets.

1. *Weights.*  Bucket counts over all documents and over all target texts give each
   bucket's gain, a scaled log ratio of smoothed shares.  The gains are one small array
   (its size is a parameter), by which every text is scored: a document's weight is the
   mean gain of its features.
2. *Draw.*  Gumbel noise from a hash of the seed and the document's id is added to the
   weight, so taking the highest scores draws without replacement with odds by weight.
   The same documents give the same draw, however they are divided.
3. *Ranks.*  A distributed radix sort over score and id ranks the documents.

Defined cases: texts that are null, empty or without words have no features and weight
0; documents without an id count towards the buckets but have no score and are never
drawn; repeated rows are documents of their own.  Other columns of the input are not
returned, so none can clash.
"""

from __future__ import annotations

import math
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.llm.bpe import text_slices
from stagewise.llm.radix import radix_ranks
from stagewise.llm.tables import written

N_BUCKETS = 10_000
SCALE = 1000
MIN_WORDS = 20

#: Lower-cases A-Z and turns every byte that is in no word into a space.
_WORD_BYTES = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))


def features(text: str | None, n_buckets: int) -> np.ndarray:
    """Buckets of all features: those of n words, then those of n - 1 pairs."""
    words = (text or "").encode("utf-8").translate(_WORD_BYTES).split()
    single = list(map(crc32, words))
    # A checksum can be continued: first the space after a word, then the next word.
    pairs = map(crc32, words[1:], map(crc32, repeat(b" "), single))
    return np.fromiter((*single, *pairs), np.int64) % n_buckets


def bucket_counts(texts: DataFrame, text_col: str = "text", n_buckets: int = N_BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches):
        counts = np.zeros(n_buckets, np.int64)
        for batch in text_slices(batches, text_col):
            for text in batch.column(text_col).to_pylist():
                counts += np.bincount(features(text, n_buckets), minlength=n_buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    counts = np.zeros(n_buckets, np.int64)
    by_task = texts.select(text_col).mapInArrow(run, "bucket long, n long")
    for bucket, n in by_task.groupBy("bucket").agg(F.sum("n")).collect():  # one row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """floor(SCALE * ln(target share / source share)) per bucket, each count raised by one."""
    sources, targets = (float(counts.sum() + len(counts)) for counts in (source, target))
    return np.array(
        [
            math.floor(SCALE * math.log((t + 1) * sources / ((s + 1) * targets)))
            for s, t in zip(source.tolist(), target.tolist(), strict=True)
        ]
    )


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``n_words``, ``n_features`` and ``weight`` of each document."""

    def run(batches):
        for batch in text_slices(batches, text_col):
            found = [features(text, len(gains)) for text in batch.column(text_col).to_pylist()]
            sizes = np.array([len(f) for f in found], np.int64)
            weights = [int(gains[f].sum()) // len(f) if len(f) else 0 for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array((sizes + 1) // 2), pa.array(sizes), pa.array(weights, pa.int64())],
                [id_col, "n_words", "n_features", "weight"],
            )

    schema = T.StructType([docs.schema[id_col]])
    for name in ("n_words", "n_features", "weight"):
        schema = schema.add(name, "long")
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def with_noise(weighed: DataFrame, seed: int, id_col: str = "doc_id") -> DataFrame:
    """Adds ``score``: the weight plus Gumbel noise fixed by seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return weighed.withColumn("score", F.col("weight") + F.floor(-SCALE * F.log(-F.log(uniform))))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    seed: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """(id, n_words, n_features, weight, score, rank) of every row of ``docs``.

    Of the documents with at least ``MIN_WORDS`` words, ``percent`` % are drawn: the
    highest scores, ties to smaller ids (long).  ``rank`` is null for the rest.
    """
    gains = bucket_gains(*(bucket_counts(texts, text_col, n_buckets) for texts in (docs, target)))
    scored = written(with_noise(weigh(docs, gains, id_col, text_col), seed, id_col), "weights")
    takes_part = (F.col("n_words") >= MIN_WORDS) & F.col("score").isNotNull()
    ranked = radix_ranks(scored.where(takes_part).withColumn("_falling", -F.col("score")), ["_falling", id_col])
    drawn = ranked.count() * percent // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("_falling")
    return ranked.unionByName(scored.where(~takes_part), allowMissingColumns=True)
