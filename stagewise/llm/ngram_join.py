"""Similarity join of documents on word shingles, with signature trees.

Two documents link when their shingle sets have a Jaccard similarity of at least
the given percentage; linked documents form components.

1. *Sets.*  Texts with equal sets are one set from here on, so exact copies cost
   nothing however many there are.  Each set keeps its ``SAMPLE`` smallest
   shingle hashes, a uniform sample of the set.
2. *Families.*  Sets that share one of ``KEYS`` sampled shingles meet.  Shingles
   that more than ``COMMON`` sets have in their samples are chosen only by sets that
   largely consist of such, so common passages do not bring unrelated texts together.
   Sets whose samples overlap enough belong to one family, as do all that chose a
   common shingle.  Sets of at most ``SAMPLE`` shingles never miss each other.  Longer
   ones can, if hardly any of the shingles that they share is in both samples: about
   one pair in a million exactly at 80%, far fewer above.
3. *Meetings.*  Only families of two or more load their full sets.  A family of one
   block meets as a whole.  In larger ones sets meet by size, as linked sets are of
   nearly equal size.  Where many are, each set is cut into more parts, by hash, than
   two linked sets can have differences, so that these agree in a whole part; only
   sets that share a part meet.  No link is lost, and the copies of a set that are
   sent out depend on its length, not on how many others are like it.
4. *Trees.*  A signature tree over a block of sets that meet holds OR-combined bitmaps
   and size ranges; traversing it against itself drops node pairs whose greatest
   possible overlap is too small, and the rest is compared exactly.  Larger meetings
   are split into blocks, and each pair of blocks is a task of its own.

Tasks return one row per set that has a link, never pairs, and components are
found in Spark.

Defined cases: texts without words have no shingles and link with nothing; null
document ids take no part and get a null component; rows that repeat an id have
the component of that id's smallest reachable one each by their own text.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.llm.bpe import text_slices
from stagewise.llm.components import connected_components
from stagewise.llm.shingles import shingle_sets
from stagewise.llm.tables import written

SAMPLE = 48
KEYS = 20
COMMON = 100
#: Sampled hashes that two sets must share, as a percentage of the smaller sample.
SAMPLE_PERCENT = 40
#: A block holds about this many sets, or fewer if they are long.
BLOCK = 128
BLOCK_SHINGLES = 4_000_000
LEAF = 16
BITS = 1024
#: Tells the parts of a set apart; any large odd number does.
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _set_id(shingles: np.ndarray) -> int:
    return int(np.array(xxhash.xxh3_64_intdigest(shingles.tobytes()), np.uint64).astype(np.int64))


def sketch(docs: DataFrame, size: int, text_col: str = "text") -> DataFrame:
    """(doc_id, set_id, n_shingles, sample) of each document; no set_id without words."""

    def run(batches):
        for batch in text_slices(batches, "text"):
            sets = shingle_sets(batch.column("text").to_pylist(), size)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "set_id": pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "sample": pa.array([s[:SAMPLE].view(np.int64) for s in sets], pa.list_(pa.int64())),
                }
            )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(run, "doc_id long, set_id long, n_shingles long, sample array<long>")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Exact sizes of all intersections of a few sets of distinct values."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1
    shared = count[place] > 1
    table = np.zeros((len(sets), int((count > 1).sum())), np.float32)
    table[owner[shared], column[place[shared]]] = 1
    found = np.rint(table @ table.T).astype(np.int64)
    np.fill_diagonal(found, [len(s) for s in sets])
    return found


class _Groups:
    """Union of positions, each led by the smallest."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)


class SignatureTree:
    """Nodes over sets sorted by size: range of members, size range, the OR of
    their bitmaps, and the most shingles that a member's bitmap hides."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        bits = np.zeros((len(sets), BITS), bool)
        for row, shingles in zip(bits, sets, strict=True):
            row[(shingles % np.uint64(BITS)).astype(np.int64)] = True
        sizes = np.array([len(s) for s in sets])
        hidden = sizes - bits.sum(axis=1)
        self.root = self._node(0, len(sets), bits, sizes, hidden)

    def _node(self, start: int, end: int, bits: np.ndarray, sizes: np.ndarray, hidden: np.ndarray) -> dict:
        middle = (start + end) // 2
        return {
            "range": (start, end),
            "sizes": (int(sizes[start]), int(sizes[end - 1])),
            "bits": bits[start:end].any(axis=0),
            "hidden": int(hidden[start:end].max()),
            "children": [self._node(a, b, bits, sizes, hidden) for a, b in pairwise((start, middle, end))]
            if end - start > LEAF
            else [],
        }

    def leaf_pairs(self, percent: int):
        """Pairs of leaves that may hold sets with enough overlap."""
        stack = [(self.root, self.root)]
        while stack:
            a, b = stack.pop()
            low, high = sorted((a, b), key=lambda node: node["range"])
            if 100 * low["sizes"][1] < percent * high["sizes"][0]:
                continue
            most = int((a["bits"] & b["bits"]).sum()) + min(a["hidden"], b["hidden"])
            least = a["sizes"][0] + b["sizes"][0]
            # overlap >= percent% of the union means (100 + percent) * overlap >= percent * both sizes
            if (100 + percent) * most < percent * least:
                continue
            if not a["children"] and not b["children"]:
                yield a["range"], b["range"]
            elif a is b:
                left, right = a["children"]
                stack += [(left, left), (left, right), (right, right)]
            else:
                stack += [(x, y) for x in a["children"] or [a] for y in b["children"] or [b]]


def links_within(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set, the position of the first one that links reach from it."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    tree, groups = SignatureTree([sets[i] for i in order]), _Groups(len(sets))
    for (a, b), (c, d) in tree.leaf_pairs(percent):
        at = list(range(a, b)) + ([] if a == c else list(range(c, d)))
        if len({groups.find(order[i]) for i in at}) == 1:
            continue
        shared = overlaps([tree.sets[i] for i in at])
        sizes = shared.diagonal()
        linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
        for i, j in np.argwhere(np.triu(linked, 1)).tolist():
            groups.join(order[at[i]], order[at[j]])
    return [groups.find(i) for i in range(len(sets))]


def _edges(ids: list[int], leaders: list[int]) -> pa.Table:
    pairs = [(ids[i], ids[leader]) for i, leader in enumerate(leaders) if i != leader]
    a, b = zip(*pairs, strict=True) if pairs else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _like_samples(group: pa.Table) -> pa.Table:
    """Edges between sets whose samples overlap enough."""
    samples = [np.array(s, np.int64) for s in group.column("sample").to_pylist()]
    shared, groups = overlaps(samples), _Groups(len(samples))
    sizes = shared.diagonal()
    for i, j in np.argwhere(np.triu(100 * shared >= SAMPLE_PERCENT * np.minimum(sizes[:, None], sizes), 1)).tolist():
        groups.join(i, j)
    return _edges(group.column("set_id").to_pylist(), [groups.find(i) for i in range(len(samples))])


def _families(sets: DataFrame) -> DataFrame:
    """(node, component) of sets that may be linked, from (set_id, sample)."""
    tokens = sets.select("set_id", F.posexplode("sample").alias("at", "key"))
    counts = tokens.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = tokens.join(counts, "key").groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("at", "key", "n"))).alias("met"))
    # Common shingles leave their places to the next ones, and have places of their own.
    choice = f"""
        concat(
            filter(transform(filter(met, m -> m.n <= {COMMON}), m -> struct(m.key as key, false as common,
                m.at - size(filter(common, c -> c < m.at)) as rank)), r -> r.rank < {KEYS}),
            if(100 * size(common) >= {SAMPLE_PERCENT} * size(sample),
                transform(slice(filter(met, m -> m.n > {COMMON}), 1, {KEYS}), m -> struct(m.key as key, true as common,
                    m.at as rank)),
                array()))
    """
    chosen = written(
        sets.join(met, "set_id")
        .withColumn("common", F.expr(f"transform(filter(met, m -> m.n > {COMMON}), m -> m.at)"))
        .withColumn("choice", F.expr(choice))
        .select("set_id", "sample", "choice"),
        "chosen-shingles",
    )
    rows = chosen.select("set_id", "sample", F.explode("choice").alias("c")).select("set_id", "sample", "c.key", "c.common")
    common = rows.where("common").select("set_id", "key")
    stars = common.join(common.groupBy("key").agg(F.min("set_id").alias("b")), "key").select(F.col("set_id").alias("a"), "b")
    # Similar sets share many keys, but are compared once for all that the same sets chose.
    rare = rows.where("not common").groupBy("key").agg(F.sort_array(F.collect_list("set_id")).alias("members"))
    groups = rare.where("size(members) > 1").select("members").distinct()
    groups = groups.select(F.xxhash64("members").alias("group"), F.explode("members").alias("set_id"))
    alike = groups.join(chosen.select("set_id", "sample"), "set_id").groupBy("group").applyInArrow(_like_samples, "a long, b long")
    return connected_components(stars.unionByName(alike))


def _blocks() -> Column:
    return F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES))


def meetings(members: DataFrame, percent: int) -> DataFrame:
    """Adds ``meetings`` to (set_id, family, n_shingles, ...): where each set meets others.

    Each is a struct of ``room``, a number that linked sets share, and ``parts``, into how
    many parts sets are cut there; with 0 all sets of the room meet.
    """
    # Linked sets are at most one level apart; the excess of 0.1% absorbs rounding.
    ratio = 100.1 / max(percent, 1)
    level = F.floor(F.log("n_shingles") / math.log(ratio))
    blocks = members.groupBy("family").agg(_blocks().alias("n_blocks"))
    levels = F.when(F.col("n_blocks") > 1, F.array(level - 1, level)).otherwise(F.array(F.lit(None).cast("long")))
    placed = members.join(blocks, "family").select("set_id", "family", "n_shingles", F.explode(levels).alias("level"))
    # Two linked sets, the smaller of n shingles, differ in at most n * (100 - percent) / percent.
    parts = F.floor(F.pow(F.lit(ratio), F.col("level") + 1) * (100 - percent) / max(percent, 1)) + 1
    rooms = placed.groupBy("family", "level").agg(_blocks().alias("n_blocks")).select(
        F.col("family").alias("_family"),
        F.col("level").alias("_level"),
        F.xxhash64("family", "level").alias("room"),
        F.when(F.col("level").isNotNull() & (F.col("n_blocks") > parts), parts).otherwise(0).cast("long").alias("parts"),
    )
    same = (F.col("family") == F.col("_family")) & F.col("level").eqNullSafe(F.col("_level"))
    found = placed.join(rooms, same).groupBy("set_id").agg(F.collect_list(F.struct("room", "parts")).alias("meetings"))
    return members.join(found, "set_id")


def meeting_keys(shingles: np.ndarray, room: int, parts: int) -> np.ndarray:
    """A key for each part of a set, equal for equal parts of the sets in a room."""
    start = np.array([room], np.int64).view(np.uint64)
    if not parts:
        return start.view(np.int64)
    sums = start + np.arange(1, parts + 1, dtype=np.uint64) * _STEP
    np.add.at(sums, (shingles % np.uint64(parts)).astype(np.int64), shingles)
    return sums.view(np.int64)


def _full_sets(docs: DataFrame, wanted: DataFrame, size: int, text_col: str) -> DataFrame:
    """(set_id, n_shingles, keys, shingles) for the wanted (doc_id, set_id, meetings)."""

    def run(batches):
        for batch in text_slices(batches, "text"):
            sets = shingle_sets(batch.column("text").to_pylist(), size)
            rooms = batch.column("meetings")
            # A repeated document id may bring other texts along.
            right = [i for i, want in enumerate(batch.column("set_id").to_pylist()) if _set_id(sets[i]) == want]
            yield pa.RecordBatch.from_pydict(
                {
                    "set_id": batch.column("set_id").take(pa.array(right, pa.int64())),
                    "n_shingles": pa.array([len(sets[i]) for i in right], pa.int64()),
                    "keys": pa.array(
                        [np.concatenate([meeting_keys(sets[i], **m) for m in rooms[i].as_py()]) for i in right],
                        pa.list_(pa.int64()),
                    ),
                    "shingles": pa.array([sets[i].tobytes() for i in right], pa.binary()),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.join(wanted, "doc_id").select("set_id", "meetings", "text").mapInArrow(
        run, "set_id long, n_shingles long, keys array<long>, shingles binary"
    )


def _met(full: DataFrame) -> DataFrame:
    """(set_id, shingles, key, n_blocks) of every set and key that another set has too."""
    # Repeated rows of a document bring its set more than once.
    places = full.select("set_id", "n_shingles", F.explode("keys").alias("key")).distinct()
    shared = places.groupBy("key").agg(F.count("*").alias("n"), _blocks().alias("n_blocks")).where("n > 1")
    # Keys are matched without the shingles, which then move once for each shared key.
    met = places.join(shared, "key").groupBy("set_id").agg(F.collect_list(F.struct("key", "n_blocks")).alias("met"))
    return full.dropDuplicates(["set_id"]).join(met, "set_id").select("set_id", "shingles", F.inline("met"))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect linked sets, from (set_id, shingles, key, n_blocks)."""
    block = F.pmod(F.xxhash64("set_id"), F.col("n_blocks"))
    # A key of one block is one task; otherwise every two blocks meet.
    partners = F.expr("filter(sequence(0, n_blocks - 1), i -> n_blocks = 1 or i <> block)")
    tasks = (
        sets.withColumn("block", block)
        .withColumn("partner", F.explode(partners))
        .select("key", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"), "set_id", "shingles")
    )

    def compare(group: pa.Table) -> pa.Table:
        shingles = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        return _edges(group.column("set_id").to_pylist(), links_within(shingles, percent))

    return tasks.groupBy("key", "low", "high").applyInArrow(compare, "a long, b long")


def ngram_components(docs: DataFrame, size: int = 4, percent: int = 85, text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs``.

    component_id is the smallest document id that links reach, its own included.
    """
    sketched = written(sketch(docs, size, text_col), "sketches")
    known = sketched.where("doc_id is not null and set_id is not null")
    sets = known.groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("sample").alias("sample"), F.first("n_shingles").alias("n_shingles")
    )
    sets = written(sets, "sets")
    families = _families(sets.select("set_id", "sample")).select(F.col("node").alias("set_id"), F.col("component").alias("family"))
    families = written(families, "families")
    wanted = meetings(sets.select("set_id", "doc_id", "n_shingles").join(families, "set_id"), percent)
    full = written(_full_sets(docs, wanted.select("doc_id", "set_id", "meetings"), size, text_col), "full-sets")
    linked = connected_components(_links(_met(full), percent))

    own = sets.select("set_id", "doc_id").join(linked, F.col("set_id") == F.col("node"), "left")
    own = own.select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    least = own.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = own.join(least, "component").select("set_id", "component_id")
    return sketched.join(by_set, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )
