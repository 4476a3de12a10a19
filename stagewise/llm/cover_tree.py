"""All pairs of close vectors within each label, by dual traversal of cover trees.

Two vectors with the same label link when their cosine is at least ``threshold``; on
unit vectors that is a greatest distance, so the triangle inequality applies.

1. Equal vectors are one from here on, with their number of copies.
2. *Blocks.*  Vectors of a label are ordered by the signs of fixed random projections,
   which puts close ones near each other, and cut into blocks of bounded size.  Each
   block becomes a cover tree: nested levels whose radii halve from one to the next.
3. *Pairs of blocks.*  Two blocks meet only if the distance of their centres is within
   both covering radii and the greatest distance of a link.
4. *Traversal.*  The two trees are walked together.  The same bound drops pairs of nodes;
   pairs that are close enough as a whole link without a look at their members; what is
   left at the leaves is compared exactly, in double precision.

Tasks return one row per vector that has a link, never pairs, and components are found
in Spark.  The order of projections only affects which pairs can be dropped early.

Defined cases: vectors that are null or all zero or hold null or non-finite components,
and those without a label, link with nothing, and neither do rows without an id, whose
component is null.  Repeated rows are vectors of their own that link with each other.
Shorter vectors are filled up with zeros.  Other columns of the input are not returned.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.llm.components import connected_components
from stagewise.llm.tables import written

BLOCK = 2048
#: Vectors of a label have two to the power of this many places in the order.
ORDER_BITS = 16
#: Centres of blocks that are compared with each other in one task.
CENTRES = 2048
LEAF = 32
#: Distances below this are not told apart from rounding.
ROUNDING = 1e-6

_KEY = ["label", "h1", "h2"]
#: Columns of a stored tree: numbers and copies of its vectors, the vectors, and its nodes.
_TREE = ["members", "copies", "vectors", "nodes", "radii"]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_vectors(vectors: list) -> np.ndarray:
    """Rows of length 1 in double precision, filled up with zeros."""
    table = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, vector in zip(table, vectors, strict=True):
        row[: len(vector)] = vector
    table /= np.abs(table).max(axis=1, keepdims=True)
    return table / np.sqrt((table * table).sum(axis=1, keepdims=True))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


class CoverTree:
    """Unit vectors in tree order, and nodes over ranges of them.

    ``nodes`` has one row per node: start and end of its members, the first of which
    is its centre, and first and last + 1 of its children.  ``radii`` are the greatest
    distances of members from their centre.
    """

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        nodes, radii = [[0, len(vectors), 0, 0]], [self._radius(vectors, 0, len(vectors))]
        at = 0
        while at < len(nodes):
            start, end = nodes[at][:2]
            cuts = self._split(vectors, start, end, radii[at])
            if len(cuts) > 2:
                nodes[at][2:] = len(nodes), len(nodes) + len(cuts) - 1
                nodes += [[a, b, 0, 0] for a, b in pairwise(cuts)]
                radii += [self._radius(vectors, a, b) for a, b in pairwise(cuts)]
            at += 1
        self.vectors = vectors[self.order]
        self.nodes, self.radii = np.array(nodes, np.int64), np.array(radii)

    def _radius(self, vectors: np.ndarray, start: int, end: int) -> float:
        members = vectors[self.order[start:end]]
        return float(_distances(members[:1], members).max())

    def _split(self, vectors: np.ndarray, start: int, end: int, radius: float) -> list[int]:
        """Borders of children with half the radius; none where halving parts nearly all members."""
        if end - start <= LEAF or radius < ROUNDING:
            return []
        rest, groups = self.order[start:end], []
        while len(rest):
            near = _distances(vectors[rest[:1]], vectors[rest])[0] <= radius / 2
            near[0] = True
            groups.append(rest[near])
            rest = rest[~near]
            if 4 * len(groups) > end - start:
                return []
        self.order[start:end] = np.concatenate(groups)
        return [start, *(start + np.cumsum([len(group) for group in groups])).tolist()]


class _Links:
    """Number of links of each vector, and the first one that it reaches."""

    def __init__(self, copies: np.ndarray):
        self.copies = copies
        self.counts = np.zeros(len(copies), np.int64)
        self.leader = np.arange(len(copies))

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            first = np.minimum(self.leader[a], self.leader[b])
            if (self.leader[a] == first).all() and (self.leader[b] == first).all():
                return
            for ends in (a, b):
                np.minimum.at(self.leader, self.leader[ends], first)
            while (self.leader != self.leader[self.leader]).any():
                self.leader = self.leader[self.leader]


def tree_links(a: CoverTree, b: CoverTree | None, copies: np.ndarray, threshold: float) -> _Links:
    """Links between the vectors of two trees, or among those of one.

    Vectors are numbered in tree order, those of ``b`` after those of ``a``.
    """
    links, most = _Links(copies), np.sqrt(2 - 2 * threshold)
    alone, shift = b is None, 0 if b is None else len(a.vectors)
    b = a if alone else b

    def children(tree: CoverTree, node: int) -> np.ndarray:
        first, last = tree.nodes[node, 2:]
        return np.arange(first, last) if last else np.array([node])

    stack = [(0, 0)]
    while stack:
        i, j = stack.pop()
        (start, end, _, split), (other_start, other_end, _, other_split) = a.nodes[i], b.nodes[j]
        same = alone and i == j
        apart = _distances(a.vectors[start : start + 1], b.vectors[other_start : other_start + 1])[0, 0]
        reach = a.radii[i] + b.radii[j]
        left, right = np.arange(start, end), shift + np.arange(other_start, other_end)
        if apart + reach < most - ROUNDING:
            links.counts[left] += copies[right].sum() - (copies[left] if same else 0)
            if not same:
                links.counts[right] += copies[left].sum()
            everyone = np.concatenate([left, right])
            links.join(everyone, np.full(len(everyone), everyone.min()))
        elif split or other_split:
            mine, others = children(a, i), children(b, j)
            gaps = _distances(a.vectors[a.nodes[mine, 0]], b.vectors[b.nodes[others, 0]])
            near = gaps <= a.radii[mine][:, None] + b.radii[others] + most + ROUNDING
            near = np.triu(near) if same else near
            stack += [(int(mine[x]), int(others[y])) for x, y in np.argwhere(near)]
        elif apart <= reach + most + ROUNDING:
            linked = a.vectors[start:end] @ b.vectors[other_start:other_end].T >= threshold
            if same:
                np.fill_diagonal(linked, False)
            links.counts[left] += linked @ copies[right]
            if not same:
                links.counts[right] += copies[left] @ linked
            x, y = np.nonzero(linked)
            links.join(left[x], right[y])
    return links


def _ordered(vectors: DataFrame) -> DataFrame:
    """Adds ``place``: the signs of a vector's random projections, as a number."""

    def run(batches):
        for batch in batches:
            table = unit_vectors(batch.column("vector").to_pylist())
            planes = np.random.default_rng(0).normal(size=(ORDER_BITS, table.shape[1]))
            place = (table @ planes.T > 0) @ (1 << np.arange(ORDER_BITS))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], [*batch.schema.names, "place"])

    return vectors.mapInArrow(run, T.StructType(list(vectors.schema.fields)).add("place", "long"))


def _block_trees(vectors: DataFrame) -> DataFrame:
    """One row per block: its label, its vectors in tree order, their numbers and copies, and the tree."""
    counts = vectors.groupBy("label", "place").agg(F.count("*").alias("n"))
    # At most 2 ** ORDER_BITS places of a label are added up in order.
    before = F.sum("n").over(Window.partitionBy("label").orderBy("place")) - F.col("n")
    cells = counts.withColumn("cell", F.floor(before / BLOCK))
    parts = F.ceil(F.sum("n").over(Window.partitionBy("label", "cell")) / BLOCK)
    cells = cells.select("label", "place", "cell", parts.alias("parts"))
    placed = vectors.join(cells, ["label", "place"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts"))

    def build(group: pa.Table) -> pa.Table:
        tree = CoverTree(unit_vectors(group.column("vector").to_pylist()))
        nodes, copies = (group.column(name).to_numpy()[tree.order] for name in ("node", "copies"))
        parts = (nodes, copies, tree.vectors, tree.nodes, tree.radii)
        return pa.table(
            {
                "label": group.column("label").slice(0, 1),
                "block": [int(nodes.min())],
                "centre": [tree.vectors[0].tobytes()],
                "radius": [float(tree.radii[0])],
                **{name: [part.tobytes()] for name, part in zip(_TREE, parts, strict=True)},
            }
        )

    schema = vectors.select("label").schema.add("block", "long").add("centre", "binary").add("radius", "double")
    for name in _TREE:
        schema = schema.add(name, "binary")
    return placed.groupBy("label", "cell", "part").applyInArrow(build, schema)


def _tree(block: dict) -> CoverTree:
    tree = CoverTree.__new__(CoverTree)
    tree.nodes = np.frombuffer(block["nodes"], np.int64).reshape(-1, 4)
    tree.radii = np.frombuffer(block["radii"], np.float64)
    tree.vectors = np.frombuffer(block["vectors"], np.float64).reshape(len(block["copies"]) // 8, -1)
    return tree


def _widened(*tables: np.ndarray) -> list[np.ndarray]:
    width = max(table.shape[1] for table in tables)
    return [np.pad(table, ((0, 0), (0, width - table.shape[1]))) for table in tables]


def _near_blocks(blocks: DataFrame, threshold: float) -> DataFrame:
    """(a, b): blocks of a label, equal ones included, that may hold linked vectors."""
    most = float(np.sqrt(2 - 2 * threshold))
    heads = blocks.select("label", "block", "centre", "radius")
    sizes = heads.groupBy("label").agg(F.ceil(F.count("*") / CENTRES).alias("groups"))
    grouped = heads.join(sizes, "label").withColumn("group", F.pmod(F.xxhash64("block"), "groups"))
    # Labels with one group are one task; otherwise every two groups meet.
    partners = F.expr("filter(sequence(0, groups - 1), g -> groups = 1 or g <> group)")
    met = grouped.withColumn("partner", F.explode(partners)).select(
        "label", F.least("group", "partner").alias("low"), F.greatest("group", "partner").alias("high"), "block", "centre", "radius"
    )

    def compare(group: pa.Table) -> pa.Table:
        ids, radii = group.column("block").to_numpy(), group.column("radius").to_numpy()
        centres = np.concatenate(_widened(*(np.frombuffer(c, np.float64)[None] for c in group.column("centre").to_pylist())))
        near = _distances(centres, centres) <= radii[:, None] + radii + most + ROUNDING
        np.fill_diagonal(near, True)
        x, y = np.nonzero(near & (ids[:, None] <= ids))
        return pa.table({"a": pa.array(ids[x]), "b": pa.array(ids[y])})

    return met.groupBy("label", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def _links(blocks: DataFrame, threshold: float) -> DataFrame:
    """(node, n_links, leader) of linked vectors, one row per pair of blocks that links them."""
    ends = {end: blocks.select(F.col("block").alias(end), F.struct(*_TREE).alias(f"{end}_tree")) for end in "ab"}
    pairs = _near_blocks(blocks, threshold).join(ends["a"], "a").join(ends["b"], "b")

    def compare(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                (pair,) = batch.slice(at, 1).to_pylist()
                sides = [pair["a_tree"]] if pair["a"] == pair["b"] else [pair["a_tree"], pair["b_tree"]]
                trees = [_tree(side) for side in sides]
                for tree, table in zip(trees, _widened(*(tree.vectors for tree in trees)), strict=True):
                    tree.vectors = table
                members, copies = (
                    np.concatenate([np.frombuffer(side[name], np.int64) for side in sides]) for name in ("members", "copies")
                )
                links = tree_links(trees[0], trees[1] if len(trees) > 1 else None, copies, threshold)
                found = np.flatnonzero(links.counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(members[found]), pa.array(links.counts[found]), pa.array(members[links.leader[found]])],
                    ["node", "n_links", "leader"],
                )

    return pairs.mapInArrow(compare, "node long, n_links long, leader long")


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(id, n_links, component_id, kept) of every row of ``vectors``.

    component_id is the smallest id that links reach, the row's own included; ``kept``
    marks the row that stands for its component.
    """
    vector = F.col(vector_col)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.when(usable(vector) & F.col(id_col).isNotNull(), F.col(label_col)).alias("label"),
        # Two hashes, as a single one of 64 bits can be the same for different vectors.
        F.xxhash64(vector).alias("h1"),
        F.xxhash64(F.lit(1), vector).alias("h2"),
        vector.alias("vector"),
    )
    distinct = (
        rows.where("label is not null")
        .groupBy(*_KEY)
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    )
    distinct = written(_ordered(distinct.withColumn("node", F.monotonically_increasing_id())), "vectors")
    blocks = written(_block_trees(distinct), "cover-trees")
    links = written(_links(blocks, threshold), "vector-links")
    components = connected_components(links.select(F.col("node").alias("a"), F.col("leader").alias("b")))
    own = distinct.select(*_KEY, "first", "copies", "node").join(components, "node", "left")
    own = own.withColumn("component", F.coalesce("component", "node"))
    found = (
        own.join(own.groupBy("component").agg(F.min("first").alias("component_id")), "component")
        .join(links.groupBy("node").agg(F.sum("n_links").alias("others")), "node", "left")
        .select(*_KEY, (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    )
    component = F.coalesce("component_id", "id")
    return rows.drop("vector").join(found, _KEY, "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )
