"""Comparing source and target rows without shuffling them.

:func:`stagewise.operators.compare.row_diff` groups all rows of both sides.  When few rows
differ, as after a good load, a small table of sums is enough to find them:

* a row is 128 bits of hashes, in four parts, each of which names one cell;
* every task adds its source rows to the cells and subtracts its target rows, so rows on
  both sides cancel out, copies included;
* a cell that is left with one distinct row shows that row's parts, which are then taken
  out of its other cells, until all cells are empty.

Only the rows found this way are read again and compared exactly.  When too many rows
differ for the number of cells, the whole comparison is done by grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.functions.hashes import value_hashes
from stagewise.operators.compare import row_diff

#: Cells of the table; about three quarters as many different rows can be told apart.
CELLS = 1 << 16
_PARTS = 4
_LOW = (1 << 32) - 1
_PRIME = 65_521


def _row_parts(df: DataFrame) -> list[Column]:
    """Four numbers of 32 bits that stand for a row."""
    return [
        part.alias(f"p{2 * i + j}")
        for i, code in enumerate(value_hashes(df.schema.fields))
        for j, part in enumerate((F.shiftrightunsigned(code, 32), code.bitwiseAND(_LOW)))
    ]


def _check(parts):
    """A number that sums of several rows' parts do not lead to.  Works on ints and columns."""
    a, b, c, d = (part % _PRIME for part in parts)
    return a * b + c * d


def cell_sums(source: DataFrame, target: DataFrame, cells: int = CELLS) -> DataFrame:
    """(cell, n, p0 .. p3, check): what is left in each cell after subtracting the target."""
    each = cells // _PARTS
    sides = [df.select(*_row_parts(df), F.lit(sign).alias("n")) for df, sign in ((source, 1), (target, -1))]
    parts = [F.col(f"p{i}") for i in range(_PARTS)]
    places = F.array(*(part % each + i * each for i, part in enumerate(parts)))
    rows = sides[0].unionByName(sides[1]).withColumn("check", _check(parts))
    sums = [F.sum("n").alias("n"), *(F.sum(F.col(c) * F.col("n")).alias(c) for c in ("p0", "p1", "p2", "p3", "check"))]
    left = rows.withColumn("cell", F.explode(places)).groupBy("cell").agg(*sums)
    return left.filter("n <> 0 or p0 <> 0 or p1 <> 0 or p2 <> 0 or p3 <> 0 or check <> 0")


def differing_rows(sums: dict[int, tuple[int, ...]], cells: int = CELLS) -> dict[tuple[int, ...], int] | None:
    """Parts of every row that differs, with source copies minus target copies.

    None if the cells cannot be emptied.  ``sums`` holds (n, p0 .. p3, check) by cell.
    """
    each = cells // _PARTS
    left = {cell: list(values) for cell, values in sums.items()}
    found: dict[tuple[int, ...], int] = {}
    waiting = list(left)
    while waiting:
        n, *totals, check = left.get(waiting.pop(), [0] * (_PARTS + 2))
        if not n or any(total % n for total in totals):
            continue
        parts = tuple(total // n for total in totals)
        if not all(0 <= part <= _LOW for part in parts) or check != n * _check(parts):
            continue
        found[parts] = found.get(parts, 0) + n
        for i, part in enumerate(parts):
            cell = part % each + i * each
            values = left.setdefault(cell, [0] * (_PARTS + 2))
            for j, value in enumerate((1, *parts, _check(parts))):
                values[j] -= n * value
            waiting.append(cell)
    if any(any(values) for values in left.values()):
        return None
    return {parts: n for parts, n in found.items() if n}


def sketched_row_diff(source: DataFrame, target: DataFrame, cells: int = CELLS) -> DataFrame:
    """Rows missing from the target and extra in it, as :func:`row_diff` gives them.

    Both sides need the same columns and types, and are read twice.
    """
    target = target.select(*(f"`{c}`" for c in source.columns))
    # At most one row per cell comes to the driver.
    left = {row.cell: tuple(row)[1:] for row in cell_sums(source, target, cells).collect()}
    found = differing_rows(left, cells)
    if found is None:
        return row_diff(source, target)
    names = [f"p{i}" for i in range(_PARTS)]
    wanted = source.sparkSession.createDataFrame(list(found), ", ".join(f"_{name} long" for name in names))

    def only_wanted(df: DataFrame) -> DataFrame:
        same = [part == F.col(f"_{name}") for name, part in zip(names, _row_parts(df), strict=True)]
        return df.join(wanted, same, "left_semi")

    return row_diff(only_wanted(source), only_wanted(target))
