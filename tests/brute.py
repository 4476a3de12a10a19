"""A plain-Python model of staging, typing and change replay.

Everything here runs on one machine over small tables, record by record,
with Python's csv module and Decimal arithmetic.  Tests compare the Spark
jobs against it; it shares no code with the library.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

INT_RE = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
DEC_RE = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
FLOAT_WORDS = re.compile(r"^[+-]?(nan|inf|infinity)$", re.I)
TS_RE = re.compile(
    r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?\s*(Z|[+-]\d{2}(?::?\d{2})?)?)?$"
)
RANGES = {"smallint": 2**15, "int": 2**31, "bigint": 2**63}


def parse_record(rec: str) -> list:
    fields = next(csv.reader(io.StringIO(rec, newline="")), [])
    return [None if f == "" else f for f in fields]


def norm_type(t: str) -> str:
    return re.sub(r"\s+", "", t).lower()


def engine_type(name: str, ctype: str) -> str:
    t = norm_type(ctype)
    if "id" in name.lower():
        if t.startswith("decimal") or t in ("int", "integer", "bigint", "long", "numeric"):
            return "bigint"
        return "string"
    m = re.match(r"^decimal\((\d+),(\d+)\)$", t)
    if m:
        return f"decimal({m.group(1)},{m.group(2)})"
    m = re.match(r"^decimal\((\d+)\)$", t)
    if m:
        return f"decimal({m.group(1)},0)"
    if t == "decimal":
        return "decimal(10,0)"
    if t in ("int", "integer"):
        return "int"
    if t in ("bigint", "long"):
        return "bigint"
    if t in ("double", "float"):
        return "double"
    if t == "boolean":
        return "boolean"
    if t == "timestamp" or re.match(r"^timestamp\(\d+\)$", t):
        return "timestamp"
    if t == "date":
        return "date"
    if t == "small":
        return "smallint"
    return "string"


def to_int(v, kind):
    if v is None:
        return None
    t = v.strip()
    if not INT_RE.match(t):
        return None
    whole = re.match(r"^([+-]?\d*)", t).group(1)
    n = int(whole) if whole not in ("", "+", "-") else 0
    lim = RANGES[kind]
    return n if -lim <= n < lim else None


def to_decimal(v, p, s):
    if v is None:
        return None
    t = v.strip()
    if not DEC_RE.match(t):
        return None
    try:
        d = Decimal(t).quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(d) >= Decimal(10) ** (p - s):
        return None
    return d


def to_double(v):
    if v is None:
        return None
    t = v.strip()
    if DEC_RE.match(t) or FLOAT_WORDS.match(t):
        return float(t)
    return None


def to_bool(v):
    if v is None:
        return None
    t = v.strip().lower()
    if t in ("t", "true", "y", "yes", "1"):
        return True
    if t in ("f", "false", "n", "no", "0"):
        return False
    return None


def to_ts(v):
    if v is None:
        return None
    m = TS_RE.match(v.strip())
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        micros = int((frac or "0")[:6].ljust(6, "0"))
        out = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micros)
    except ValueError:
        return None
    if off and off != "Z":
        sign = -1 if off[0] == "-" else 1
        digits = off[1:].replace(":", "")
        secs = int(digits[:2]) * 3600 + (int(digits[2:4]) * 60 if len(digits) > 2 else 0)
        out = out - dt.timedelta(seconds=sign * secs)
    return out


def cast(v, kind: str, cut: int | None = 30):
    if kind == "string":
        return v if (v is None or cut is None) else v[:cut]
    if kind in RANGES:
        return to_int(v, kind)
    if kind.startswith("decimal"):
        p, s = map(int, re.findall(r"\d+", kind))
        return to_decimal(v, p, s)
    if kind == "double":
        return to_double(v)
    if kind == "boolean":
        return to_bool(v)
    if kind == "timestamp":
        return to_ts(v)
    if kind == "date":
        t = to_ts(v)
        return None if t is None else t.date()
    raise ValueError(kind)


class Model:
    """Catalog and staged records held in Python lists."""

    def __init__(self, catalog_rows, staged_rows):
        self.tables = {}
        for r in catalog_rows:
            self.tables.setdefault(r["table_name"], {})[r["col_pos"]] = r
        self.tables = {
            t: [cols[k] for k in sorted(cols)] for t, cols in self.tables.items()
        }
        self.staged = staged_rows

    def columns(self, table):
        return self.tables[table]

    def has_marker(self, table):
        return self.columns(table)[0]["col_name"].lower() == "op"

    def data_columns(self, table):
        cols = self.columns(table)
        return cols[1:] if self.has_marker(table) else cols

    def location(self, table):
        return self.columns(table)[0]["location"]

    def records(self, table):
        loc = self.location(table)
        return [r for r in self.staged if r["location"] == loc and r["record"] != ""]

    def parsed(self, table):
        width = len(self.columns(table))
        out = []
        for r in self.records(table):
            f = parse_record(r["record"])[:width]
            f += [None] * (width - len(f))
            out.append((r, f))
        return out

    def typed(self, table, cut=30):
        cols = self.data_columns(table)
        kinds = [engine_type(c["col_name"], c["col_type"]) for c in cols]
        rows = []
        for r, f in self.parsed(table):
            rows.append((r, f, tuple(cast(f[c["col_pos"]], k, cut) for c, k in zip(cols, kinds))))
        return [c["col_name"] for c in cols], rows

    def key_index(self, table):
        names = [c["col_name"] for c in self.data_columns(table)]
        return 1 if names and names[0].lower() == "commit_ts" else 0

    def latest(self, table):
        """Latest change per key: {key: (order, op, values)}."""
        names, rows = self.typed(table)
        ki = self.key_index(table)
        ci = names.index("commit_ts")
        best = {}
        for r, f, vals in rows:
            key, ts = vals[ki], vals[ci]
            if key is None or ts is None:
                continue
            order = (ts, r["file_name"], r["record_no"])
            cand = (order, f[0], vals)
            if key not in best or cand[0] > best[key][0]:
                best[key] = cand
        return names, best
