"""Expected results of the jobs, computed by the plain-Python model.

Each function takes a :class:`brute.Model` (and the tables it needs) and
returns the rows a job must produce, as tuples in the job's column order.
"""

from __future__ import annotations

import collections
import csv
import datetime as dt
import io
import itertools
import json
import math
import re
from decimal import Decimal

import brute

HOUR = dt.timedelta(hours=1)


def marked(M):
    return [t for t in M.tables if M.has_marker(t)]


def key_text(M, t, vals):
    k = vals[M.key_index(t)]
    return None if k is None else str(k)


def current(M, t):
    names, best = M.latest(t)
    return [dict(zip(names, vals)) for _k, (_o, op, vals) in best.items() if op in ("I", "U")]


def typed(M, table):
    return [v for _r, _f, v in M.typed(table)[1]]


def cdc_merge_upsert(M, table="work_orders"):
    names, best = M.latest(table)
    cols = ["wo_id", "vehicle_id", "opened_at", "closed_at", "status", "labor_hours", "parts_cost", "notes", "commit_ts"]
    out = []
    for _k, (_o, op, vals) in best.items():
        if op in ("I", "U"):
            v = dict(zip(names, vals))
            out.append(tuple(v[c] for c in cols))
    return out


def deleted_keys(M):
    out = []
    for t in marked(M):
        _names, best = M.latest(t)
        out += [(t, str(k), o[0]) for k, (o, op, _v) in best.items() if op == "D"]
    return out


def current_state_counts(M):
    out = []
    for t in marked(M):
        _names, best = M.latest(t)
        live = sum(1 for _k, (_o, op, _v) in best.items() if op in ("I", "U"))
        deleted = sum(1 for _k, (_o, op, _v) in best.items() if op == "D")
        ki = M.key_index(t)
        changes = len({(r["location"], r["file_name"], r["record_no"]) for r, _f, v in M.typed(t)[1] if v[ki] is not None})
        out.append((t, live, deleted, changes))
    return out


def column_profile(M):
    out = []
    for t in M.tables:
        names, rows = M.typed(t)
        kinds = [brute.engine_type(c["col_name"], c["col_type"]) for c in M.data_columns(t)]
        for i, (n, k) in enumerate(zip(names, kinds)):
            vals = [v[i] for _r, _f, v in rows]
            nn = [x for x in vals if x is not None]

            def norm(x):
                if isinstance(x, float):
                    return "nan" if math.isnan(x) else (0.0 if x == 0 else x)
                return x

            lens = [len(x) for x in nn] if k == "string" else []
            out.append(
                (t, n, len(vals), len(vals) - len(nn), len({norm(x) for x in nn}), min(lens, default=None), max(lens, default=None))
            )
    return out


def cast_failure_summary(M):
    out = []
    for t in M.tables:
        parsed = M.parsed(t)
        for c in M.data_columns(t):
            k = brute.engine_type(c["col_name"], c["col_type"])
            nn = [f[c["col_pos"]] for _r, f in parsed if f[c["col_pos"]] is not None]
            out.append((t, c["col_name"], len(nn), sum(1 for x in nn if brute.cast(x, k, None) is None)))
    return out


def numeric_rounding_loss(M):
    out = []
    for t in M.tables:
        parsed = M.parsed(t)
        for c in M.data_columns(t):
            k = brute.engine_type(c["col_name"], c["col_type"])
            if not (k.startswith("decimal") or k in ("int", "smallint", "bigint")):
                continue
            changed = 0
            for _r, f in parsed:
                x = f[c["col_pos"]]
                if x is None:
                    continue
                v = brute.cast(x, k)
                if v is None or not re.match(r"^[+-]?(\d+\.?\d*|\.\d+)$", x.strip()):
                    continue
                changed += Decimal(v) != Decimal(x.strip())
            out.append((t, c["col_name"], changed))
    return out


def change_volume_by_hour(M):
    seen = {}
    for t in marked(M):
        for r, f in M.parsed(t):
            seen.setdefault((r["location"], r["file_name"], r["record_no"]), (t, f[0], brute.to_ts(f[1])))
    agg = collections.defaultdict(lambda: [0, 0, 0])
    for t, op, ts in seen.values():
        if ts is None:
            continue
        a = agg[(t, ts.replace(minute=0, second=0, microsecond=0))]
        for i, m in enumerate("IUD"):
            a[i] += op == m
    return [(t, h, *v) for (t, h), v in agg.items()]


def hot_keys_by_changes(M):
    out = []
    for t in marked(M):
        counts = collections.defaultdict(set)
        for r, f, v in M.typed(t)[1]:
            kt = key_text(M, t, v)
            if kt is not None and f[0] in ("U", "D"):
                counts[kt].add((r["location"], r["file_name"], r["record_no"]))
        top = sorted(counts.items(), key=lambda kv: (-len(kv[1]), kv[0].encode("utf-8")))[:10]
        out += [(t, i + 1, k, len(s)) for i, (k, s) in enumerate(top)]
    return out


def primary_key_duplicates(M):
    out = []
    for t in M.tables:
        counts = collections.defaultdict(set)
        for r, _f, v in M.typed(t)[1]:
            if r["file_name"].startswith("LOAD"):
                counts[key_text(M, t, v)].add((r["location"], r["file_name"], r["record_no"]))
        out += [(t, k, len(s)) for k, s in counts.items() if len(s) >= 2]
    return out


def scd2_history(M, table="work_orders"):
    names, rows = M.typed(table)
    ki, ci = M.key_index(table), names.index("commit_ts")
    versions = {}
    for r, f, v in rows:
        if v[ki] is None or v[ci] is None:
            continue
        first = (r["file_name"], r["record_no"]), f[0]
        versions[v] = min(versions.get(v, first), first)
    per_key = collections.defaultdict(list)
    for v, (pos, op) in versions.items():
        per_key[v[ki]].append((v[ci], pos, op, v))
    out = []
    for key, vs in per_key.items():
        vs.sort(key=lambda x: (x[0], x[1]))
        for i, (ts, _pos, op, v) in enumerate(vs):
            nxt = vs[i + 1][0] if i + 1 < len(vs) else None
            d = dict(zip(names, v))
            out.append((key, ts, nxt, op, nxt is None and op != "D", d["status"], d["labor_hours"], d["parts_cost"]))
    return out


def work_order_vehicle_as_of(M):
    """Each version looks through all changes of its vehicle."""
    names, rows = M.typed("vehicles")
    changes = collections.defaultdict(list)
    for r, f, v in rows:
        d = dict(zip(names, v))
        if d["vehicle_id"] is not None and d["commit_ts"] is not None:
            changes[d["vehicle_id"]].append(((d["commit_ts"], r["file_name"], r["record_no"]), f[0], d))
    names, rows = M.typed("work_orders")
    out = []
    for v in {v for _r, _f, v in rows}:
        order = dict(zip(names, v))
        if order["wo_id"] is None or order["commit_ts"] is None:
            continue
        own = sorted(changes[order["vehicle_id"]], key=lambda c: c[0])
        known = [c for c in own if c[0][0] <= order["commit_ts"]][-1:] or [c for c in own[:1] if c[0][1].startswith("LOAD")]
        d = {} if not known or known[0][1] == "D" else known[0][2]
        state = [d.get(c) for c in ("commit_ts", "depot_id", "odometer_km", "in_service")]
        out.append((order["wo_id"], order["commit_ts"], order["vehicle_id"], *state))
    return out


def orphan_vehicle_refs(M):
    vehicles = {r["vehicle_id"] for r in current(M, "vehicles")}
    counts = collections.Counter()
    for t in ("work_orders", "fuel_logs", "sensor_batches"):
        for r in current(M, t):
            if r["vehicle_id"] is not None and r["vehicle_id"] not in vehicles:
                counts[(t, r["vehicle_id"])] += 1
    return [(t, v, n) for (t, v), n in counts.items()]


def manager_chain_check(M):
    staff = {r["emp_id"]: r for r in current(M, "staff")}
    out = []
    for e in staff:
        seen, cur, depth, loop = {e}, e, 0, False
        while True:
            m = staff[cur]["manager_id"]
            if m is None or m == cur or m not in staff:
                break
            if m in seen:
                loop = True
                break
            seen.add(m)
            cur, depth = m, depth + 1
        out.append((e, None if loop else depth, None if loop else cur, loop))
    return out


def late_change_report(M):
    out = []
    for t in marked(M):
        lags = [
            r["staged_at"] - brute.to_ts(f[1])
            for r, f in M.parsed(t)
            if r["staged_at"] is not None and brute.to_ts(f[1]) is not None
        ]
        mx = max(lags, default=None)
        out.append((t, len(lags), sum(1 for x in lags if x > HOUR), None if mx is None else math.floor(mx.total_seconds())))
    return out


def change_order_audit(M):
    per = collections.defaultdict(list)
    for t in marked(M):
        for r, f in M.parsed(t):
            ts = brute.to_ts(f[1])
            if ts is not None:
                per[(r["location"], r["file_name"], r["staged_at"])].append((r["record_no"], ts))
    out = []
    for k, recs in per.items():
        recs.sort(key=lambda x: x[0])
        mx, inv = None, 0
        for _n, ts in recs:
            inv += mx is not None and ts < mx
            mx = ts if mx is None else max(mx, ts)
        if inv:
            out.append((*k, inv))
    return out


def record_width_audit(M):
    out = []
    for t in M.tables:
        w = len(M.columns(t))
        for r in M.records(t):
            n = len(next(csv.reader(io.StringIO(r["record"], newline=""))))
            if n != w:
                out.append((t, r["location"], r["file_name"], r["record_no"], r["staged_at"], n, w))
    return out


def bad_json_values(M):
    out = []
    for t in M.tables:
        parsed = M.parsed(t)
        for c in M.data_columns(t):
            nt = brute.norm_type(c["col_type"])
            if not nt.startswith(("array", "map", "struct")):
                continue
            vals = [f[c["col_pos"]] for _r, f in parsed if f[c["col_pos"]] is not None]
            bad = 0
            for v in vals:
                try:
                    o = json.loads(v)
                    ok = isinstance(o, list) if nt.startswith("array") else isinstance(o, dict)
                except ValueError:
                    ok = False
                bad += not ok
            out.append((t, c["col_name"], len(vals), bad))
    return out


def truncation_loss_report(M):
    out = []
    for t in M.tables:
        parsed = M.parsed(t)
        for c in M.data_columns(t):
            if brute.engine_type(c["col_name"], c["col_type"]) != "string":
                continue
            vals = [f[c["col_pos"]] for _r, f in parsed if f[c["col_pos"]] is not None]
            out.append((t, c["col_name"], sum(1 for v in vals if len(v) > 30), max((len(v) for v in vals), default=None)))
    return out


def streaming_marker_counts(M):
    counts = collections.Counter()
    for t in M.tables:
        for _r, f in M.parsed(t):
            counts[(t, f[0] if M.has_marker(t) else None)] += 1
    return [(a, b, n) for (a, b), n in counts.items()]


def windowed_change_counts(M):
    batches = collections.defaultdict(list)
    for t in marked(M):
        for r, f in M.parsed(t):
            ts = brute.to_ts(f[1])
            if ts is not None and r["staged_at"] is not None:
                batches[r["staged_at"]].append((t, (r["location"], r["file_name"], r["record_no"]), ts))
    mx, seen, counts = None, set(), collections.Counter()
    for sa in sorted(batches):
        mark = None if mx is None else mx - HOUR
        for t, k, ts in batches[sa]:
            if k in seen:
                continue
            seen.add(k)
            h = ts.replace(minute=0, second=0, microsecond=0)
            if mark is None or h + HOUR > mark:
                counts[(t, h)] += 1
        top = max(ts for _t, _k, ts in batches[sa])
        mx = top if mx is None else max(mx, top)
    return [(t, h, n) for (t, h), n in counts.items()]


def selected_table_names(latest_docs):
    out = []
    for tid, doc in latest_docs.items():
        if doc is None or doc == "":
            out.append((tid, 500, None, "No tableMappings found in the event"))
            continue
        try:
            o = json.loads(doc)
        except ValueError:
            out.append((tid, 500, None, "Invalid JSON"))
            continue
        rules = o.get("rules") if isinstance(o, dict) else None
        if not rules:
            out.append((tid, 500, None, "No rules found in the table mappings"))
            continue
        sel = [r for r in rules if isinstance(r, dict) and r.get("rule-type") == "selection"]
        if not sel:
            out.append((tid, 500, None, "No selection rule found in the table mappings"))
            continue
        name = (sel[0].get("object-locator") or {}).get("table-name")
        if not name:
            out.append((tid, 500, None, "Table name not found in the object locator"))
            continue
        out.append((tid, 200, name, None))
    return out


def full_load_rows(M, t):
    """Full-length typed values of each full-load record, as last delivered."""
    last = {}
    names, rows = M.typed(t, cut=None)
    for r, _f, vals in rows:
        if r["file_name"].startswith("LOAD"):
            order = (r["staged_at"] is not None, r["staged_at"] or dt.datetime.min)
            key = r["file_name"], r["record_no"]
            if key not in last or order > last[key][0]:
                last[key] = order, vals
    return names, [vals for _order, vals in last.values()]


def key_discovery(M):
    """All column sets are tried, smallest first."""
    out = []
    for t in M.tables:
        names, rows = full_load_rows(M, t)
        columns = [i for i, n in enumerate(names) if n != "commit_ts"]
        rows = [tuple("NaN" if v != v else v for v in r) for r in rows]
        found = []
        for size in range(1, len(columns) + 1):
            for chosen in itertools.combinations(columns, size):
                if len(rows) < 2 or any(set(f) <= set(chosen) for f in found):
                    continue
                if len({tuple(r[i] for i in chosen) for r in rows}) == len(rows):
                    found.append(chosen)
        for chosen in found:
            nulls = any(r[i] is None for r in rows for i in chosen)
            out.append((t, ",".join(names[i] for i in chosen), len(chosen), nulls))
    return out


def reference_discovery(M):
    """Every column is compared with every key."""
    columns, keys = {}, {}
    for t in M.tables:
        names, rows = M.typed(t)
        kinds = [brute.engine_type(c["col_name"], c["col_type"]) for c in M.data_columns(t)]
        for i, (name, kind) in enumerate(zip(names, kinds)):
            kind = "number" if kind in brute.RANGES else kind
            if name == "commit_ts" or kind not in ("number", "string"):
                continue
            side = keys if i == M.key_index(t) else columns
            side[t, name] = kind, {v[i] for _r, _f, v in rows if v[i] is not None}
    out = []
    for (t, name), (kind, values) in columns.items():
        hits = []
        for (ref, ref_col), (ref_kind, held) in keys.items():
            missing = len(values - held)
            if kind == ref_kind and values and missing * 20 <= len(values):
                hits.append((ref, ref_col, len(values), missing, len(values & held) / len(held)))
        best = max((h[-1] for h in hits), default=None)
        out += [(t, name, *h, h[-1] == best) for h in hits]
    return out


MONTH_NAMES = [dt.date(2000, m, 1).strftime("%B").lower() for m in range(1, 13)]


def read_date(parts, time, order):
    """The time that three parts mean in an order such as dmy, or None."""
    p = dict(zip(order, parts))
    try:
        if re.fullmatch(r"\d{1,2}", p["m"]):
            month = int(p["m"])
        else:
            name = p["m"].lower()
            month = 1 + next(i for i, n in enumerate(MONTH_NAMES) if name in (n, n[:3]))
        if not re.fullmatch(r"\d{1,2}", p["d"]) or not re.fullmatch(r"\d{4}" if order == "ymd" else r"\d{4}|\d{2}", p["y"]):
            return None
        year = int(p["y"]) + (2000 if len(p["y"]) == 2 else 0)
        return dt.datetime(year, month, int(p["d"]), *map(int, time.split(":") if time else ()))
    except (ValueError, StopIteration):
        return None


def failed_date_recovery(M):
    out = []
    for t in M.tables:
        for c in M.data_columns(t):
            kind = brute.engine_type(c["col_name"], c["col_type"])
            if kind not in ("date", "timestamp"):
                continue
            texts = collections.Counter(
                f[c["col_pos"]] for _r, f in M.parsed(t) if f[c["col_pos"]] is not None and brute.cast(f[c["col_pos"]], kind) is None
            )
            read = {}
            for text in texts:
                m = re.fullmatch(r"(\w+)([-/. ])(\w+)\2(\d+)(?: (\d\d:\d\d(?::\d\d)?))?", text.strip(), re.ASCII)
                read[text] = [read_date(m.group(1, 3, 4), m[5], o) if m else None for o in ("dmy", "mdy", "ymd")]
            day, month = (sum(n for text, n in texts.items() if read[text][i]) for i in (0, 1))
            for text, n in texts.items():
                d, m, y = read[text]
                if d and m and d != m:
                    meant = d if day > month else m if month > day else None
                else:
                    meant = d or m or y
                out.append((t, c["col_name"], text, n, meant))
    return out


# --- loads and their checks ----------------------------------------------------


def read_target(M):
    return typed(M, "sensor_batches")


def preview_loaded_rows(M):
    names, rows = M.typed("work_orders")
    order = ["wo_id", "commit_ts"] + [n for n in names if n not in ("wo_id", "commit_ts")]
    rows = [tuple(v[names.index(n)] for n in order) for _r, _f, v in rows]
    return sorted(rows, key=lambda r: [(x is None, 0 if x is None else x) for x in r])[:10]


def reconcile_counts(M):
    return [(t, len(M.records(t)), len(M.records(t)), True) for t in M.tables]


def roundtrip_check(M):
    return [(t, len(M.records(t)), True) for t in M.tables]


def typed_archive_export(M):
    out = collections.Counter()
    for t in M.tables:
        names, rows = M.typed(t)
        for _r, _f, v in rows:
            ts = v[names.index("commit_ts")] if "commit_ts" in names else None
            out[t, None if ts is None else ts.date()] += 1
    return [(*key, n) for key, n in out.items()]


def cast_failure_quarantine(M, table="work_orders"):
    out = []
    for r, f in M.parsed(table):
        for c in M.data_columns(table):
            raw = f[c["col_pos"]]
            if raw is not None and brute.cast(raw, brute.engine_type(c["col_name"], c["col_type"])) is None:
                out.append((r["location"], r["file_name"], r["record_no"], c["col_name"], raw))
    return out


def declared_width(c):
    """Type and width of a target column of limited length, or None."""
    kind = brute.norm_type(c["col_type"])
    sized = re.match(r"(varchar|char)\((\d+)\)$", kind)
    if brute.engine_type(c["col_name"], kind) == "string" and sized:
        return sized[1].upper(), int(sized[2])
    if "id" in c["col_name"].lower():
        text = brute.engine_type(c["col_name"], kind) == "string"
        return (("CHAR", 1) if kind == "char" else ("VARCHAR", 30)) if text else None
    if kind == "char":
        return "CHAR", 1
    own = ("binary", "array", "map", "struct", "small", "date", "boolean", "int", "integer", "bigint", "long", "double", "float")
    if kind in own or kind.startswith(("decimal", "timestamp")):
        return None
    return "VARCHAR", 255


def target_type_conformance(M):
    out = []
    for t in M.tables:
        names, rows = M.typed(t)
        for i, c in enumerate(M.data_columns(t)):
            if width := declared_width(c):
                over = sum(v[i] is not None and len(v[i]) > width[1] for _r, _f, v in rows)
                out.append((t, c["col_name"], f"{width[0]}({width[1]})", over))
    return out


def inferred_text_types(M):
    out = []
    for t in M.tables:
        for c in M.data_columns(t):
            kind = brute.norm_type(c["col_type"])
            declared = "smallint" if kind == "smallint" else brute.engine_type("x", kind)
            if kind == "numeric":
                declared = "decimal(38,18)"
            text = kind == "string" or kind.startswith(("varchar", "char"))
            if brute.engine_type(c["col_name"], kind) != "string" or text:
                continue
            values = [f[c["col_pos"]] for _r, f in M.parsed(t) if f[c["col_pos"]] is not None]
            fits = {
                "bigint": lambda v: re.fullmatch(r"[+-]?\d+", v.strip()) and brute.to_int(v, "bigint") is not None,
                "double": lambda v: brute.to_double(v) is not None,
                "boolean": lambda v: brute.to_bool(v) is not None,
                "date": lambda v: brute.to_ts(v) is not None,
            }
            inferred = next((k for k, fit in fits.items() if values and all(map(fit, values))), "string")
            misfits = 0 if declared == "string" else sum(brute.cast(v, declared) is None for v in values)
            out.append((t, c["col_name"], len(values), inferred, misfits))
    return out


def table_name_resolution(M, latest_docs, args):
    names = collections.Counter(("mapping", r[2]) for r in selected_table_names(latest_docs) if r[1] == 200)
    names.update(("run_arg", a) for a in args if a is not None)
    known = {t.lower(): t for t in M.tables}
    return [
        (origin, name, n, re.fullmatch(r"[A-Za-z0-9_]{1,64}", name) is not None, known.get(name.lower()))
        for (origin, name), n in names.items()
    ]
