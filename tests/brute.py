"""Plain-Python statements of the load rules, used to check the Spark jobs on small tables."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from decimal import Decimal, InvalidOperation

from drivefleet.schema import FLEET_COLUMNS, REQUIRED, STORE_TYPES

# Characters with the Unicode White_Space property.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")

DECIMAL_TEXT = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def clean(v):
    if v is None:
        return None
    v = v.strip(WHITE_SPACE)
    return v or None


def whole(v, small=False):
    if v is None or not DECIMAL_TEXT.match(v):
        return None
    try:
        d = Decimal(v)
    except InvalidOperation:
        return None
    if d != d.to_integral_value():
        return None
    n = int(d)
    lo, hi = (-(2 ** 15), 2 ** 15 - 1) if small else (-(2 ** 63), 2 ** 63 - 1)
    return n if lo <= n <= hi else None


def iso(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return False
    try:
        dt.date.fromisoformat(v)
        return True
    except ValueError:
        return False


def month(v):
    return v[:7] if iso(v) else "unknown"


def root_rank(root):
    return 0 if root.endswith("/daily") else 1 if root.endswith("/backfill") else 2


def chosen(r):
    segs = r["path"].split("/")
    if "__MACOSX" in segs[:-1]:
        return False
    if r["member"] is None:
        return r["path"].lower().endswith(".csv")
    return (r["path"].lower().endswith(".zip") and r["member"].lower().endswith(".csv")
            and not r["member"].startswith("__MACOSX"))


def order_key(r):
    return (root_rank(r["root"]), r["root"], [s.encode() for s in r["path"].split("/")],
            -1 if r["member_index"] is None else r["member_index"])


def parse(body):
    recs = [x for x in csv.reader(io.StringIO(body, newline="")) if x]
    return recs


def load(files):
    """(stored rows as dicts in FLEET_COLUMNS + month, report rows by file_id)."""
    picked = sorted((r for r in files if chosen(r)), key=order_key)
    seen = {}
    report = {}
    stored = []
    for r in picked:
        st = dict(status="loaded", rows_read=0, incomplete=0, duplicate=0, inserted=0, bad_cells=0)
        report[r["file_id"]] = st
        if r["body"] is None:
            st["status"] = "unreadable"
            continue
        recs = parse(r["body"])
        if not recs:
            st["status"] = "no_rows"
            continue
        names = [h.strip(WHITE_SPACE).lower() for h in recs[0]]
        if any(n not in STORE_TYPES for n in names) or len(set(names)) != len(names):
            st["status"] = "bad_header"
            continue
        lines = recs[1:]
        if any(len(x) != len(names) for x in lines):
            st["status"] = "malformed"
            continue
        if not lines:
            st["status"] = "no_rows"
            continue
        st["rows_read"] = len(lines)
        for line in lines:
            cells = {n: clean(v) for n, v in zip(names, line)}
            if any(cells.get(c) is None for c in REQUIRED):
                st["incomplete"] += 1
                continue
            key = (cells["date"], cells["model"], cells["serial_number"])
            if key in seen:
                st["duplicate"] += 1
                continue
            seen[key] = True
            row = {}
            bad = 0
            for c in FLEET_COLUMNS:
                v = cells.get(c)
                t = STORE_TYPES[c].simpleString()
                if t == "string":
                    row[c] = v
                else:
                    row[c] = whole(v, small=(t == "smallint"))
                    bad += int(v is not None and row[c] is None)
            for c, v in cells.items():
                if c not in FLEET_COLUMNS and STORE_TYPES[c].simpleString() != "string":
                    bad += int(v is not None and whole(v) is None)
            row["month"] = month(row["date"])
            st["inserted"] += 1
            st["bad_cells"] += bad
            stored.append(row)
    for r in files:
        if r["member"] is None and r["path"].lower().endswith(".zip") and r["body"] is None \
                and "__MACOSX" not in r["path"].split("/")[:-1]:
            report[r["file_id"]] = dict(status="unreadable", rows_read=0, incomplete=0, duplicate=0, inserted=0,
                                        bad_cells=0)
    return stored, report
