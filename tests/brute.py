"""Plain-Python statements of the feed, snapshot and merge rules, written
independently of the Spark code, for comparing results on small tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
INT = re.compile(r"^-?[0-9]+$")
CODE = re.compile(r"^[A-Z]{3}$")
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

FEEDS = {
    "who": ("WHO", ["date", "country", "new_cases", "confirmed_cases", "new_deaths", "deaths"], {}),
    "cdc": ("CDC", ["date", "state_province", "confirmed_cases", "deaths"], {"country": "United States"}),
    "jhu": ("Johns Hopkins", ["date", "country", "state_province", "confirmed_cases", "deaths", "recovered"], {}),
}
COUNTS = {"confirmed_cases", "deaths", "recovered", "active_cases", "new_cases", "new_deaths", "population"}
CASE_COLS = [
    "date", "country", "state_province", "confirmed_cases", "deaths", "recovered", "active_cases",
    "new_cases", "new_deaths", "population", "data_source",
]


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def iso_date(text):
    if text is None or not ISO.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def split_csv(text: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def clean(field: str):
    f = field.strip()
    if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
        f = f[1:-1].replace('""', '"')
    return f if f else None


def is_count(v) -> bool:
    return v is None or (INT.match(v) is not None and LONG_MIN <= int(v) <= LONG_MAX)


def parse_feed_lines(lines: list[dict]):
    """(valid rows with file date and line_no, rejects)."""
    distinct = {}
    for r in lines:
        k = (r["file_name"], r["line_no"])
        distinct[k] = r["line"] if k not in distinct else min(distinct[k], r["line"])
    rows, rejects = [], []
    for (fname, line_no), line in distinct.items():
        feed = fname.split("/", 1)[0]
        if feed not in FEEDS or line_no == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if not text.strip():
            continue
        source, targets, consts = FEEDS[feed]
        fields = [clean(f) for f in split_csv(text)]
        if len(fields) != len(targets):
            rejects.append((fname, line_no, line, "field_count"))
            continue
        if iso_date(fields[0]) is None:
            rejects.append((fname, line_no, line, "bad_date"))
            continue
        if not all(is_count(v) for t, v in zip(targets, fields) if t in COUNTS):
            rejects.append((fname, line_no, line, "bad_number"))
            continue
        row = {c: None for c in CASE_COLS}
        for t, v in zip(targets, fields):
            row[t] = iso_date(v) if t == "date" else (int(v) if t in COUNTS and v is not None else v)
        row.update(consts)
        row["data_source"] = source
        m = re.search(r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)", fname)
        rows.append((row, iso_date(m.group(1)) if m else None, line_no, feed))
    return rows, rejects


def _number(v, kind):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str):
        try:
            x = float(v.strip())
        except ValueError:
            return None
    else:
        return None
    if kind == "double":
        return x
    if math.isnan(x) or math.isinf(x):
        return None
    t = math.trunc(x)
    return t if LONG_MIN <= t <= LONG_MAX else None


def flatten_snapshots(files: list[dict], spec) -> list[dict]:
    """Every point of every kept country, with snapshot_date, file_name, pos."""
    out = []
    for f in files:
        try:
            body = json.loads(f["body"])
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        for code, entry in body.items():
            if not CODE.match(code) or not isinstance(entry, dict):
                continue
            data = entry.get("data")
            if not isinstance(data, list):
                continue
            for pos, p in enumerate(data):
                if not isinstance(p, dict):
                    continue
                d = p.get("date")
                row = {"date": iso_date(d) if isinstance(d, str) else None, "country": code}
                for raw, name, kind in spec:
                    v = p.get(raw)
                    if kind == "string":
                        row[name] = v if isinstance(v, str) or v is None else json.dumps(v)
                    else:
                        row[name] = _number(v, kind)
                row["data_source"] = "our_world_in_data"
                row["_version"] = (f["snapshot_date"], f["file_name"], pos)
                out.append(row)
    return out


def newest_versions(points: list[dict]) -> list[dict]:
    best, undated = {}, []
    for p in points:
        if p["date"] is None:
            undated.append(p)
            continue
        k = (p["country"], p["date"])
        if k not in best or p["_version"] > best[k]["_version"]:
            best[k] = p
    return list(best.values()) + undated
