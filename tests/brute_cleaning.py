"""A direct, single-machine restatement of the upload cleaning rules, used only to check the Spark jobs.

It reads the raw lines with pyarrow, splits them with the csv module and
applies each rule row by row in plain Python and numpy.
"""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

MISSING = {"", "NA", "N/A", "n/a", "#NA", "#N/A", "#N/A N/A", "null", "NULL", "NaN", "nan", "-NaN", "-nan", "None",
           "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
REPAIR = ["sale_amount", "quantity", "discount", "precpt", "avg_temperature"]


def norm_name(n: str) -> str:
    n = n.strip().lower().replace(" ", "_")
    return "date" if n == "dt" else n


def split(line: str) -> list[str]:
    return next(csv.reader([line])) if line else [""]


def value(fields, pos):
    if pos >= len(fields):
        return None
    v = fields[pos]
    return None if v in MISSING else v


def number(v):
    if v is None:
        return None
    t = v.strip()
    return float(t) if NUMBER.fullmatch(t) else None


def parse_date(raw):
    if raw is None:
        return None
    t = raw.strip()
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?", t)
    try:
        if m:
            g = [int(x) if x else 0 for x in m.groups()]
            return dt.datetime(*g)
        m = re.fullmatch(r"([0-9]{1,2})([/.])([0-9]{1,2})\2([0-9]{4})", t)
        if m:
            a, b, y = int(m.group(1)), int(m.group(3)), int(m.group(4))
            try:
                return dt.datetime(y, a, b)
            except ValueError:
                return dt.datetime(y, b, a)
        m = re.fullmatch(r"([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})", t)
        if m and m.group(1).lower() in MONTHS:
            return dt.datetime(int(m.group(3)), MONTHS.index(m.group(1).lower()) + 1, int(m.group(2)))
    except ValueError:
        return None
    return None


def load(root: str):
    t = pq.read_table(os.path.join(root, "raw_upload_lines.parquet")).to_pylist()
    uploads = defaultdict(dict)
    meta = {}
    for r in t:
        uploads[r["upload_id"]][r["line_no"]] = r["line"]
        meta[r["upload_id"]] = (r["source_file"], r["received_at"])
    return uploads, meta


def parsed_uploads(root: str):
    """upload_id -> (names, {line_no: fields})."""
    uploads, meta = load(root)
    out = {}
    for uid, lines in uploads.items():
        names = [norm_name(n) for n in split(lines[0])]
        out[uid] = (names, {n: split(lines[n]) for n in sorted(lines) if n >= 1})
    return out, meta


def status(root: str):
    ups, meta = parsed_uploads(root)
    rows = []
    for uid, (names, lines) in ups.items():
        widest = max((len(f) for f in lines.values()), default=0)
        if widest > len(names):
            st, reason = "rejected", "line longer than header"
        elif "date" not in names:
            st, reason = "rejected", "no date column"
        else:
            st, reason = "ok", None
        rows.append((uid, meta[uid][0], st, reason, len(lines)))
    return rows


def fences(vals):
    present = [v for v in vals if v is not None]
    if not present:
        return None, None, None, None
    p25, p75 = np.percentile(present, [25, 75])
    iqr = p75 - p25
    return float(p25), float(p75), float(p25 - 1.5 * iqr), float(p75 + 1.5 * iqr)


def repaired(vals):
    """Per-line (value, was_outlier, was_imputed) for one upload column."""
    p25, p75, low, high = fences(vals)
    out_flags = [v is not None and low is not None and (v < low or v > high) for v in vals]
    inliers = [v for v, o in zip(vals, out_flags) if v is not None and not o]
    med = float(np.median(inliers)) if inliers else None
    replaced = [med if o else v for v, o in zip(vals, out_flags)]
    present = [v for v in replaced if v is not None]
    mean = sum(present) / len(present) if present else None
    res = []
    for v, o in zip(replaced, out_flags):
        imputed = v is None and mean is not None
        v = mean if v is None else v
        res.append((None if v is None else float(np.rint(v * 100) / 100), o, imputed))
    return res


def filled(names, lines):
    """line_no -> (raw, parsed, date) for an upload with a date column."""
    pos = names.index("date")
    last = None
    out = {}
    for n in sorted(lines):
        raw = value(lines[n], pos)
        p = parse_date(raw)
        if p is not None:
            last = p
        out[n] = (raw, p, p if p is not None else last)
    return out
