"""Plain-Python readings of what each job returns, used to check the Spark jobs on small tables.

Everything here works row by row on Python lists, with ``json`` and ``ast``; it shares no code
with the library, so agreement between the two is evidence that both read the rules the same way.
"""

from __future__ import annotations

import ast
import datetime as dt
import json
import math
import re
import struct
from collections import defaultdict

import pyarrow.parquet as pq

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)
STATS_INT = ["appid", "positive", "negative", "userscore", "average_forever", "average_2weeks", "median_forever", "median_2weeks", "ccu"]
STATS_ORDER = ["appid", "name", "developer", "publisher", "score_rank", "positive", "negative", "userscore", "owners",
               "average_forever", "average_2weeks", "median_forever", "median_2weeks", "price", "initialprice", "discount", "ccu"]
CATALOG = ["type", "name", "store_appid", "required_age", "is_free", "dlc", "detailed_description", "about_the_game",
           "short_description", "supported_languages", "reviews", "header_image", "website", "pc_requirements",
           "mac_requirements", "linux_requirements", "developers", "publishers", "packages", "package_groups", "platforms",
           "metacritic", "categories", "genres", "screenshots", "movies", "recommendations", "release_date",
           "support_info", "background", "background_raw", "content_descriptors", "price_overview"]
EXTRA = ["fullgame", "controller_support", "achievements", "legal_notice"]


def _naive(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def load(folder: str, name: str) -> list[dict]:
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    return [{k: _naive(v) for k, v in r.items()} for r in rows]


# ---- lenient JSON (either quote style), as the plain nested-column reading accepts ------------

class _Bad(Exception):
    pass


class RawNumber:
    """A JSON number with the text it was written as."""

    def __init__(self, text: str):
        self.text = text
        self.value = int(text) if re.fullmatch(r"-?\d+", text) else float(text)


def lenient_json(text):
    """Parse text as one JSON value whose strings may use single or double quotes; None if it fails.

    Returns (ok, value). Numbers come back as RawNumber so their text is kept.
    """
    if text is None:
        return False, None
    s, i = text, 0
    n = len(s)

    def ws():
        nonlocal i
        while i < n and s[i] in " \t\r\n":
            i += 1

    def string(q):
        nonlocal i
        i += 1
        out = []
        while True:
            if i >= n:
                raise _Bad
            c = s[i]
            if c == q:
                i += 1
                return "".join(out)
            if c == "\\":
                i += 1
                if i >= n:
                    raise _Bad
                e = s[i]
                m = {'"': '"', "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "'": "'"}
                if e in m:
                    out.append(m[e])
                    i += 1
                elif e == "u":
                    h = s[i + 1:i + 5]
                    if not re.fullmatch(r"[0-9a-fA-F]{4}", h):
                        raise _Bad
                    out.append(chr(int(h, 16)))
                    i += 5
                else:
                    raise _Bad
                continue
            if ord(c) < 32:
                raise _Bad
            out.append(c)
            i += 1

    def value():
        nonlocal i
        ws()
        if i >= n:
            raise _Bad
        c = s[i]
        if c == "{":
            i += 1
            obj = []
            ws()
            if i < n and s[i] == "}":
                i += 1
                return dict(obj)
            while True:
                ws()
                if i >= n or s[i] not in "\"'":
                    raise _Bad
                k = string(s[i])
                ws()
                if i >= n or s[i] != ":":
                    raise _Bad
                i += 1
                obj.append((k, value()))
                ws()
                if i < n and s[i] == ",":
                    i += 1
                    continue
                if i < n and s[i] == "}":
                    i += 1
                    return dict(obj)
                raise _Bad
        if c == "[":
            i += 1
            arr = []
            ws()
            if i < n and s[i] == "]":
                i += 1
                return arr
            while True:
                arr.append(value())
                ws()
                if i < n and s[i] == ",":
                    i += 1
                    continue
                if i < n and s[i] == "]":
                    i += 1
                    return arr
                raise _Bad
        if c in "\"'":
            return string(c)
        m = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?").match(s, i)
        if m and m.group(0):
            i = m.end()
            return RawNumber(m.group(0))
        for word, val in (("true", True), ("false", False), ("null", None)):
            if s.startswith(word, i):
                i += len(word)
                return val
        raise _Bad

    try:
        v = value()
        ws()
        if i != n:
            return False, None
        return True, v
    except _Bad:
        return False, None


def _num_int(v, lo_hi):
    if isinstance(v, RawNumber) and isinstance(v.value, int) and lo_hi[0] <= v.value <= lo_hi[1]:
        return v.value
    return None


def _num_text_or_str(v):
    if isinstance(v, str):
        return v
    if isinstance(v, RawNumber):
        return v.text
    return None


def _f32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


def _num_float(v):
    if isinstance(v, RawNumber):
        return _f32(float(v.value))
    return None


PRICE_FIELDS = [("currency", "s"), ("initial", "i"), ("final", "i"), ("discount_percent", "f"), ("initial_formatted", "s"), ("final_formatted", "s")]


def _typed(obj, fields):
    out = []
    for name, kind in fields:
        v = obj.get(name) if isinstance(obj, dict) else None
        if kind == "s":
            out.append(_num_text_or_str(v))
        elif kind == "i":
            out.append(_num_int(v, INT32))
        elif kind == "l":
            out.append(_num_int(v, INT64))
        elif kind == "f":
            out.append(_num_float(v))
    return out


def plain_struct(text, fields):
    ok, v = lenient_json(text)
    if not ok or not isinstance(v, dict):
        return [None] * len(fields)
    return _typed(v, fields)


def plain_array(text, fields):
    ok, v = lenient_json(text)
    if not ok:
        return []
    if isinstance(v, dict):
        v = [v]
    if not isinstance(v, list):
        return []
    return [_typed(e, fields) for e in v]


def py_literal(text):
    if text is None:
        return False, None
    try:
        return True, ast.literal_eval(text)
    except Exception:
        return False, None


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


# ---- listing ------------------------------------------------------------------------------------

def failed(status):
    return status is None or status >= 400


def select_pages(attempts):
    by = defaultdict(list)
    for r in attempts:
        by[(r["snapshot_date"], r["page"])].append(r)
    pages = {}
    for key, rows in by.items():
        good = [r for r in rows if not failed(r["status"])]
        if not good:
            pages[key] = {"failed": True, "body": None, "fetched_at": None, "attempts": rows}
            continue
        latest = max(r["fetched_at"] for r in good)
        bodies = [r["body"] for r in good if r["fetched_at"] == latest]
        body = None if None in bodies else min(bodies)
        pages[key] = {"failed": False, "body": body, "fetched_at": latest, "attempts": rows}
    return pages


def kept_page_keys(attempts, max_failures=5):
    pages = select_pages(attempts)
    kept = set()
    by_day = defaultdict(list)
    for (d, p) in pages:
        by_day[d].append(p)
    for d, ps in by_day.items():
        fails = 0
        for p in sorted(ps):
            pg = pages[(d, p)]
            if not pg["failed"] and fails < max_failures:
                kept.add((d, p))
            if pg["failed"]:
                fails += 1
    return pages, kept


def decode_body(body):
    if body is None:
        return []
    try:
        obj = json.loads(body, object_pairs_hook=lambda p: p, parse_float=lambda x: RawNumber(x), parse_int=lambda x: RawNumber(x))
    except Exception:
        return []
    if not isinstance(obj, list):
        return []
    out = []
    for _, rec in obj:
        rec = dict(rec) if isinstance(rec, list) else {}
        row = {}
        for f in STATS_ORDER:
            v = rec.get(f)
            if f in STATS_INT:
                row[f] = _num_int(v, INT64)
            else:
                row[f] = _num_text_or_str(v)
        out.append(row)
    return out


def kept_records(attempts):
    pages, kept = kept_page_keys(attempts)
    out = []
    for (d, p) in sorted(kept):
        for rec in decode_body(pages[(d, p)]["body"]):
            out.append({"snapshot_date": d, "page": p, **rec})
    return out


def app_days(attempts):
    best = {}
    for r in kept_records(attempts):
        if r["appid"] is None:
            continue
        k = (r["snapshot_date"], r["appid"])
        if k not in best or r["page"] < best[k]["page"]:
            best[k] = r
    return best


def key_sort(rows):
    return sorted(rows, key=lambda r: (r["appid"] is None, r["appid"] or 0, r["name"] is not None, (r["name"] or "").encode()))


# ---- responses ----------------------------------------------------------------------------------

def outcome(body, appid):
    if body is None:
        return "error"
    try:
        v = json.loads(body)
    except Exception:
        return "malformed"
    if v is None:
        return "throttled"
    if not isinstance(v, dict) or appid is None:
        return "error"
    e = v.get(str(appid))
    if not isinstance(e, dict):
        return "error"
    if e.get("success") is True and isinstance(e.get("data"), dict):
        return "ok"
    if e.get("success") is False:
        return "unavailable"
    return "error"


def payload(body, appid):
    return json.loads(body)[str(appid)]["data"]


RANK = {"ok": 3, "unavailable": 2, "malformed": 1}


def decisions(responses):
    groups = defaultdict(list)
    for r in responses:
        groups[(r["snapshot_date"], r["appid"])].append(r)
    out = {}
    for k, rows in groups.items():
        dec = [r for r in rows if outcome(r["body"], r["appid"]) in RANK]
        best = max(dec, key=lambda r: (r["requested_at"], RANK[outcome(r["body"], r["appid"])])) if dec else None
        out[k] = {
            "responses": len(rows),
            "throttled": sum(outcome(r["body"], r["appid"]) == "throttled" for r in rows),
            "best": best,
        }
    return out


def id_by_value(text):
    if text is None:
        return None
    try:
        f = float(text.strip())
    except ValueError:
        return None
    if math.isnan(f) or math.isinf(f) or f != int(f):
        return None
    return int(f)


def is_stub(t):
    return t is None or t == "nan"
