"""Expected rows of each job, computed from the tables row by row with :mod:`tests.brute`.

Each function takes a data folder and returns a list of tuples in the job's column order.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, pairwise, product

from tests.brute import (
    CATALOG, EXTRA, INT32, INT64, PRICE_FIELDS, STATS_ORDER, app_days, decisions, failed, id_by_value, is_int,
    is_stub, kept_page_keys, kept_records, key_sort, lenient_json, load, outcome, payload, plain_array,
    plain_struct, py_literal, select_pages, decode_body, _f32,
)

WEEK = dt.date(2026, 12, 7)


def _stats_tuple(r):
    return tuple(r[f] for f in STATS_ORDER)


def keyed_json_rows(folder):
    out = []
    for a in load(folder, "listing_pages"):
        for rec in decode_body(a["body"]):
            out.append((a["snapshot_date"], a["page"], a["fetched_at"], *_stats_tuple(rec)))
    return out


def coerce_mixed_column(folder):
    return [(r[0], r[1], r[3], r[7]) for r in keyed_json_rows(folder)]


def page_cutoff(folder):
    _, kept = kept_page_keys(load(folder, "listing_pages"))
    return sorted(kept)


def daily_stats(folder):
    return [(r["snapshot_date"], *_stats_tuple(r)) for r in kept_records(load(folder, "listing_pages"))]


def land_pages(folder):
    pages = select_pages(load(folder, "listing_pages"))
    out = []
    for (d, p), pg in pages.items():
        if pg["failed"]:
            continue
        for rec in decode_body(pg["body"]):
            out.append((d, p, *_stats_tuple(rec)))
    return out


def key_count(folder):
    attempts = load(folder, "listing_pages")
    recs = kept_records(attempts)
    c = Counter(r["snapshot_date"] for r in recs)
    k = Counter(r["snapshot_date"] for r in recs if r["appid"] is not None)
    return [(d, c[d], k[d]) for d in {a["snapshot_date"] for a in attempts}]


def sorted_key_list(folder):
    by = defaultdict(list)
    for r in kept_records(load(folder, "listing_pages")):
        by[r["snapshot_date"]].append(r)
    out = []
    for d, rows in by.items():
        for i, r in enumerate(key_sort(rows), 1):
            out.append((d, i, r["appid"], r["name"]))
    return out


save_key_list = sorted_key_list


def page_fetch_summary(folder):
    attempts = load(folder, "listing_pages")
    pages, kept = kept_page_keys(attempts)
    recs = Counter(r["snapshot_date"] for r in kept_records(attempts))
    out = []
    for d in {a["snapshot_date"] for a in attempts}:
        day = [a for a in attempts if a["snapshot_date"] == d]
        pk = [k for k in pages if k[0] == d]
        refetched = sum(
            len({(a["status"], a["fetched_at"], a["body"]) for a in pages[k]["attempts"]}) >= 2 for k in pk
        )
        late = sum(a["fetched_at"].date() > d for a in day)
        out.append((d, len(day), len(pk), refetched, sum(pages[k]["failed"] for k in pk), late,
                    sum(1 for k in kept if k[0] == d), recs[d]))
    return out


def _owners(o):
    m = re.fullmatch(r"\s*(\d{1,3}(?:,\d{3})+|\d+)\s*\.\.\s*(\d{1,3}(?:,\d{3})+|\d+)\s*", o or "")
    if o is None or not m:
        return None, None
    return int(m.group(1).replace(",", "")), int(m.group(2).replace(",", ""))


def owners_bounds(folder):
    return [(r["snapshot_date"], r["appid"], r["owners"], *_owners(r["owners"])) for r in kept_records(load(folder, "listing_pages"))]


def _by_app(folder):
    days = app_days(load(folder, "listing_pages"))
    by = defaultdict(list)
    for (d, a), r in days.items():
        by[a].append(r)
    for a in by:
        by[a].sort(key=lambda r: r["snapshot_date"])
    return days, by


def stats_daily_changes(folder):
    _, by = _by_app(folder)
    out = []

    def delta(x, y):
        return None if x is None or y is None else x - y

    for a, rows in by.items():
        prev = None
        for r in rows:
            out.append((a, r["snapshot_date"], prev["snapshot_date"] if prev else None, r["positive"], r["ccu"],
                        delta(r["positive"], prev["positive"]) if prev else None,
                        delta(r["negative"], prev["negative"]) if prev else None,
                        delta(r["ccu"], prev["ccu"]) if prev else None))
            prev = r
    return out


def listing_arrivals_departures(folder):
    attempts = load(folder, "listing_pages")
    dates = sorted({a["snapshot_date"] for a in attempts})
    present = defaultdict(set)
    for r in kept_records(attempts):
        if r["appid"] is not None:
            present[r["snapshot_date"]].add(r["appid"])
    out = []
    for p, d in zip(dates, dates[1:]):
        out += [(d, a, "arrived") for a in present[d] - present[p]]
        out += [(d, a, "departed") for a in present[p] - present[d]]
    return out


def _int_text(t):
    if t is None:
        return None
    t = t.strip()
    return int(t) if re.fullmatch(r"[+-]?\d+", t) else None


def price_change_events(folder):
    _, by = _by_app(folder)
    out = []
    for a, rows in by.items():
        for prev, r in zip(rows, rows[1:]):
            op, np_ = _int_text(prev["price"]), _int_text(r["price"])
            od, nd = _int_text(prev["discount"]), _int_text(r["discount"])
            if op != np_ or od != nd:
                out.append((a, r["snapshot_date"], prev["snapshot_date"], op, np_, od, nd))
    return out


def _top(folder, key, k=100):
    days, _ = _by_app(folder)
    by = defaultdict(list)
    for (d, a), r in days.items():
        by[d].append(r)
    out = []
    for d, rows in by.items():
        for i, r in enumerate(sorted(rows, key=key)[:k], 1):
            out.append((d, i, r))
    return out


def top_apps_by_ccu(folder):
    rows = _top(folder, lambda r: (r["ccu"] is None, -(r["ccu"] or 0), r["appid"]))
    return [(d, i, r["appid"], r["ccu"]) for d, i, r in rows]


def top_apps_by_owners(folder):
    def key(r):
        lo = _owners(r["owners"])[0]
        return (lo is None, -(lo or 0), r["positive"] is None, -(r["positive"] or 0), r["appid"])

    rows = _top(folder, key)
    return [(d, i, r["appid"], _owners(r["owners"])[0], r["positive"]) for d, i, r in rows]


def _strip(s):
    return s.strip() if s is not None else None


def publisher_app_counts(folder):
    days, _ = _by_app(folder)
    apps = defaultdict(set)
    ccu = defaultdict(list)
    for (d, a), r in days.items():
        p = _strip(r["publisher"])
        if not p:
            continue
        apps[(d, p)].add(a)
        if r["ccu"] is not None:
            ccu[(d, p)].append(r["ccu"])
    return [(d, p, len(s), sum(ccu[(d, p)]) if ccu[(d, p)] else None) for (d, p), s in apps.items()]


def app_dimension_history(folder):
    _, by = _by_app(folder)
    out = []
    for a, rows in by.items():
        versions = []
        for r in rows:
            vals = (r["name"], r["developer"], r["publisher"])
            if versions and versions[-1][2] == vals:
                versions[-1][1] = r["snapshot_date"]
            else:
                versions.append([r["snapshot_date"], r["snapshot_date"], vals])
        for i, (f, t, vals) in enumerate(versions):
            out.append((a, f, t, *vals, i == len(versions) - 1))
    return out


# ---- responses ----------------------------------------------------------------------------------

def classify_responses(folder):
    return [(r["snapshot_date"], r["appid"], r["requested_at"], r["status"], outcome(r["body"], r["appid"]))
            for r in load(folder, "detail_responses")]


def _ok(folder):
    return [r for r in load(folder, "detail_responses") if outcome(r["body"], r["appid"]) == "ok"]


def unwrap_envelope(folder):
    out = []
    for r in _ok(folder):
        p = payload(r["body"], r["appid"])
        sid = p.get("store_appid")
        out.append((r["snapshot_date"], r["appid"], r["requested_at"],
                    sid if is_int(sid) and INT64[0] <= sid <= INT64[1] else None,
                    p.get("name") if isinstance(p.get("name"), str) else None,
                    p.get("type") if isinstance(p.get("type"), str) else None,
                    p.get("is_free") if isinstance(p.get("is_free"), bool) else None,
                    len(p)))
    return out


def records_to_columns(folder):
    ok = _ok(folder)
    tot = Counter(r["snapshot_date"] for r in ok)
    c = Counter()
    for r in ok:
        for k in payload(r["body"], r["appid"]):
            c[(r["snapshot_date"], k)] += 1
    return [(d, k, n, n / tot[d]) for (d, k), n in c.items()]


def _value_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v)


def record_to_pairs(folder):
    out = []
    for r in _ok(folder):
        for k, v in payload(r["body"], r["appid"]).items():
            out.append((r["snapshot_date"], r["appid"], r["requested_at"], k, _value_text(v)))
    return out


def decisive_responses(folder):
    out = []
    for (d, a), g in decisions(load(folder, "detail_responses")).items():
        b = g["best"]
        out.append((d, a, g["responses"], g["throttled"], outcome(b["body"], b["appid"]) if b else "pending",
                    b["requested_at"] if b else None))
    return out


def throttle_report(folder):
    c = Counter()
    t = Counter()
    for r in load(folder, "detail_responses"):
        ts = r["requested_at"]
        w = ts.replace(minute=ts.minute - ts.minute % 5, second=0, microsecond=0)
        c[w] += 1
        t[w] += outcome(r["body"], r["appid"]) == "throttled"
    return [(w, n, t[w], n > 200) for w, n in c.items()]


def _latest_entries(folder):
    latest = {}
    for e in load(folder, "ingest_ledger"):
        if e["snapshot_date"] not in latest or e["seq"] > latest[e["snapshot_date"]]["seq"]:
            latest[e["snapshot_date"]] = e
    return latest


def _lists(folder):
    by = defaultdict(list)
    for k in load(folder, "saved_keys"):
        by[k["list_path"]].append(k)
    return by


def _lookup(folder, week=WEEK):
    entry = _latest_entries(folder).get(week)
    keys = _lists(folder)[entry["pending_path"]] if entry else []
    dec = decisions([r for r in load(folder, "detail_responses") if r["snapshot_date"] == week])
    out = []
    for k in keys:
        g = dec.get((week, k["appid"])) if k["appid"] is not None else None
        b = g["best"] if g else None
        if b is None:
            out.append((k, "pending", None))
            continue
        o = outcome(b["body"], b["appid"])
        out.append((k, o, payload(b["body"], b["appid"]) if o == "ok" else None))
    return entry, out


def lookup_with_fallback(folder):
    _, rows = _lookup(folder)
    out = []
    for k, o, p in rows:
        if o == "ok":
            sid = p.get("store_appid")
            out.append((k["appid"], o, sid if is_int(sid) else None, p.get("name") if isinstance(p.get("name"), str) else None))
        else:
            out.append((k["appid"], o, k["appid"], k["name"]))
    return out


def latest_checkpoint(folder):
    sizes = Counter(k["list_path"] for k in load(folder, "saved_keys"))
    return [(d, e["seq"], e["pending_path"], e["batch"], sizes[e["pending_path"]]) for d, e in _latest_entries(folder).items()]


def batch_count(folder):
    return [(d, n, -(-n // 100), b) for d, _, _, b, n in latest_checkpoint(folder)]


def assign_batches(folder):
    lists = _lists(folder)
    out = []
    for d, e in _latest_entries(folder).items():
        for i, k in enumerate(key_sort(lists[e["pending_path"]]), 1):
            out.append((d, i, k["appid"], k["name"], e["batch"] + (i - 1) // 100))
    return out


# ---- catalogue ------------------------------------------------------------------------------------

def _cat(folder):
    return load(folder, "catalog_batches")


def scan_declared(folder):
    return [tuple(r[c] for c in CATALOG) for r in _cat(folder)]


def scan_history(folder):
    return [tuple(r[c] for c in CATALOG) + (r["snapshot_date"],) for r in _cat(folder)]


def scan_snapshot(folder):
    return [tuple(r[c] for c in CATALOG) + (r["batch"],) for r in _cat(folder) if r["snapshot_date"] == dt.date(2026, 11, 30)]


def row_count(folder):
    return [(len(_cat(folder)),)]


def accumulate_done(folder):
    return [(r["snapshot_date"], r["batch"], id_by_value(r["store_appid"])) for r in _cat(folder)]


def unnest_price(folder):
    return [(r["name"], r["store_appid"], r["is_free"], *plain_struct(r["price_overview"], PRICE_FIELDS)) for r in _cat(folder)]


def unnest_metacritic(folder):
    return [(r["name"], r["store_appid"], *plain_struct(r["metacritic"], [("score", "i"), ("url", "s")])) for r in _cat(folder)]


def explode_categories(folder):
    return [(r["store_appid"], *e) for r in _cat(folder) for e in plain_array(r["categories"], [("id", "i"), ("description", "s")])]


def _genre_id(t):
    if t is None:
        return None
    t = t.strip()
    if re.fullmatch(r"[+-]?\d+", t) and INT32[0] <= int(t) <= INT32[1]:
        return int(t)
    return None


def _genres(r):
    return [(_genre_id(i), d) for i, d in plain_array(r["genres"], [("id", "s"), ("description", "s")])]


def explode_genres(folder):
    return [(r["store_appid"], *e) for r in _cat(folder) for e in _genres(r)]


def dlc_links(folder):
    out = []
    for r in _cat(folder):
        ok, v = lenient_json(r["dlc"])
        if not ok or not isinstance(v, list):
            continue
        for e in v:
            iv = e.value if hasattr(e, "value") and isinstance(e.value, int) and INT64[0] <= e.value <= INT64[1] else None
            out.append((r["snapshot_date"], r["store_appid"], iv))
    return out


def _lit_dict(text):
    ok, v = py_literal(text)
    return v if ok and isinstance(v, dict) else None


def _i32(v):
    return v if is_int(v) and INT32[0] <= v <= INT32[1] else None


def _s(v, numbers=True):
    if isinstance(v, str):
        return v
    if numbers and (is_int(v) or isinstance(v, float)):
        return json.dumps(v)
    return None


def unnest_price_repaired(folder):
    out = []
    for r in _cat(folder):
        p = _lit_dict(r["price_overview"]) or {}
        dp = p.get("discount_percent")
        out.append((r["name"], r["store_appid"], r["is_free"], _s(p.get("currency")), _i32(p.get("initial")), _i32(p.get("final")),
                    _f32(float(dp)) if (is_int(dp) or isinstance(dp, float)) else None,
                    _s(p.get("initial_formatted")), _s(p.get("final_formatted"))))
    return out


def unnest_metacritic_repaired(folder):
    out = []
    for r in _cat(folder):
        m = _lit_dict(r["metacritic"]) or {}
        out.append((r["name"], r["store_appid"], _i32(m.get("score")), _s(m.get("url"), False)))
    return out


def explode_categories_repaired(folder):
    out = []
    for r in _cat(folder):
        ok, v = py_literal(r["categories"])
        if not ok:
            continue
        if isinstance(v, dict):
            v = [v]
        if not isinstance(v, list):
            continue
        for e in v:
            if isinstance(e, dict):
                out.append((r["store_appid"], _i32(e.get("id")), _s(e.get("description"), False)))
    return out


def release_dates(folder):
    out = []
    for r in _cat(folder):
        v = _lit_dict(r["release_date"])
        if v is None:
            continue
        cs = v.get("coming_soon") if isinstance(v.get("coming_soon"), bool) else None
        text = v.get("date") if isinstance(v.get("date"), str) else None
        day = None
        if text and re.fullmatch(r"\d{1,2} [A-Z][a-z]{2}, \d{4}", text):
            try:
                day = dt.datetime.strptime(text, "%d %b, %Y").date()
            except ValueError:
                day = None
        out.append((r["snapshot_date"], r["store_appid"], cs, text, day))
    return out


def platform_flags(folder):
    out = []
    for r in _cat(folder):
        v = _lit_dict(r["platforms"])
        if v is None:
            continue
        out.append((r["snapshot_date"], r["store_appid"], *[v.get(k) if isinstance(v.get(k), bool) else None for k in ("windows", "mac", "linux")]))
    return out


def language_support(folder):
    out = []
    for r in _cat(folder):
        t = r["supported_languages"]
        if t is None or t == "nan":
            continue
        head = t.split("<br>", 1)[0]
        for part in head.split(","):
            part = part.strip()
            full = "<strong>*</strong>" in part
            lang = part.replace("<strong>*</strong>", "").strip()
            if lang:
                out.append((r["snapshot_date"], r["store_appid"], lang, full))
    return out


def _counts(folder, elems):
    apps = defaultdict(set)
    n = Counter()
    for r in _cat(folder):
        for label in elems(r):
            k = (r["snapshot_date"], label)
            n[k] += 1
            a = id_by_value(r["store_appid"])
            if a is not None:
                apps[k].add(a)
    return [(d, l, len(apps[(d, l)]), c) for (d, l), c in n.items()]


def genre_app_counts(folder):
    return _counts(folder, lambda r: [d for _, d in _genres(r)])


def category_app_counts(folder):
    return _counts(folder, lambda r: [d for _, d in plain_array(r["categories"], [("id", "i"), ("description", "s")])])


def dlc_counts_by_game(folder):
    sets = defaultdict(set)
    for d, sid, dlc in dlc_links(folder):
        a = id_by_value(sid)
        if dlc is not None and a is not None:
            sets[(d, a)].add(dlc)
    by = defaultdict(list)
    for (d, a), s in sets.items():
        by[d].append((a, len(s)))
    out = []
    for d, games in by.items():
        for i, (a, n) in enumerate(sorted(games, key=lambda g: (-g[1], g[0])), 1):
            out.append((d, a, n, i))
    return out


def schema_drift_report(folder):
    by = defaultdict(list)
    for r in _cat(folder):
        by[(r["snapshot_date"], r["batch"])].append(r)
    return [(d, b, c) for (d, b), rows in by.items() for c in CATALOG + EXTRA if all(r.get(c) is None for r in rows)]


def legacy_literal_audit(folder):
    out = []
    rows = _cat(folder)
    for d in {r["snapshot_date"] for r in rows}:
        for c in ("price_overview", "metacritic", "categories", "genres"):
            cells = [r[c] for r in rows if r["snapshot_date"] == d and r[c] is not None and r[c] != "nan"]
            out.append((d, c, len(cells), sum(not lenient_json(x)[0] for x in cells)))
    return out


def latest_catalog_state(folder):
    best = {}
    for r in _cat(folder):
        a = id_by_value(r["store_appid"])
        if a is None:
            continue
        key = (is_stub(r["type"]), -r["snapshot_date"].toordinal(), -r["batch"], (r["name"] or "").encode(), r["type"] is not None, (r["type"] or "").encode())
        if a not in best or key < best[a][0]:
            best[a] = (key, r)
    return [(a, r["snapshot_date"], r["batch"], r["name"], r["type"], is_stub(r["type"])) for a, (_, r) in best.items()]


def catalog_field_changes(folder):
    fields = ["name", "type", "is_free", "short_description", "price_overview", "metacritic", "genres"]
    sets = defaultdict(set)
    weeks = defaultdict(set)
    for r in _cat(folder):
        a = id_by_value(r["store_appid"])
        if a is None or is_stub(r["type"]):
            continue
        weeks[a].add(r["snapshot_date"])
        for f in fields:
            sets[(a, r["snapshot_date"], f)].add(r[f])
    out = []
    for a, ws in weeks.items():
        ws = sorted(ws)
        for p, w in zip(ws, ws[1:]):
            for f in fields:
                if sets[(a, w, f)] != sets[(a, p, f)]:
                    out.append((a, w, f, p))
    return out


def metacritic_vs_reviews(folder):
    days = app_days(load(folder, "listing_pages"))
    seen = set()
    out = []
    for r in _cat(folder):
        score = plain_struct(r["metacritic"], [("score", "i"), ("url", "s")])[0]
        a = id_by_value(r["store_appid"])
        if score is None or a is None:
            continue
        rec = days.get((r["snapshot_date"], a))
        if rec is None or (r["snapshot_date"], a, score) in seen:
            continue
        seen.add((r["snapshot_date"], a, score))
        p, n = rec["positive"], rec["negative"]
        ratio = None if p is None or n is None or p + n == 0 else p / (p + n)
        out.append((r["snapshot_date"], a, score, p, n, ratio))
    return out


def ingest_coverage(folder):
    rows = _cat(folder)
    recs = Counter(r["snapshot_date"] for r in kept_records(load(folder, "listing_pages")))
    latest = {d: n for d, _, _, _, n in latest_checkpoint(folder)}
    weeks = {r["snapshot_date"] for r in rows} | set(latest)
    return [(w, recs[w], sum(r["snapshot_date"] == w for r in rows), sum(r["snapshot_date"] == w and is_stub(r["type"]) for r in rows),
             latest.get(w, 0)) for w in weeks]


def pending_keys(folder):
    keys = [r for r in kept_records(load(folder, "listing_pages")) if r["snapshot_date"] == WEEK]
    done = {id_by_value(r["store_appid"]) for r in _cat(folder) if r["snapshot_date"] == WEEK}
    return [(k["appid"], k["name"]) for k in keys if k["appid"] not in done]


def stream_response_outcomes(folder):
    c = Counter((r[0], r[4]) for r in classify_responses(folder))
    return [(d, o, n) for (d, o), n in c.items()]


stream_throttle_windows = throttle_report
stream_land_pages = land_pages


def stream_explode_genres(folder):
    return [(r["snapshot_date"], r["batch"], r["store_appid"], *e) for r in _cat(folder) for e in _genres(r)]


def week_start(folder):
    days = {a["snapshot_date"] for a in load(folder, "listing_pages")}
    return [(d, (d - dt.timedelta(days=d.weekday())).isoformat()) for d in days]


def snapshot_labels(folder):
    out = []
    for d, w in week_start(folder):
        out.append((d, d.isoformat(), d.strftime("%Y_%m_%d"), w, w.replace("-", "_"), "stats_all_" + d.strftime("%Y_%m_%d")))
    return out


# ---- the resumed weekly lookup ---------------------------------------------------------------------

def resume_rows(folder, week=WEEK):
    """Landed key rows of resuming ``week``: (snapshot_date, requested_appid, outcome, store_appid, name, batch)."""
    entry, looked = _lookup(folder, week)
    if entry is None:
        return []
    used = [r["batch"] for r in _cat(folder) if r["snapshot_date"] == week]
    start = max(entry["batch"], (max(used) + 1) if used else 0)
    decided = [(k, o, p) for k, o, p in looked if o != "pending"]
    decided.sort(key=lambda t: (t[0]["appid"] is None, t[0]["appid"] or 0, t[0]["name"] is not None, (t[0]["name"] or "").encode()))
    out = []
    for i, (k, o, p) in enumerate(decided):
        if o == "ok":
            sid = p.get("store_appid")
            sid = sid if is_int(sid) else None
            name = p.get("name") if isinstance(p.get("name"), str) else None
        else:
            sid, name = k["appid"], k["name"]
        out.append((week, k["appid"], o, sid, name, start + i // 100))
    return out


def start_week(folder, week=WEEK):
    """Landed key rows of a week that starts from the whole key list of its Monday."""
    keys = key_sort([r for r in kept_records(load(folder, "listing_pages")) if r["snapshot_date"] == week])
    dec = decisions([r for r in load(folder, "detail_responses") if r["snapshot_date"] == week])
    out = []
    for i, k in enumerate(keys):
        best = dec[(week, k["appid"])]["best"] if k["appid"] is not None and (week, k["appid"]) in dec else None
        if best is None:
            continue
        o, sid, name = outcome(best["body"], best["appid"]), k["appid"], k["name"]
        if o == "ok":
            p = payload(best["body"], best["appid"])
            sid = p.get("store_appid") if is_int(p.get("store_appid")) else None
            name = p.get("name") if isinstance(p.get("name"), str) else None
        out.append((k["appid"], o, sid, name, 1 + i // 100))
    return out


def _null_first(*values):
    return tuple((v is not None, v.encode() if isinstance(v, str) else (v if v is not None else 0)) for v in values)


def sale_effect(folder):
    best = {}
    for r in kept_records(load(folder, "listing_pages")):
        k, rank = (r["appid"], r["snapshot_date"]), (r["page"], _null_first(_int_text(r["discount"]), r["ccu"]))
        if r["appid"] is not None and (k not in best or rank < best[k][0]):
            best[k] = (rank, _int_text(r["discount"]), r["ccu"])
    by_app = defaultdict(list)
    for (a, d), (_, discount, ccu) in sorted(best.items()):
        by_app[a].append((d, discount, ccu))
    mean = lambda xs: sum(xs) / len(xs) if xs else None
    out = []
    for a, days in by_app.items():
        sales, running = [], False
        for day in days:
            on_sale = day[1] is not None and day[1] > 0
            if on_sale and running:
                sales[-1].append(day)
            elif on_sale:
                sales.append([day])
            running = on_sale
        for sale in sales:
            first = sale[0][0]
            before = mean([c for d, _, c in days if 1 <= (first - d).days <= 7 and c is not None])
            during = mean([c for _, _, c in sale if c is not None])
            lift = during / before if during is not None and before else None
            out.append((a, first, sale[-1][0], max(x for _, x, _ in sale), before, during, lift))
    return out


def product_families(folder):
    near = defaultdict(set)
    for _, text, dlc in dlc_links(folder):
        game = id_by_value(text)
        if game is not None and dlc is not None:
            near[game].add(dlc)
            near[dlc].add(game)
    out, seen = [], set()
    for start in sorted(near):
        if start in seen:
            continue
        family, todo = {start}, [start]
        while todo:
            new = near[todo.pop()] - family
            family |= new
            todo += new
        seen |= family
        out += [(a, start, len(family)) for a in family]
    return out


def app_overview(folder):
    store, listed = {}, {}
    for r in _cat(folder):
        a = id_by_value(r["store_appid"])
        rank = (is_stub(r["type"]), -r["snapshot_date"].toordinal(), -r["batch"],
                _null_first(r["name"], r["type"], r["price_overview"], r["metacritic"], r["genres"]))
        if a is not None and (a not in store or rank < store[a][0]):
            store[a] = (rank, r)
    for r in kept_records(load(folder, "listing_pages")):
        rank = (-r["snapshot_date"].toordinal(), r["page"], _null_first(*[r[c] for c in ("name", "positive", "negative", "ccu", "owners")]))
        if r["appid"] is not None and (r["appid"] not in listed or rank < listed[r["appid"]][0]):
            listed[r["appid"]] = (rank, r)
    out = []
    for a in store.keys() | listed.keys():
        s, l = store.get(a, (None, None))[1], listed.get(a, (None, None))[1]
        left, right = (l and l["name"], *[None] * 6), [None] * 5
        if s:
            price, score = _lit_dict(s["price_overview"]) or {}, _lit_dict(s["metacritic"]) or {}
            genres = sorted({d for _, d in _genres(s) if d is not None}, key=str.encode)
            left = (s["name"], None if is_stub(s["type"]) else s["type"], s["snapshot_date"], _s(price.get("currency")),
                    _i32(price.get("final")), _i32(score.get("score")), tuple(genres))
        if l:
            right = (l["snapshot_date"], l["positive"], l["negative"], l["ccu"], _owners(l["owners"])[0])
        out.append((a, *left, *right))
    return out


def pending_after_resume(folder, week=WEEK):
    _, looked = _lookup(folder, week)
    return [(k["appid"], k["name"]) for k, o, _ in looked if o == "pending"]


def legacy_text(p, field):
    if field not in p:
        return "nan"
    v = p[field]
    if v is None:
        return "None"
    if isinstance(v, bool):
        return "True" if v else "False"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def land_batch_rows(folder, week=WEEK):
    entry, looked = _lookup(folder, week)
    rows = {}
    for k, o, p in looked:
        if o == "pending":
            continue
        if o == "ok":
            cols = tuple(legacy_text(p, c) for c in CATALOG)
        else:
            cols = tuple(
                (k["name"] if k["name"] is not None else "None") if c == "name"
                else (str(k["appid"]) if c == "store_appid" else "nan")
                for c in CATALOG
            )
        rows.setdefault(k["appid"], []).append(cols)
    return [(week, a, *c) for a, cs in rows.items() for c in cs]


def stringify_columns(folder):
    return [(r["snapshot_date"], r["appid"], r["requested_at"], *[legacy_text(payload(r["body"], r["appid"]), c) for c in CATALOG])
            for r in _ok(folder)]


# ---- apps over time and across the catalogue -----------------------------------------------------------

def _words(text):
    return Counter(re.findall(r"[^\W_]+", text.lower())) if text not in (None, "nan", "None") else Counter()


def similar_apps(folder):
    """Every pair of apps compared."""
    best = {}
    for r in _cat(folder):
        a = id_by_value(r["store_appid"])
        if a is not None and not is_stub(r["type"]):
            key = (-r["snapshot_date"].toordinal(), -r["batch"], *_null_first(r["name"], r["type"], r["short_description"]))
            if a not in best or key < best[a][0]:
                best[a] = (key, r["short_description"])
    counts = {a: _words(text) for a, (_, text) in best.items()}
    apps = Counter(w for c in counts.values() for w in c)
    vectors = {a: {w: n * math.log(len(counts) / apps[w]) for w, n in c.items() if apps[w] < len(counts)} for a, c in counts.items()}
    norms = {a: math.sqrt(sum(x * x for x in v.values())) for a, v in vectors.items()}
    out = []
    for a, v in vectors.items():
        found = []
        for b, w in vectors.items():
            if a != b and (shared := sum(x * w[t] for t, x in v.items() if t in w)) > 0:
                found.append((-round(shared / norms[a] / norms[b], 12), b))
        out += [(a, rank, b, -s) for rank, (s, b) in enumerate(sorted(found)[:10], 1)]
    return out


def _daily_players(folder):
    players = {}
    for r in kept_records(load(folder, "listing_pages")):
        if r["appid"] is not None:
            players.setdefault((r["appid"], r["snapshot_date"]), []).append(r["ccu"])
    return {k: max((c for c in v if c is not None), default=None) for k, v in players.items()}


def catalog_as_of(folder):
    records = defaultdict(dict)
    for r in _cat(folder):
        a = id_by_value(r["store_appid"])
        if a is not None and not is_stub(r["type"]):
            key = (-r["batch"], *_null_first(r["type"], r["is_free"], r["price_overview"]))
            week = records[a].get(r["snapshot_date"])
            if week is None or key < week[0]:
                records[a][r["snapshot_date"]] = (key, r)
    out = []
    for (a, day), ccu in _daily_players(folder).items():
        weeks = [w for w in records[a] if w <= day]
        if not weeks:
            out.append((a, day, ccu, None, None, None, None, None))
            continue
        r = records[a][max(weeks)][1]
        price = _lit_dict(r["price_overview"]) or {}
        out.append((a, day, ccu, max(weeks), r["type"], r["is_free"], _s(price.get("currency")), _i32(price.get("final"))))
    return out


def overlapping_sales(folder):
    """Every pair of a publisher's sales compared, and every day of each sale counted."""
    first = {}
    for r in kept_records(load(folder, "listing_pages")):
        key = (r["page"], *_null_first(_int_text(r["discount"]), r["ccu"], r["publisher"]))
        k = (r["appid"], r["snapshot_date"])
        if k not in first or key < first[k][0]:
            first[k] = (key, r["publisher"])
    sales = [(a, s, e, _strip(p)) for a, s, e, *_ in sale_effect(folder) if (p := first[a, s][1]) is not None and _strip(p)]
    out = []
    for i, (a, s, e, p) in enumerate(sales):
        own = [(s2, e2) for j, (_, s2, e2, p2) in enumerate(sales) if p2 == p]
        days = [s + dt.timedelta(n) for n in range((e - s).days + 1)]
        out.append((a, s, e, p, sum(s2 <= e and e2 >= s for s2, e2 in own) - 1, max(sum(s2 <= d <= e2 for s2, e2 in own) for d in days)))
    return out


def _cuttings(n, start=0):
    yield []
    for cut in range(start + 7, n - 6):
        for rest in _cuttings(n, cut):
            yield [cut, *rest]


def player_shifts(folder):
    """Every way to cut each series."""
    series = defaultdict(list)
    for (a, day), ccu in sorted(_daily_players(folder).items()):
        if ccu is not None:
            series[a].append((day, ccu))
    out = []
    for a, days in series.items():
        x, n = [Fraction(c) for _, c in days], len(days)
        if n < 14:
            continue
        per_cut = 3 * math.log(n) * float(sum((b - c) ** 2 for b, c in pairwise(x)) / (n - 1) / 2)
        sums, squares = [0, *accumulate(x)], [0, *accumulate(v * v for v in x)]
        spread = {(i, j): float(squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i)) for i in range(n) for j in range(i + 7, n + 1)}
        found = [(sum(spread[i, j] for i, j in pairwise([0, *cuts, n])) + per_cut * len(cuts), cuts) for cuts in _cuttings(n)]
        lowest = min(c for c, _ in found)
        cuts = min((len(c), c) for cost, c in found if cost <= lowest + 1e-9 * max(1, lowest))[1]
        edges = [0, *cuts, n]
        means = [float((sums[j] - sums[i]) / (j - i)) for i, j in pairwise(edges)]
        out += [(a, days[c][0], means[i], means[i + 1]) for i, c in enumerate(cuts)]
    return out


def audience_sketches(folder):
    attempts = load(folder, "listing_pages")
    active = {d: set() for d, _ in kept_page_keys(attempts)[1]}
    for r in kept_records(attempts):
        if r["appid"] is not None and (r["ccu"] or 0) > 0:
            active[r["snapshot_date"]].add(r["appid"])
    return [
        (a, b, len(set().union(*[active[d] for d in active if a <= d <= b])), len(active[a] & active[b]))
        for a in active for b in active if a <= b
    ]


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def entities(names):
    """``names`` maps each publisher name to its apps. All pairs of names are compared."""
    cores = {n: "".join(c for c in n if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd").lower() for n in names}
    group = {n: {n} for n in names}
    for a in names:
        for b in names:
            x, y = cores[a], cores[b]
            most = max(len(x), len(y)) // 10
            if group[a] is not group[b] and x and y and abs(len(x) - len(y)) <= most and (x == y or most and _distance(x, y) <= most):
                joined = group[a] | group[b]
                group.update(dict.fromkeys(joined, joined))
    return [(n, min(g, key=str.encode), len(g), len(set().union(*[names[m] for m in g]))) for n, g in group.items()]


def publisher_entities(folder):
    names = defaultdict(set)
    for r in kept_records(load(folder, "listing_pages")):
        if r["publisher"] is not None and _strip(r["publisher"]):
            names[_strip(r["publisher"])].update({r["appid"]} - {None})
    return entities(names)


def _app_tags(folder):
    rows = defaultdict(list)
    for r in _cat(folder):
        a = id_by_value(r["store_appid"])
        if a is not None and not is_stub(r["type"]):
            rows[a].append(r)
    tags = {}
    for a, own in rows.items():
        tags[a], week = set(), max(r["snapshot_date"] for r in own)
        for r in own:
            if r["snapshot_date"] == week:
                ok, cell = py_literal(r["categories"])
                cell = [cell] if isinstance(cell, dict) else cell if ok and isinstance(cell, list) else []
                found = [("category", _s(e.get("description"), False)) for e in cell if isinstance(e, dict)]
                found += [("genre", d) for _, d in _genres(r)]
                tags[a] |= {f"{kind}: {d}" for kind, d in found if d is not None}
    return tags


def tag_rules(folder):
    """Grow sets tag by tag and count each one's apps."""
    tags = _app_tags(folder)
    n, holders = len(tags), defaultdict(set)
    for a, own in tags.items():
        for t in own:
            holders[t].add(a)
    common = {t: apps for t, apps in holders.items() if len(apps) >= max(10, n / 100)}
    out, grown = [], [((t,), apps) for t, apps in common.items()]
    while grown:
        grown = [((*s, t), apps & common[t]) for s, apps in grown for t in common if t.encode() > s[-1].encode()]
        grown = [(s, apps) for s, apps in grown if len(apps) >= max(10, n / 100)]
        out += [(list(s), len(apps), len(apps) / n, len(apps) / n / math.prod(len(common[t]) / n for t in s)) for s, apps in grown]
    return out


def catalog_cube(folder):
    groups = defaultdict(lambda: (set(), set()))
    for r in _cat(folder):
        a = id_by_value(r["store_appid"])
        if a is None or is_stub(r["type"]):
            continue
        for genre, all_genres in [(None, True), *[(d, False) for _, d in _genres(r)]]:
            for all_dates, all_types in product((False, True), repeat=2):
                key = (None if all_dates else r["snapshot_date"], None if all_types else r["type"], genre, all_dates, all_types, all_genres)
                groups[key][0].add(a)
                if r["is_free"] == "True":
                    groups[key][1].add(a)
    return [(*key, len(apps), len(free)) for key, (apps, free) in groups.items()]


def lookup_state(folder):
    latest = {}
    for r in load(folder, "detail_responses"):
        kind = outcome(r["body"], r["appid"])
        wait = 600 if kind == "error" else 10
        key = (r["snapshot_date"], r["appid"])
        latest[key] = max(latest.get(key, (r["requested_at"], 0)), (r["requested_at"], wait))
    out = []
    for d, a, _, _, kind, decided in decisive_responses(folder):
        at, wait = latest[d, a]
        out.append((d, a, kind, decided, at, at + dt.timedelta(seconds=wait) if kind == "pending" else None))
    return out
