"""SQL (DuckDB dialect) stating what some jobs return, over the raw tables as views.

Each constant is the whole answer of one job, computed straight from the raw tables
(``listing_pages``, ``detail_responses``, ``catalog_batches``, ``ingest_ledger``, ``saved_keys``).
The tests run them in DuckDB and compare with the Spark jobs. Jobs whose rules plain SQL cannot
state (the single-quoted nested cells, Python literals, approximate estimates) have none.
"""

from __future__ import annotations

STATS_TEXT_FIELDS = ["name", "developer", "publisher", "score_rank", "owners", "price", "initialprice", "discount"]
STATS_FIELDS = [
    "appid", "name", "developer", "publisher", "score_rank", "positive", "negative", "userscore", "owners",
    "average_forever", "average_2weeks", "median_forever", "median_2weeks", "price", "initialprice", "discount", "ccu",
]


def _field(name: str) -> str:
    j = f"json_extract(rec, '$.{name}')"
    if name in STATS_TEXT_FIELDS:
        return (f"CASE json_type({j}) WHEN 'VARCHAR' THEN json_extract_string(rec, '$.{name}') "
                f"WHEN 'BIGINT' THEN {j}::VARCHAR WHEN 'UBIGINT' THEN {j}::VARCHAR WHEN 'DOUBLE' THEN {j}::VARCHAR END AS {name}")
    return f"CASE WHEN json_type({j}) IN ('BIGINT', 'UBIGINT') THEN try_cast({j}::VARCHAR AS BIGINT) END AS {name}"


# Pages reduced to their latest good attempt, the cutoff applied, and the kept pages' records.
KEPT_RECORDS_CTE = f"""
pages AS (
    SELECT snapshot_date, page,
           bool_and(status IS NULL OR status >= 400) AS failed,
           first(body ORDER BY fetched_at DESC, body ASC NULLS FIRST)
               FILTER (WHERE NOT (status IS NULL OR status >= 400)) AS body
    FROM listing_pages GROUP BY snapshot_date, page
),
cut AS (
    SELECT *, coalesce(sum(failed::INT) OVER (PARTITION BY snapshot_date ORDER BY page
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS failed_before
    FROM pages
),
kept AS (SELECT snapshot_date, page, body FROM cut WHERE NOT failed AND failed_before < 5),
entries AS (
    SELECT snapshot_date, page, json_extract(body, '$."' || k || '"') AS rec
    FROM (SELECT snapshot_date, page, body, unnest(json_keys(body)) AS k
          FROM kept WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT')
),
records AS (SELECT snapshot_date, page, {", ".join(_field(f) for f in STATS_FIELDS)} FROM entries)
"""

PAGE_CUTOFF = f"WITH {KEPT_RECORDS_CTE} SELECT snapshot_date, page FROM kept"

DAILY_STATS = f"WITH {KEPT_RECORDS_CTE} SELECT snapshot_date, {', '.join(STATS_FIELDS)} FROM records"

KEY_COUNT = f"""WITH {KEPT_RECORDS_CTE}
SELECT d.snapshot_date, count(r.snapshot_date)::BIGINT AS records, count(r.appid)::BIGINT AS keys
FROM (SELECT DISTINCT snapshot_date FROM listing_pages) d LEFT JOIN records r USING (snapshot_date)
GROUP BY d.snapshot_date"""

SORTED_KEY_LIST = f"""WITH {KEPT_RECORDS_CTE}
SELECT snapshot_date,
       row_number() OVER (PARTITION BY snapshot_date ORDER BY appid ASC NULLS LAST, name ASC NULLS FIRST)::BIGINT AS position,
       appid, name
FROM records"""

TOP_APPS_BY_CCU = f"""WITH {KEPT_RECORDS_CTE},
app_days AS (
    SELECT * FROM records WHERE appid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, appid ORDER BY page) = 1
)
SELECT snapshot_date, rank::INT AS rank, appid, ccu FROM (
    SELECT snapshot_date, appid, ccu,
           row_number() OVER (PARTITION BY snapshot_date ORDER BY ccu DESC NULLS LAST, appid ASC) AS rank
    FROM app_days)
WHERE rank <= 100"""

CLASSIFIED_CTE = """
classified AS (
    SELECT snapshot_date, appid, requested_at, status,
           CASE WHEN body IS NULL THEN 'error'
                WHEN NOT json_valid(body) THEN 'malformed'
                WHEN json_type(body::JSON) = 'NULL' THEN 'throttled'
                WHEN json_type(json_extract(body, '$."' || appid || '".data')) = 'OBJECT'
                     AND json_extract(body, '$."' || appid || '".success')::VARCHAR = 'true' THEN 'ok'
                WHEN json_extract(body, '$."' || appid || '".success')::VARCHAR = 'false' THEN 'unavailable'
                ELSE 'error' END AS outcome
    FROM detail_responses
)
"""

CLASSIFY_RESPONSES = f"WITH {CLASSIFIED_CTE} SELECT snapshot_date, appid, requested_at, status, outcome FROM classified"

DECISIVE_RESPONSES = f"""WITH {CLASSIFIED_CTE}
SELECT snapshot_date, appid, count(*)::BIGINT AS responses,
       count(*) FILTER (WHERE outcome = 'throttled')::BIGINT AS throttled,
       coalesce(arg_max(outcome, (requested_at, CASE outcome WHEN 'ok' THEN 3 WHEN 'unavailable' THEN 2 ELSE 1 END))
                    FILTER (WHERE outcome IN ('ok', 'unavailable', 'malformed')), 'pending') AS outcome,
       max(requested_at) FILTER (WHERE outcome IN ('ok', 'unavailable', 'malformed')) AS decided_at
FROM classified GROUP BY snapshot_date, appid"""

THROTTLE_REPORT = f"""WITH {CLASSIFIED_CTE}
SELECT make_timestamp((floor(epoch_us(requested_at) / 300000000) * 300000000)::BIGINT) AS window_start,
       count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE outcome = 'throttled')::BIGINT AS throttled,
       count(*) > 200 AS over_limit
FROM classified GROUP BY 1"""

STREAM_RESPONSE_OUTCOMES = f"""WITH {CLASSIFIED_CTE}
SELECT snapshot_date, outcome, count(*)::BIGINT AS responses FROM classified GROUP BY ALL"""

LATEST_ENTRY_CTE = """
latest AS (
    SELECT * FROM ingest_ledger
    QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY seq DESC) = 1
),
sizes AS (SELECT list_path, count(*) AS n FROM saved_keys GROUP BY list_path)
"""

LATEST_CHECKPOINT = f"""WITH {LATEST_ENTRY_CTE}
SELECT l.snapshot_date, l.seq, l.pending_path, l.batch, coalesce(s.n, 0)::BIGINT AS pending_keys
FROM latest l LEFT JOIN sizes s ON s.list_path = l.pending_path"""

BATCH_COUNT = f"""WITH {LATEST_ENTRY_CTE}
SELECT l.snapshot_date, coalesce(s.n, 0)::BIGINT AS pending_keys,
       ((coalesce(s.n, 0) + 99) // 100)::BIGINT AS batches, l.batch AS start_batch
FROM latest l LEFT JOIN sizes s ON s.list_path = l.pending_path"""

ASSIGN_BATCHES = f"""WITH {LATEST_ENTRY_CTE},
numbered AS (
    SELECT l.snapshot_date, k.appid, k.name, l.batch AS start_batch,
           row_number() OVER (PARTITION BY l.snapshot_date ORDER BY k.appid ASC NULLS LAST, k.name ASC NULLS FIRST) AS position
    FROM latest l JOIN saved_keys k ON k.list_path = l.pending_path
)
SELECT snapshot_date, position::BIGINT AS position, appid, name, (start_batch + (position - 1) // 100)::INT AS batch
FROM numbered"""

CATALOG_COLUMNS = [
    "type", "name", "store_appid", "required_age", "is_free", "dlc", "detailed_description", "about_the_game",
    "short_description", "supported_languages", "reviews", "header_image", "website", "pc_requirements",
    "mac_requirements", "linux_requirements", "developers", "publishers", "packages", "package_groups", "platforms",
    "metacritic", "categories", "genres", "screenshots", "movies", "recommendations", "release_date",
    "support_info", "background", "background_raw", "content_descriptors", "price_overview",
]
_DECLARED = ", ".join(CATALOG_COLUMNS)

ROW_COUNT = "SELECT count(*)::BIGINT AS rows FROM catalog_batches"
SCAN_DECLARED = f"SELECT {_DECLARED} FROM catalog_batches"
SCAN_HISTORY = f"SELECT {_DECLARED}, snapshot_date FROM catalog_batches"
SCAN_SNAPSHOT = f"SELECT {_DECLARED}, batch FROM catalog_batches WHERE snapshot_date = DATE '2026-11-30'"

# An id stored as text, read by value: '980' and '980.0' are 980; other text is NULL.
_ID_BY_VALUE = (
    "CASE WHEN regexp_full_match(trim(store_appid), '[+-]?[0-9]+(\\.0*)?') "
    "THEN try_cast(split_part(trim(store_appid), '.', 1) AS BIGINT) END"
)

ACCUMULATE_DONE = f"SELECT snapshot_date, batch, {_ID_BY_VALUE} AS appid FROM catalog_batches"

SCHEMA_DRIFT_REPORT = """
SELECT snapshot_date, batch, column_name FROM (
    UNPIVOT (SELECT snapshot_date, batch, {counts} FROM catalog_batches GROUP BY snapshot_date, batch)
    ON {names} INTO NAME column_name VALUE present)
WHERE present = 0""".format(
    counts=", ".join(f"count({c}) AS {c}" for c in CATALOG_COLUMNS + ["fullgame", "controller_support", "achievements", "legal_notice"]),
    names=", ".join(CATALOG_COLUMNS + ["fullgame", "controller_support", "achievements", "legal_notice"]),
)

WEEK_START = """
SELECT DISTINCT snapshot_date, strftime(date_trunc('week', snapshot_date), '%Y-%m-%d') AS week_start
FROM listing_pages"""

SNAPSHOT_LABELS = """
SELECT snapshot_date, strftime(snapshot_date, '%Y-%m-%d') AS day_label, strftime(snapshot_date, '%Y_%m_%d') AS table_suffix,
       strftime(date_trunc('week', snapshot_date), '%Y-%m-%d') AS week_label,
       strftime(date_trunc('week', snapshot_date), '%Y_%m_%d') AS week_suffix,
       'stats_all_' || strftime(snapshot_date, '%Y_%m_%d') AS stats_table
FROM (SELECT DISTINCT snapshot_date FROM listing_pages)"""

LANGUAGE_SUPPORT = """
WITH parts AS (
    SELECT snapshot_date, store_appid,
           regexp_replace(unnest(string_split(split_part(supported_languages, '<br>', 1), ',')), '^\\s+|\\s+$', '', 'g') AS part
    FROM catalog_batches WHERE supported_languages IS NOT NULL AND supported_languages <> 'nan'
)
SELECT snapshot_date, store_appid,
       regexp_replace(replace(part, '<strong>*</strong>', ''), '^\\s+|\\s+$', '', 'g') AS language,
       contains(part, '<strong>*</strong>') AS full_audio
FROM parts
WHERE regexp_replace(replace(part, '<strong>*</strong>', ''), '^\\s+|\\s+$', '', 'g') <> ''"""


# Every attempt's body as records, whatever its status (no page choice, no cutoff).
_ALL_ENTRIES = """
entries AS (
    SELECT snapshot_date, page, fetched_at, json_extract(body, '$."' || k || '"') AS rec
    FROM (SELECT *, unnest(json_keys(body)) AS k FROM listing_pages
          WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT')
)"""

KEYED_JSON_ROWS = f"""WITH {_ALL_ENTRIES}
SELECT snapshot_date, page, fetched_at, {", ".join(_field(f) for f in STATS_FIELDS)} FROM entries"""

COERCE_MIXED_COLUMN = f"""WITH {_ALL_ENTRIES}
SELECT snapshot_date, page, {_field("appid")}, {_field("score_rank")} FROM entries"""

LAND_PAGES = f"""WITH {KEPT_RECORDS_CTE},
good_entries AS (
    SELECT snapshot_date, page, json_extract(body, '$."' || k || '"') AS rec
    FROM (SELECT snapshot_date, page, body, unnest(json_keys(body)) AS k FROM pages
          WHERE NOT failed AND json_valid(body) AND json_type(body::JSON) = 'OBJECT')
)
SELECT snapshot_date, page, {", ".join(_field(f) for f in STATS_FIELDS)} FROM good_entries"""

# Surrounding white space, Unicode spaces included.
_STRIP = "regexp_replace({x}, '^[\\s\\p{{Z}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{85}}]+$', '', 'g')"
_OWNERS = "^\\s*([0-9]{{1,3}}(?:,[0-9]{{3}})+|[0-9]+)\\s*\\.\\.\\s*([0-9]{{1,3}}(?:,[0-9]{{3}})+|[0-9]+)\\s*$"


def _owners_bound(col: str, idx: int) -> str:
    pattern = _OWNERS.format()
    return (f"CASE WHEN regexp_matches({col}, '{pattern}') "
            f"THEN replace(regexp_extract({col}, '{pattern}', {idx}), ',', '')::BIGINT END")


OWNERS_BOUNDS = f"""WITH {KEPT_RECORDS_CTE}
SELECT snapshot_date, appid, owners, {_owners_bound("owners", 1)} AS owners_low, {_owners_bound("owners", 2)} AS owners_high
FROM records"""

APP_DAYS_CTE = KEPT_RECORDS_CTE + """,
app_days AS (
    SELECT * FROM records WHERE appid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, appid ORDER BY page) = 1
)"""

TOP_APPS_BY_OWNERS = f"""WITH {APP_DAYS_CTE},
ranked AS (
    SELECT snapshot_date, appid, positive, {_owners_bound("owners", 1)} AS owners_low FROM app_days
)
SELECT snapshot_date, rank::INT AS rank, appid, owners_low, positive FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date
                                 ORDER BY owners_low DESC NULLS LAST, positive DESC NULLS LAST, appid ASC NULLS LAST) AS rank
    FROM ranked)
WHERE rank <= 100"""

PUBLISHER_APP_COUNTS = f"""WITH {APP_DAYS_CTE},
named AS (SELECT snapshot_date, appid, ccu, {_STRIP.format(x="publisher")} AS publisher FROM app_days)
SELECT snapshot_date, publisher, count(DISTINCT appid)::BIGINT AS apps, sum(ccu)::BIGINT AS ccu
FROM named WHERE publisher IS NOT NULL AND publisher <> '' GROUP BY snapshot_date, publisher"""

STATS_DAILY_CHANGES = f"""WITH {APP_DAYS_CTE},
lagged AS (
    SELECT appid, snapshot_date, positive, negative, ccu,
           lag(snapshot_date) OVER w AS prev_date, lag(positive) OVER w AS pp, lag(negative) OVER w AS pn, lag(ccu) OVER w AS pc
    FROM app_days WINDOW w AS (PARTITION BY appid ORDER BY snapshot_date)
)
SELECT appid, snapshot_date, prev_date, positive, ccu,
       positive - pp AS positive_delta, negative - pn AS negative_delta, ccu - pc AS ccu_delta
FROM lagged"""

_INT_TEXT = "CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN try_cast({s} AS BIGINT) END"

PRICE_CHANGE_EVENTS = f"""WITH {APP_DAYS_CTE},
priced AS (
    SELECT appid, snapshot_date,
           {_INT_TEXT.format(s=_STRIP.format(x="price"))} AS new_price,
           {_INT_TEXT.format(s=_STRIP.format(x="discount"))} AS new_discount
    FROM app_days
),
lagged AS (
    SELECT *, lag(snapshot_date) OVER w AS prev_date, lag(new_price) OVER w AS old_price, lag(new_discount) OVER w AS old_discount
    FROM priced WINDOW w AS (PARTITION BY appid ORDER BY snapshot_date)
)
SELECT appid, snapshot_date, prev_date, old_price, new_price, old_discount, new_discount FROM lagged
WHERE prev_date IS NOT NULL AND (new_price IS DISTINCT FROM old_price OR new_discount IS DISTINCT FROM old_discount)"""

APP_DIMENSION_HISTORY = f"""WITH {APP_DAYS_CTE},
marked AS (
    SELECT appid, snapshot_date, name, developer, publisher,
           CASE WHEN lag(snapshot_date) OVER w IS NULL
                  OR name IS DISTINCT FROM lag(name) OVER w
                  OR developer IS DISTINCT FROM lag(developer) OVER w
                  OR publisher IS DISTINCT FROM lag(publisher) OVER w THEN 1 ELSE 0 END AS starts
    FROM app_days WINDOW w AS (PARTITION BY appid ORDER BY snapshot_date)
),
versioned AS (
    SELECT *, sum(starts) OVER (PARTITION BY appid ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS version FROM marked
),
versions AS (
    SELECT appid, version, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to,
           arg_min(name, snapshot_date) AS name, arg_min(developer, snapshot_date) AS developer,
           arg_min(publisher, snapshot_date) AS publisher
    FROM versioned GROUP BY appid, version
)
SELECT appid, valid_from, valid_to, name, developer, publisher,
       version = max(version) OVER (PARTITION BY appid) AS is_current
FROM versions"""

LISTING_ARRIVALS_DEPARTURES = f"""WITH {KEPT_RECORDS_CTE},
presence AS (SELECT DISTINCT snapshot_date, appid FROM records WHERE appid IS NOT NULL),
steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
    FROM (SELECT DISTINCT snapshot_date FROM listing_pages)
)
SELECT s.snapshot_date, p.appid, 'arrived' AS change
FROM steps s JOIN presence p ON p.snapshot_date = s.snapshot_date
WHERE s.prev_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM presence q WHERE q.snapshot_date = s.prev_date AND q.appid = p.appid)
UNION ALL
SELECT s.snapshot_date, p.appid, 'departed' AS change
FROM steps s JOIN presence p ON p.snapshot_date = s.prev_date
WHERE NOT EXISTS (SELECT 1 FROM presence q WHERE q.snapshot_date = s.snapshot_date AND q.appid = p.appid)"""

PAGE_FETCH_SUMMARY = f"""WITH {KEPT_RECORDS_CTE},
per_page AS (
    SELECT snapshot_date, page, count(*) AS attempts,
           count(DISTINCT (status, fetched_at, body)) AS distinct_rows,
           count(*) FILTER (WHERE NOT (status IS NULL OR status >= 400)) AS good,
           count(*) FILTER (WHERE CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) > snapshot_date) AS late
    FROM listing_pages GROUP BY snapshot_date, page
),
day AS (
    SELECT snapshot_date, sum(attempts)::BIGINT AS attempts, count(*)::BIGINT AS pages,
           count(*) FILTER (WHERE distinct_rows >= 2)::BIGINT AS refetched,
           count(*) FILTER (WHERE good = 0)::BIGINT AS failed, sum(late)::BIGINT AS late
    FROM per_page GROUP BY snapshot_date
)
SELECT d.snapshot_date, d.attempts, d.pages, d.refetched, d.failed, d.late,
       (SELECT count(*) FROM kept k WHERE k.snapshot_date = d.snapshot_date)::BIGINT AS kept,
       (SELECT count(*) FROM records r WHERE r.snapshot_date = d.snapshot_date)::BIGINT AS records
FROM day d"""

UNWRAP_ENVELOPE = """
WITH ok AS (
    SELECT snapshot_date, appid, requested_at, json_extract(body, '$."' || appid || '".data') AS data
    FROM detail_responses
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
      AND json_type(json_extract(body, '$."' || appid || '".data')) = 'OBJECT'
      AND json_extract(body, '$."' || appid || '".success')::VARCHAR = 'true'
)
SELECT snapshot_date, appid, requested_at,
       CASE WHEN json_type(data, '$.store_appid') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(data, '$.store_appid')::VARCHAR AS BIGINT) END AS store_appid,
       CASE WHEN json_type(data, '$.name') = 'VARCHAR' THEN json_extract_string(data, '$.name') END AS name,
       CASE WHEN json_type(data, '$.type') = 'VARCHAR' THEN json_extract_string(data, '$.type') END AS type,
       CASE WHEN json_type(data, '$.is_free') = 'BOOLEAN' THEN json_extract(data, '$.is_free')::VARCHAR = 'true' END AS is_free,
       len(json_keys(data))::INT AS fields
FROM ok"""

RECORDS_TO_COLUMNS = """
WITH ok AS (
    SELECT snapshot_date, json_extract(body, '$."' || appid || '".data') AS data
    FROM detail_responses
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
      AND json_type(json_extract(body, '$."' || appid || '".data')) = 'OBJECT'
      AND json_extract(body, '$."' || appid || '".success')::VARCHAR = 'true'
),
totals AS (SELECT snapshot_date, count(*) AS n FROM ok GROUP BY snapshot_date),
fields AS (SELECT snapshot_date, unnest(json_keys(data)) AS field FROM ok)
SELECT f.snapshot_date, f.field, count(*)::BIGINT AS payloads, count(*) / any_value(t.n) AS share
FROM fields f JOIN totals t USING (snapshot_date) GROUP BY f.snapshot_date, f.field"""


LOOKUP_WITH_FALLBACK = f"""WITH {CLASSIFIED_CTE.rstrip()},
{LATEST_ENTRY_CTE.strip()},
keys AS (
    SELECT k.appid, k.name FROM latest l JOIN saved_keys k ON k.list_path = l.pending_path
    WHERE l.snapshot_date = DATE '2026-12-07'
),
decided AS (
    SELECT c.appid,
           arg_max(struct_pack(outcome := c.outcome, body := r.body),
                   (c.requested_at, CASE c.outcome WHEN 'ok' THEN 3 WHEN 'unavailable' THEN 2 ELSE 1 END)) AS d
    FROM classified c JOIN detail_responses r
      ON r.snapshot_date = c.snapshot_date AND r.appid = c.appid AND r.requested_at = c.requested_at
     AND r.status IS NOT DISTINCT FROM c.status
    WHERE c.snapshot_date = DATE '2026-12-07' AND c.outcome IN ('ok', 'unavailable', 'malformed')
    GROUP BY c.appid
),
joined AS (
    SELECT k.appid, k.name, d.d.outcome AS outcome,
           CASE WHEN d.d.outcome = 'ok' THEN json_extract(d.d.body, '$."' || k.appid || '".data') END AS data
    FROM keys k LEFT JOIN decided d ON d.appid = k.appid
)
SELECT appid AS requested_appid, coalesce(outcome, 'pending') AS outcome,
       CASE WHEN outcome = 'ok' THEN CASE WHEN json_type(data, '$.store_appid') IN ('BIGINT', 'UBIGINT')
                                          THEN try_cast(json_extract(data, '$.store_appid')::VARCHAR AS BIGINT) END
            ELSE appid END AS store_appid,
       CASE WHEN outcome = 'ok' THEN CASE WHEN json_type(data, '$.name') = 'VARCHAR' THEN json_extract_string(data, '$.name') END
            ELSE name END AS name
FROM joined"""

PENDING_KEYS = f"""WITH {KEPT_RECORDS_CTE},
finished AS (SELECT DISTINCT {_ID_BY_VALUE} AS appid FROM catalog_batches WHERE snapshot_date = DATE '2026-12-07')
SELECT r.appid, r.name FROM records r
WHERE r.snapshot_date = DATE '2026-12-07'
  AND NOT EXISTS (SELECT 1 FROM finished f WHERE f.appid IS NOT DISTINCT FROM r.appid)"""

INGEST_COVERAGE = f"""WITH {KEPT_RECORDS_CTE},
{LATEST_ENTRY_CTE.strip()},
weeks AS (SELECT snapshot_date FROM catalog_batches UNION SELECT snapshot_date FROM ingest_ledger),
landed AS (
    SELECT snapshot_date, count(*) AS landed_rows, count(*) FILTER (WHERE type IS NULL OR type = 'nan') AS stub_rows
    FROM catalog_batches GROUP BY snapshot_date
),
keyed AS (SELECT snapshot_date, count(*) AS key_rows FROM records GROUP BY snapshot_date),
pending AS (
    SELECT l.snapshot_date, coalesce(s.n, 0) AS pending_keys FROM latest l LEFT JOIN sizes s ON s.list_path = l.pending_path
)
SELECT w.snapshot_date, coalesce(k.key_rows, 0)::BIGINT AS key_rows, coalesce(d.landed_rows, 0)::BIGINT AS landed_rows,
       coalesce(d.stub_rows, 0)::BIGINT AS stub_rows, coalesce(p.pending_keys, 0)::BIGINT AS pending_keys
FROM weeks w LEFT JOIN landed d USING (snapshot_date) LEFT JOIN keyed k USING (snapshot_date) LEFT JOIN pending p USING (snapshot_date)"""


# Job name -> the SQL stating its result.
BY_QUERY = {
    "page_cutoff": PAGE_CUTOFF,
    "daily_stats": DAILY_STATS,
    "key_count": KEY_COUNT,
    "sorted_key_list": SORTED_KEY_LIST,
    "save_key_list": SORTED_KEY_LIST,
    "top_apps_by_ccu": TOP_APPS_BY_CCU,
    "classify_responses": CLASSIFY_RESPONSES,
    "decisive_responses": DECISIVE_RESPONSES,
    "throttle_report": THROTTLE_REPORT,
    "stream_throttle_windows": THROTTLE_REPORT,
    "stream_response_outcomes": STREAM_RESPONSE_OUTCOMES,
    "latest_checkpoint": LATEST_CHECKPOINT,
    "batch_count": BATCH_COUNT,
    "assign_batches": ASSIGN_BATCHES,
    "row_count": ROW_COUNT,
    "scan_declared": SCAN_DECLARED,
    "scan_history": SCAN_HISTORY,
    "scan_snapshot": SCAN_SNAPSHOT,
    "accumulate_done": ACCUMULATE_DONE,
    "schema_drift_report": SCHEMA_DRIFT_REPORT,
    "week_start": WEEK_START,
    "snapshot_labels": SNAPSHOT_LABELS,
    "language_support": LANGUAGE_SUPPORT,
    "keyed_json_rows": KEYED_JSON_ROWS,
    "coerce_mixed_column": COERCE_MIXED_COLUMN,
    "land_pages": LAND_PAGES,
    "stream_land_pages": LAND_PAGES,
    "owners_bounds": OWNERS_BOUNDS,
    "top_apps_by_owners": TOP_APPS_BY_OWNERS,
    "publisher_app_counts": PUBLISHER_APP_COUNTS,
    "stats_daily_changes": STATS_DAILY_CHANGES,
    "price_change_events": PRICE_CHANGE_EVENTS,
    "app_dimension_history": APP_DIMENSION_HISTORY,
    "listing_arrivals_departures": LISTING_ARRIVALS_DEPARTURES,
    "page_fetch_summary": PAGE_FETCH_SUMMARY,
    "unwrap_envelope": UNWRAP_ENVELOPE,
    "records_to_columns": RECORDS_TO_COLUMNS,
    "lookup_with_fallback": LOOKUP_WITH_FALLBACK,
    "pending_keys": PENDING_KEYS,
    "ingest_coverage": INGEST_COVERAGE,
}
