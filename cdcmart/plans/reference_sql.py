"""Reference SQL for the named queries, in DuckDB's dialect.

Each constant states in plain SQL what one query in :mod:`cdcmart.plans.queries`
returns, over the ad tables registered as views under their own names. The
tests run both and compare the results as bags of rows. The SQL is written
for clarity, not speed: windows where the Spark jobs aggregate, and each
scenario spelled out in full.
"""

# Bounds used by the queries: the daily schedule from 2022-09-01 15:00, its
# second run, the month of 29 runs, and one hourly run.
_D0 = "TIMESTAMP '2022-09-01 15:00:00'"
_D1 = "TIMESTAMP '2022-09-02 15:00:00'"
_D2 = "TIMESTAMP '2022-09-03 15:00:00'"
_D29 = "TIMESTAMP '2022-09-30 15:00:00'"
_H0 = "TIMESTAMP '2022-09-01 00:00:00'"
_H1 = "TIMESTAMP '2022-09-01 01:00:00'"

# Facts of both logs in [lo, hi), tagged with their source.
_FACTS = """
    SELECT 'impression' AS source, lineitem_id, unit_id, revenue, created_at
    FROM ad_impression WHERE created_at >= {lo} AND created_at < {hi}
    UNION ALL
    SELECT 'click' AS source, lineitem_id, unit_id, revenue, created_at
    FROM ad_click WHERE created_at >= {lo} AND created_at < {hi}
"""

# Consolidated mart rows over facts, joined to dimension views {li} and {un}.
_MART = """
WITH facts AS ({facts}),
cells AS (
    SELECT date_trunc('hour', created_at) AS data_at, lineitem_id, unit_id,
           count(*) FILTER (WHERE source = 'impression') AS impression_count,
           count(*) FILTER (WHERE source = 'click') AS click_count,
           sum(revenue) AS revenue_sum
    FROM facts GROUP BY 1, 2, 3
)
SELECT c.lineitem_id, l.revenue_type, u.unit_type, c.unit_id, c.data_at,
       CAST(c.impression_count AS BIGINT) AS impression_count,
       CAST(c.click_count AS BIGINT) AS click_count,
       CAST(c.revenue_sum AS DECIMAL(27,9)) AS revenue_sum,
       CAST(NULL AS TIMESTAMP) AS created_at, CAST(NULL AS TIMESTAMP) AS updated_at
FROM cells c JOIN {li} l ON c.lineitem_id = l.id JOIN {un} u ON c.unit_id = u.id
"""


def _mart(lo: str, hi: str, li: str = "ad_lineitem", un: str = "ad_unit") -> str:
    return _MART.format(facts=_FACTS.format(lo=lo, hi=hi), li=li, un=un)


# One interval's merge of staging {st} into {dim}: the merged table as `merged`,
# valid in-scope rows as `valid`, per-key winners as `win`.
_MERGE_CTES = """
scoped AS (SELECT * FROM {st} WHERE {scope}),
valid AS (SELECT * FROM scoped WHERE id IS NOT NULL AND (length({cat}) <= 16 OR {cat} IS NULL)),
win AS (
    SELECT id, {cat}, created_at, updated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY id
            ORDER BY updated_at {order}, {cat} ASC NULLS LAST, created_at ASC NULLS LAST) AS rn
        FROM valid) WHERE rn = 1
),
merged AS (
    SELECT t.id, t.{cat}, t.created_at, t.updated_at FROM {dim} t ANTI JOIN win w ON t.id = w.id
    UNION ALL SELECT * FROM win
)"""


def _merge_ctes(dim: str, st: str, cat: str, scope: str, order: str = "DESC") -> str:
    return _MERGE_CTES.format(dim=dim, st=st, cat=cat, scope=scope, order=order)


def _in(lo: str | None, hi: str, col: str = "updated_at") -> str:
    return f"{col} < {hi}" if lo is None else f"{col} >= {lo} AND {col} < {hi}"


# Merged dimension after the second daily run (latest change wins).
LINEITEM_DAY_TWO_MERGED = "WITH" + _merge_ctes("ad_lineitem", "ad_lineitem_staging", "revenue_type",
                                                 _in(_D1, _D2)) + "\nSELECT * FROM merged"
UNIT_DAY_TWO_MERGED = "WITH" + _merge_ctes("ad_unit", "ad_unit_staging", "unit_type",
                                             _in(_D1, _D2)) + "\nSELECT * FROM merged"

# Hourly run [2022-09-05 03:00, 04:00).
_HR = ("TIMESTAMP '2022-09-05 03:00:00'", "TIMESTAMP '2022-09-05 04:00:00'")
LINEITEM_HOUR_MERGED = "WITH" + _merge_ctes("ad_lineitem", "ad_lineitem_staging", "revenue_type",
                                              _in(*_HR)) + "\nSELECT * FROM merged"
UNIT_HOUR_MERGED = "WITH" + _merge_ctes("ad_unit", "ad_unit_staging", "unit_type",
                                          _in(*_HR)) + "\nSELECT * FROM merged"

# First daily run: all history before 2022-09-02 15:00.
LINEITEM_BOOTSTRAP_MERGED = "WITH" + _merge_ctes("ad_lineitem", "ad_lineitem_staging", "revenue_type",
                                                   _in(None, _D1)) + "\nSELECT * FROM merged"
UNIT_BOOTSTRAP_MERGED = "WITH" + _merge_ctes("ad_unit", "ad_unit_staging", "unit_type",
                                               _in(None, _D1)) + "\nSELECT * FROM merged"

# First hourly run: all history before 2022-09-01 01:00.
LINEITEM_HOURLY_BOOTSTRAP_MERGED = "WITH" + _merge_ctes("ad_lineitem", "ad_lineitem_staging", "revenue_type",
                                                          _in(None, _H1)) + "\nSELECT * FROM merged"
UNIT_HOURLY_BOOTSTRAP_MERGED = "WITH" + _merge_ctes("ad_unit", "ad_unit_staging", "unit_type",
                                                      _in(None, _H1)) + "\nSELECT * FROM merged"

# Second daily run with the earliest change per id winning.
LINEITEM_DAY_TWO_EARLIEST_MERGED = "WITH" + _merge_ctes("ad_lineitem", "ad_lineitem_staging", "revenue_type",
                                                          _in(_D1, _D2), "ASC") + "\nSELECT * FROM merged"

# Second daily run where a strictly newer target row survives its winner.
LINEITEM_DAY_TWO_GUARDED_MERGED = "WITH" + _merge_ctes(
    "ad_lineitem", "ad_lineitem_staging", "revenue_type", _in(_D1, _D2)) + """
SELECT t.* FROM ad_lineitem t LEFT JOIN win w ON t.id = w.id
WHERE w.id IS NULL OR t.updated_at > w.updated_at
UNION ALL
SELECT w.* FROM win w LEFT JOIN ad_lineitem t ON t.id = w.id
WHERE t.id IS NULL OR t.updated_at IS NULL OR t.updated_at <= w.updated_at"""

UNIT_DAY_TWO_GUARDED_MERGED = "WITH" + _merge_ctes(
    "ad_unit", "ad_unit_staging", "unit_type", _in(_D1, _D2)) + """
SELECT t.* FROM ad_unit t LEFT JOIN win w ON t.id = w.id
WHERE w.id IS NULL OR t.updated_at > w.updated_at
UNION ALL
SELECT w.* FROM win w LEFT JOIN ad_unit t ON t.id = w.id
WHERE t.id IS NULL OR t.updated_at IS NULL OR t.updated_at <= w.updated_at"""


def _merge_audit(cte: str, scope_q: str, started: str, end: str) -> str:
    return ("WITH" + cte + f"""
SELECT CAST((SELECT count(DISTINCT id) FROM valid) AS BIGINT) AS staging_count,
       CAST((SELECT count(*) FROM merged WHERE {scope_q}) AS BIGINT) AS query_count,
       {started} AS started_at, {end} AS end_at""")


LINEITEM_DAY_TWO_AUDIT = _merge_audit(
    _merge_ctes("ad_lineitem", "ad_lineitem_staging", "revenue_type", _in(_D1, _D2)), _in(_D1, _D2), _D1, _D2)
UNIT_DAY_TWO_AUDIT = _merge_audit(
    _merge_ctes("ad_unit", "ad_unit_staging", "unit_type", _in(_D1, _D2)), _in(_D1, _D2), _D1, _D2)
LINEITEM_BOOTSTRAP_AUDIT = _merge_audit(
    _merge_ctes("ad_lineitem", "ad_lineitem_staging", "revenue_type", _in(None, _D1)), _in(None, _D1), _D0, _D1)
UNIT_BOOTSTRAP_AUDIT = _merge_audit(
    _merge_ctes("ad_unit", "ad_unit_staging", "unit_type", _in(None, _D1)), _in(None, _D1), _D0, _D1)

# Staging rows left after a run: every row outside its scope, NULL times included.
LINEITEM_DAY_TWO_RESIDUAL = f"""
SELECT * FROM ad_lineitem_staging
WHERE updated_at IS NULL OR updated_at < {_D1} OR updated_at >= {_D2}"""
UNIT_DAY_TWO_RESIDUAL = f"""
SELECT * FROM ad_unit_staging
WHERE updated_at IS NULL OR updated_at < {_D1} OR updated_at >= {_D2}"""
UNIT_BOOTSTRAP_RESIDUAL = f"""
SELECT * FROM ad_unit_staging WHERE updated_at IS NULL OR updated_at >= {_D1}"""

# In-scope rows the second daily run rejects.
LINEITEM_DAY_TWO_QUARANTINE = f"""
SELECT id, revenue_type, created_at, updated_at,
       CASE WHEN id IS NULL THEN 'null_id' ELSE 'too_long' END AS reason
FROM ad_lineitem_staging
WHERE {_in(_D1, _D2)} AND (id IS NULL OR length(revenue_type) > 16)"""


def _full_upsert(dim: str, st: str, cat: str, carry_times: bool) -> str:
    times = "s.created_at, s.updated_at" if carry_times else \
        "CAST(NULL AS TIMESTAMP) AS created_at, CAST(NULL AS TIMESTAMP) AS updated_at"
    return f"""
WITH bad AS (
    SELECT id FROM {st} GROUP BY id
    HAVING id IS NULL OR count(*) > 1 OR max(CASE WHEN length({cat}) > 16 THEN 1 ELSE 0 END) = 1
),
merged AS (
    SELECT t.* FROM {dim} t ANTI JOIN {st} s ON t.id = s.id
    UNION ALL SELECT s.id, s.{cat}, {times} FROM {st} s
)
SELECT * FROM merged WHERE NOT EXISTS (SELECT 1 FROM bad)"""


LINEITEM_FULL_UPSERT = _full_upsert("ad_lineitem", "ad_lineitem_staging", "revenue_type", True)
UNIT_FULL_UPSERT = _full_upsert("ad_unit", "ad_unit_staging", "unit_type", False)

# The month's 29 daily runs replayed, latest change wins: the overall winner.
LINEITEM_MONTH_BACKFILLED = "WITH" + _merge_ctes("ad_lineitem", "ad_lineitem_staging", "revenue_type",
                                                   _in(None, _D29)) + "\nSELECT * FROM merged"
UNIT_MONTH_BACKFILLED = "WITH" + _merge_ctes("ad_unit", "ad_unit_staging", "unit_type",
                                               _in(None, _D29)) + "\nSELECT * FROM merged"

# Run index on the daily schedule (the first run takes all earlier rows).
_DAY_RUN = (f"CASE WHEN {{c}} < {_D1} THEN 0 ELSE "
            f"(epoch_us({{c}}) - epoch_us({_D0})) // 86400000000 END")

LINEITEM_MONTH_BACKFILL_AUDIT = f"""
WITH spine AS (
    SELECT range AS k, {_D0} + range * INTERVAL 1 DAY AS started_at,
           {_D0} + (range + 1) * INTERVAL 1 DAY AS end_at
    FROM range(29)
),
valid AS (
    SELECT id, {_DAY_RUN.format(c='updated_at')} AS k FROM ad_lineitem_staging
    WHERE updated_at < {_D29} AND id IS NOT NULL AND (length(revenue_type) <= 16 OR revenue_type IS NULL)
),
staged AS (SELECT k, count(DISTINCT id) AS n FROM valid GROUP BY k),
first_touch AS (SELECT id, min(k) AS k FROM valid GROUP BY id),
untouched AS (
    SELECT {_DAY_RUN.format(c='t.updated_at')} AS k, count(*) AS n
    FROM ad_lineitem t LEFT JOIN first_touch f ON t.id = f.id
    WHERE t.updated_at < {_D29}
      AND (f.k IS NULL OR f.k > {_DAY_RUN.format(c='t.updated_at')})
    GROUP BY 1
)
SELECT CAST(coalesce(s.n, 0) AS BIGINT) AS staging_count,
       CAST(coalesce(s.n, 0) + coalesce(u.n, 0) AS BIGINT) AS query_count,
       sp.started_at, sp.end_at
FROM spine sp LEFT JOIN staged s ON s.k = sp.k LEFT JOIN untouched u ON u.k = sp.k"""

UNIT_MONTH_BACKFILL_AUDIT = f"""
WITH spine AS (
    SELECT range AS k, {_D0} + range * INTERVAL 1 DAY AS started_at,
           {_D0} + (range + 1) * INTERVAL 1 DAY AS end_at
    FROM range(29)
),
valid AS (
    SELECT id, {_DAY_RUN.format(c='updated_at')} AS k FROM ad_unit_staging
    WHERE updated_at < {_D29} AND id IS NOT NULL AND (length(unit_type) <= 16 OR unit_type IS NULL)
),
staged AS (SELECT k, count(DISTINCT id) AS n FROM valid GROUP BY k),
first_touch AS (SELECT id, min(k) AS k FROM valid GROUP BY id),
untouched AS (
    SELECT {_DAY_RUN.format(c='t.updated_at')} AS k, count(*) AS n
    FROM ad_unit t LEFT JOIN first_touch f ON t.id = f.id
    WHERE t.updated_at < {_D29}
      AND (f.k IS NULL OR f.k > {_DAY_RUN.format(c='t.updated_at')})
    GROUP BY 1
)
SELECT CAST(coalesce(s.n, 0) AS BIGINT) AS staging_count,
       CAST(coalesce(s.n, 0) + coalesce(u.n, 0) AS BIGINT) AS query_count,
       sp.started_at, sp.end_at
FROM spine sp LEFT JOIN staged s ON s.k = sp.k LEFT JOIN untouched u ON u.k = sp.k"""

# 720 hourly runs, earliest change of each run winning: the winner of the
# key's last run.
UNIT_HOURLY_BACKFILL_AS_CODED = f"""
WITH valid AS (
    SELECT *, CASE WHEN updated_at < {_H1} THEN 0
                   ELSE (epoch_us(updated_at) - epoch_us({_H0})) // 3600000000 END AS k
    FROM ad_unit_staging
    WHERE updated_at < TIMESTAMP '2022-10-01 00:00:00' AND id IS NOT NULL
      AND (length(unit_type) <= 16 OR unit_type IS NULL)
),
win AS (
    SELECT id, unit_type, created_at, updated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY k DESC, updated_at ASC,
            unit_type ASC NULLS LAST, created_at ASC NULLS LAST) AS rn FROM valid) WHERE rn = 1
)
SELECT t.* FROM ad_unit t ANTI JOIN win w ON t.id = w.id
UNION ALL SELECT * FROM win"""

# The merged table once all of staging is consumed as a stream.
_STREAM_MERGED = """
WITH cand AS (
    SELECT id, {cat}, created_at, updated_at, 1 AS src FROM {dim}
    UNION ALL
    SELECT id, {cat}, created_at, updated_at, 0 AS src FROM {st}
    WHERE id IS NOT NULL AND updated_at IS NOT NULL AND (length({cat}) <= 16 OR {cat} IS NULL)
)
SELECT id, {cat}, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
        {cat} ASC NULLS LAST, created_at ASC NULLS LAST, src ASC) AS rn FROM cand) WHERE rn = 1"""
LINEITEM_STREAM_MERGED = _STREAM_MERGED.format(dim="ad_lineitem", st="ad_lineitem_staging", cat="revenue_type")
UNIT_STREAM_MERGED = _STREAM_MERGED.format(dim="ad_unit", st="ad_unit_staging", cat="unit_type")

# Both bundled specs run for the second daily interval.
SPEC_FOLDER_AUDITS = f"""
SELECT 'ad_lineitem' AS destination, * FROM ({LINEITEM_DAY_TWO_AUDIT})
UNION ALL
SELECT 'ad_unit' AS destination, * FROM ({UNIT_DAY_TWO_AUDIT})"""

# ------------------------------------------------------------------ mart --

MART_FIRST_DAY = _mart(_D0, _D1)
MART_MONTH = _mart(_D0, _D29)
MART_CLOSED_BY_SEP_20 = _mart(_D0, "TIMESTAMP '2022-09-19 15:00:00'")

MART_FIRST_DAY_AUDIT = f"""
SELECT CAST(count(*) AS BIGINT) AS mart_count, CAST(count(*) AS BIGINT) AS query_count,
       {_D0} AS started_at, {_D1} AS end_at
FROM ({MART_FIRST_DAY})"""

MART_MONTH_AUDIT = f"""
WITH spine AS (
    SELECT {_D0} + range * INTERVAL 1 DAY AS started_at, {_D0} + (range + 1) * INTERVAL 1 DAY AS end_at
    FROM range(29)
),
mart AS ({MART_MONTH})
SELECT CAST(count(m.data_at) AS BIGINT) AS mart_count, CAST(count(m.data_at) AS BIGINT) AS query_count,
       s.started_at, s.end_at
FROM spine s LEFT JOIN mart m ON m.data_at >= s.started_at AND m.data_at < s.end_at
GROUP BY s.started_at, s.end_at"""

# Day two's mart joined to the dimensions merged for day two.
MART_DAY_TWO_ON_MERGED_DIMS = (
    "WITH li AS (" + LINEITEM_DAY_TWO_MERGED + "),\nun AS (" + UNIT_DAY_TWO_MERGED + ")\n"
    + "SELECT * FROM (" + _mart(_D1, _D2, "li", "un") + ")"
)

# The first day's mart joined to the month-backfilled dimensions.
MART_FIRST_DAY_ON_BACKFILLED_DIMS = (
    "WITH li AS (" + LINEITEM_MONTH_BACKFILLED + "),\nun AS (" + UNIT_MONTH_BACKFILLED + ")\n"
    + "SELECT * FROM (" + _mart(_D0, _D1, "li", "un") + ")"
)

# Streamed mart: every hour that ends at or before the smaller of the two
# logs' watermarks (latest event time minus one hour).
MART_STREAM_CLOSED_HOURS = """
WITH w AS (
    SELECT least((SELECT max(created_at) FROM ad_impression),
                 (SELECT max(created_at) FROM ad_click)) - INTERVAL 1 HOUR AS wm
)
SELECT * FROM (""" + _mart("TIMESTAMP '0001-01-01 00:00:00'", "TIMESTAMP '9999-01-01 00:00:00'") + """)
WHERE data_at + INTERVAL 1 HOUR <= (SELECT wm FROM w)"""

# ---------------------------------------------------------------- checks --

VARCHAR_LIMIT_VIOLATIONS = """
SELECT 'ad_impression' AS table_name, 'user_id' AS column_name, user_id AS value,
       CAST(length(user_id) AS INTEGER) AS char_length, count(*) AS row_count
FROM ad_impression WHERE length(user_id) > 32 GROUP BY user_id
UNION ALL
SELECT 'ad_click', 'user_id', user_id, CAST(length(user_id) AS INTEGER), count(*)
FROM ad_click WHERE length(user_id) > 32 GROUP BY user_id
UNION ALL
SELECT 'ad_lineitem', 'revenue_type', revenue_type, CAST(length(revenue_type) AS INTEGER), count(*)
FROM ad_lineitem WHERE length(revenue_type) > 16 GROUP BY revenue_type
UNION ALL
SELECT 'ad_lineitem_staging', 'revenue_type', revenue_type, CAST(length(revenue_type) AS INTEGER), count(*)
FROM ad_lineitem_staging WHERE length(revenue_type) > 16 GROUP BY revenue_type
UNION ALL
SELECT 'ad_unit', 'unit_type', unit_type, CAST(length(unit_type) AS INTEGER), count(*)
FROM ad_unit WHERE length(unit_type) > 16 GROUP BY unit_type
UNION ALL
SELECT 'ad_unit_staging', 'unit_type', unit_type, CAST(length(unit_type) AS INTEGER), count(*)
FROM ad_unit_staging WHERE length(unit_type) > 16 GROUP BY unit_type"""

KEY_VIOLATIONS = """
SELECT 'ad_lineitem' AS table_name, id, count(*) AS row_count FROM ad_lineitem
GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'ad_lineitem_staging', id, count(*) FROM ad_lineitem_staging GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'ad_unit', id, count(*) FROM ad_unit GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'ad_unit_staging', id, count(*) FROM ad_unit_staging GROUP BY id HAVING id IS NULL OR count(*) > 1"""

LATEST_CHANGES_BY_MAX = """
SELECT s.* FROM ad_lineitem_staging s
JOIN (SELECT id, max(updated_at) AS m FROM ad_lineitem_staging
      WHERE id IS NOT NULL AND updated_at IS NOT NULL GROUP BY id) x
  ON s.id = x.id AND s.updated_at = x.m"""

_TOP_CHANGE = """
SELECT id, revenue_type, created_at, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at {order},
        revenue_type ASC NULLS LAST, created_at ASC NULLS LAST) AS rn
    FROM ad_lineitem_staging WHERE id IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1"""
LATEST_CHANGE_PER_KEY = _TOP_CHANGE.format(order="DESC")
EARLIEST_CHANGE_PER_KEY = _TOP_CHANGE.format(order="ASC")

STAGED_KEY_COUNTS_DAILY = f"""
WITH spine AS (
    SELECT {_D0} + range * INTERVAL 1 DAY AS started_at, {_D0} + (range + 1) * INTERVAL 1 DAY AS end_at
    FROM range(29)
)
SELECT sp.started_at, sp.end_at,
       CAST(count(s.updated_at) AS BIGINT) AS staged_rows,
       CAST(count(DISTINCT s.id) AS BIGINT) AS distinct_ids,
       CAST(count(DISTINCT s.id)
            + max(CASE WHEN s.updated_at IS NOT NULL AND s.id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS key_groups
FROM spine sp LEFT JOIN ad_lineitem_staging s
  ON s.updated_at >= sp.started_at AND s.updated_at < sp.end_at
GROUP BY sp.started_at, sp.end_at"""

STALE_CHANGES = """
SELECT s.id, s.revenue_type, s.created_at, s.updated_at,
       t.revenue_type AS target_revenue_type, t.updated_at AS target_updated_at, count(*) AS row_count
FROM ad_lineitem_staging s JOIN ad_lineitem t ON s.id = t.id
WHERE t.updated_at > s.updated_at
GROUP BY s.id, s.revenue_type, s.created_at, s.updated_at, t.revenue_type, t.updated_at"""

UNCONSUMABLE_CHANGES = """
SELECT 'ad_lineitem_staging' AS table_name, id, revenue_type AS category, created_at
FROM ad_lineitem_staging WHERE updated_at IS NULL
UNION ALL
SELECT 'ad_unit_staging', id, unit_type, created_at FROM ad_unit_staging WHERE updated_at IS NULL"""

ORPHAN_FACTS = f"""
WITH facts AS ({_FACTS.format(lo=_D0, hi=_D29)})
SELECT f.source, f.lineitem_id, f.unit_id, l.id IS NOT NULL AS lineitem_known, u.id IS NOT NULL AS unit_known,
       count(*) AS row_count, CAST(sum(f.revenue) AS DECIMAL(38,9)) AS revenue_sum
FROM facts f LEFT JOIN ad_lineitem l ON f.lineitem_id = l.id LEFT JOIN ad_unit u ON f.unit_id = u.id
WHERE l.id IS NULL OR u.id IS NULL
GROUP BY f.source, f.lineitem_id, f.unit_id, l.id IS NOT NULL, u.id IS NOT NULL"""

HOURLY_FACT_ROLLUP = f"""
WITH facts AS ({_FACTS.format(lo=_D0, hi=_D29)})
SELECT source, date_trunc('hour', created_at) AS data_at, lineitem_id, unit_id,
       count(*) AS row_count, CAST(sum(revenue) AS DECIMAL(38,9)) AS revenue_sum
FROM facts GROUP BY 1, 2, 3, 4"""

FACT_MART_RECONCILE = f"""
WITH facts AS ({_FACTS.format(lo=_D0, hi=_D29)}),
fh AS (
    SELECT date_trunc('hour', created_at) AS data_at,
           count(*) FILTER (WHERE source = 'impression') AS fi,
           count(*) FILTER (WHERE source = 'click') AS fc,
           coalesce(sum(revenue), 0) AS fr
    FROM facts GROUP BY 1
),
mh AS (
    SELECT data_at, sum(impression_count) AS mi, sum(click_count) AS mc, sum(revenue_sum) AS mr
    FROM ({MART_MONTH}) GROUP BY 1
)
SELECT fh.data_at,
       CAST(fi AS BIGINT) AS fact_impressions, CAST(fc AS BIGINT) AS fact_clicks,
       CAST(fr AS DECIMAL(38,9)) AS fact_revenue,
       CAST(coalesce(mi, 0) AS BIGINT) AS mart_impressions, CAST(coalesce(mc, 0) AS BIGINT) AS mart_clicks,
       CAST(coalesce(mr, 0) AS DECIMAL(38,9)) AS mart_revenue,
       CAST(fi - coalesce(mi, 0) AS BIGINT) AS missing_impressions,
       CAST(fc - coalesce(mc, 0) AS BIGINT) AS missing_clicks,
       CAST(fr - coalesce(mr, 0) AS DECIMAL(38,9)) AS missing_revenue
FROM fh LEFT JOIN mh ON fh.data_at = mh.data_at"""

# Month cells whose labels differ between the stored and the backfilled dimensions.
MART_RESTATEMENT = (
    "WITH li AS (" + LINEITEM_MONTH_BACKFILLED + "),\nun AS (" + UNIT_MONTH_BACKFILLED + "),\n"
    + """facts AS ({facts}),
cells AS (
    SELECT date_trunc('hour', created_at) AS data_at, lineitem_id, unit_id,
           count(*) FILTER (WHERE source = 'impression') AS impression_count,
           count(*) FILTER (WHERE source = 'click') AS click_count,
           sum(revenue) AS revenue_sum
    FROM facts GROUP BY 1, 2, 3
),
looked AS (
    SELECT c.*, lb.revenue_type AS rb, ub.unit_type AS ub_, la.revenue_type AS ra, ua.unit_type AS ua_,
           lb.id IS NOT NULL AND ub.id IS NOT NULL AS kb, la.id IS NOT NULL AND ua.id IS NOT NULL AS ka
    FROM cells c
    LEFT JOIN ad_lineitem lb ON c.lineitem_id = lb.id LEFT JOIN ad_unit ub ON c.unit_id = ub.id
    LEFT JOIN li la ON c.lineitem_id = la.id LEFT JOIN un ua ON c.unit_id = ua.id
)
SELECT data_at, lineitem_id, unit_id,
       CASE WHEN kb THEN rb END AS revenue_type_before, CASE WHEN ka THEN ra END AS revenue_type_after,
       CASE WHEN kb THEN ub_ END AS unit_type_before, CASE WHEN ka THEN ua_ END AS unit_type_after,
       CAST(impression_count AS BIGINT) AS impression_count, CAST(click_count AS BIGINT) AS click_count,
       CAST(revenue_sum AS DECIMAL(38,9)) AS revenue_sum,
       CASE WHEN NOT kb AND ka THEN 'added' WHEN kb AND NOT ka THEN 'dropped' ELSE 'relabelled' END AS change
FROM looked
WHERE (kb <> ka) OR (kb AND ka AND (rb IS DISTINCT FROM ra OR ub_ IS DISTINCT FROM ua_))"""
    .replace("{facts}", _FACTS.format(lo=_D0, hi=_D29))
)

# Exact repeats among the month's facts, per source and hour.
FACT_REPEATS = f"""
WITH facts AS (
    SELECT 'impression' AS source, * FROM ad_impression WHERE created_at >= {_D0} AND created_at < {_D29}
    UNION ALL
    SELECT 'click' AS source, * FROM ad_click WHERE created_at >= {_D0} AND created_at < {_D29}
),
copies AS (
    SELECT source, user_id, lineitem_id, unit_id, revenue, created_at, count(*) AS n
    FROM facts GROUP BY source, user_id, lineitem_id, unit_id, revenue, created_at
)
SELECT source, date_trunc('hour', created_at) AS data_at,
       CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n - 1) AS BIGINT) AS repeated_rows
FROM copies GROUP BY 1, 2"""

# Every due run of both merge specs, by the backfill audits of their dimensions.
SPEC_FOLDER_CATCH_UP = (
    "SELECT 'ad_lineitem' AS destination, * FROM (" + LINEITEM_MONTH_BACKFILL_AUDIT + ")\nUNION ALL\n"
    + "SELECT 'ad_unit', * FROM (" + UNIT_MONTH_BACKFILL_AUDIT + ")"
)

# Facts of the month with their arrival, and whether the load an hour after their interval's end saw them.
_ARRIVED = f"""
    SELECT *, coalesce(arrived_at <= time_bucket(INTERVAL 1 DAY, created_at, {_D0}) + INTERVAL 25 HOUR, false) AS on_time
    FROM (SELECT 'impression' AS source, * FROM ad_impression_arrival
          UNION ALL SELECT 'click' AS source, * FROM ad_click_arrival)
    WHERE created_at >= {_D0} AND created_at < {_D29}
"""
MART_LOADED_ON_SCHEDULE = _MART.format(facts=f"SELECT * FROM ({_ARRIVED}) WHERE on_time", li="ad_lineitem", un="ad_unit")


def _hourly_sums(prefix: str, condition: str) -> str:
    return f"""
       count(*) FILTER ({condition} AND source = 'impression') AS {prefix}_impressions,
       count(*) FILTER ({condition} AND source = 'click') AS {prefix}_clicks,
       CAST(coalesce(sum(revenue) FILTER ({condition}), 0) AS DECIMAL(38,9)) AS {prefix}_revenue"""


STORED_MART_RECONCILED = f"""
WITH facts AS (
    SELECT f.*, l.id IS NOT NULL AND u.id IS NOT NULL AS known
    FROM ({_ARRIVED}) f LEFT JOIN ad_lineitem l ON l.id = f.lineitem_id LEFT JOIN ad_unit u ON u.id = f.unit_id
)
SELECT date_trunc('hour', created_at) AS data_at, {_hourly_sums("fact", "true")}, {_hourly_sums("mart", "on_time AND known")},
       {_hourly_sums("late", "NOT on_time")}, {_hourly_sums("unknown", "on_time AND NOT known")}, true AS balanced
FROM facts GROUP BY 1"""

# Every valid value of a dimension with the time from which it holds; the stored row comes before all changes.
_VALUES_SINCE = """
    SELECT id, {cat}, TIMESTAMP '0001-01-01 00:00:00' AS since FROM {dim}
    UNION ALL
    SELECT id, min({cat}), updated_at FROM {dim}_staging
    WHERE id IS NOT NULL AND updated_at IS NOT NULL AND coalesce(length({cat}), 0) <= 16 GROUP BY id, updated_at
"""
MART_MONTH_REPLAYED = f"""
WITH cells AS (
    SELECT date_trunc('hour', created_at) AS data_at, lineitem_id, unit_id, sum(revenue) AS revenue_sum,
           count(*) FILTER (source = 'impression') AS impression_count, count(*) FILTER (source = 'click') AS click_count,
           max(time_bucket(INTERVAL 1 DAY, created_at, {_D0})) + INTERVAL 1 DAY AS merged_until
    FROM ({_FACTS.format(lo=_D0, hi=_D29)}) GROUP BY ALL
),
li AS ({_VALUES_SINCE.format(dim="ad_lineitem", cat="revenue_type")}),
un AS ({_VALUES_SINCE.format(dim="ad_unit", cat="unit_type")})
SELECT lineitem_id, revenue_type, unit_type, unit_id, data_at, impression_count, click_count,
       CAST(revenue_sum AS DECIMAL(27,9)) AS revenue_sum,
       CAST(NULL AS TIMESTAMP) AS created_at, CAST(NULL AS TIMESTAMP) AS updated_at
FROM cells c ASOF JOIN li ON li.id = c.lineitem_id AND li.since < c.merged_until
ASOF JOIN un ON un.id = c.unit_id AND un.since < c.merged_until"""

MONTH_PERFORMANCE = f"""
WITH days AS (SELECT *, time_bucket(INTERVAL 1 DAY, data_at, {_D0}) AS started_at FROM ({MART_MONTH}))
SELECT CASE GROUPING(started_at, revenue_type) WHEN 0 THEN 'detail' WHEN 1 THEN 'day' WHEN 2 THEN 'type' ELSE 'total' END AS level,
       started_at, revenue_type, unit_type, CAST(sum(impression_count) AS BIGINT) AS impressions,
       CAST(sum(click_count) AS BIGINT) AS clicks, CAST(sum(revenue_sum) AS DECIMAL(38,9)) AS revenue,
       sum(click_count) / nullif(sum(impression_count), 0) AS click_rate,
       CAST(sum(revenue_sum) AS DOUBLE) * 1000 / nullif(sum(impression_count), 0) AS revenue_per_mille
FROM days GROUP BY GROUPING SETS ((started_at, revenue_type, unit_type), (started_at), (revenue_type, unit_type), ())
HAVING count(*) > 0"""

VIEWER_FREQUENCIES = f"""
WITH views AS (
    SELECT lineitem_id, user_id, count(*) AS frequency FROM ad_impression
    WHERE created_at >= {_D0} AND created_at < {_D29} AND lineitem_id IS NOT NULL AND user_id <> '' GROUP BY ALL
)
SELECT lineitem_id, frequency, count(*) AS viewers,
       (SELECT count(*) FROM views w WHERE w.lineitem_id = v.lineitem_id AND w.frequency >= v.frequency) AS viewers_at_least
FROM views v GROUP BY lineitem_id, frequency"""


def _history(dim: str, cat: str) -> str:
    return f"""
SELECT '{dim}' AS table_name, id, category, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to
FROM (
    SELECT id, min({cat}) AS category, updated_at AS valid_from,
           lag(min({cat})) OVER w IS DISTINCT FROM min({cat}) OR row_number() OVER w = 1 AS changed
    FROM (SELECT id, {cat}, updated_at FROM {dim}
          UNION ALL SELECT id, {cat}, updated_at FROM {dim}_staging
          WHERE id IS NOT NULL AND updated_at IS NOT NULL AND coalesce(length({cat}), 0) <= 16)
    GROUP BY id, updated_at WINDOW w AS (PARTITION BY id ORDER BY updated_at NULLS FIRST)
) WHERE changed"""


DIMENSION_HISTORIES = _history("ad_lineitem", "revenue_type") + "\nUNION ALL" + _history("ad_unit", "unit_type")

MART_RESTATED_FOR_LATE_FACTS = f"""
WITH facts AS (
    SELECT 'impression' AS source, * FROM ad_impression_arrival UNION ALL SELECT 'click' AS source, * FROM ad_click_arrival
), marked AS (
    SELECT *, date_trunc('hour', created_at) AS data_at,
           coalesce(arrived_at <= date_trunc('hour', created_at) + INTERVAL 2 HOUR, false) AS on_time
    FROM facts WHERE created_at >= {_D0} AND created_at < {_D29}
)
SELECT f.lineitem_id, any_value(l.revenue_type) AS revenue_type, any_value(u.unit_type) AS unit_type, f.unit_id, data_at,
       count(*) FILTER (source = 'impression') AS impression_count, count(*) FILTER (source = 'click') AS click_count,
       CAST(sum(revenue) AS DECIMAL(27,9)) AS revenue_sum,
       count(*) FILTER (source = 'impression' AND NOT on_time) AS late_impressions,
       count(*) FILTER (source = 'click' AND NOT on_time) AS late_clicks,
       CAST(sum(revenue) FILTER (NOT on_time) AS DECIMAL(27,9)) AS late_revenue
FROM marked f JOIN ad_lineitem l ON l.id = f.lineitem_id JOIN ad_unit u ON u.id = f.unit_id
GROUP BY f.lineitem_id, f.unit_id, data_at"""

VIEWER_REACH = f"""
WITH seen AS (
    SELECT DISTINCT lineitem_id, user_id, CAST(floor(epoch(created_at - {_D0}) / 86400) AS BIGINT) AS day FROM ad_impression
    WHERE created_at >= {_D0} AND created_at < {_D29} AND lineitem_id IS NOT NULL AND user_id <> ''
), visits AS (
    SELECT * FROM seen UNION ALL SELECT DISTINCT CAST(NULL AS BIGINT), user_id, day FROM seen
), days AS (SELECT DISTINCT lineitem_id, day FROM visits)
SELECT d.lineitem_id, {_D0} + to_days(CAST(d.day AS INTEGER)) AS started_at,
       count(DISTINCT v.user_id) FILTER (v.day = d.day) AS viewers,
       count(DISTINCT v.user_id) FILTER (v.day > d.day - 7) AS viewers_7_days,
       count(DISTINCT v.user_id) AS viewers_to_date,
       count(DISTINCT v.user_id) - count(DISTINCT v.user_id) FILTER (v.day < d.day) AS new_viewers
FROM days d JOIN visits v ON v.lineitem_id IS NOT DISTINCT FROM d.lineitem_id AND v.day <= d.day
GROUP BY d.lineitem_id, d.day"""


def _copies(source: str) -> str:
    columns = "lineitem_id, unit_id, revenue, created_at"
    return f"""
SELECT '{source}' AS source, date_trunc('hour', created_at) AS data_at, CAST(sum(l) AS BIGINT) AS log_rows,
       CAST(sum(c) AS BIGINT) AS copy_rows, CAST(sum(greatest(l - c, 0)) AS BIGINT) AS log_only,
       CAST(sum(greatest(c - l, 0)) AS BIGINT) AS copy_only
FROM (SELECT {columns}, count(*) FILTER (in_log) AS l, count(*) FILTER (NOT in_log) AS c
      FROM (SELECT {columns}, true AS in_log FROM ad_{source} UNION ALL SELECT {columns}, false FROM ad_{source}_arrival)
      GROUP BY ALL)
GROUP BY 2"""


LOG_COPIES_COMPARED = _copies("impression") + "\nUNION ALL" + _copies("click")


def _unlike_source(dim: str, cat: str, merged: str) -> str:
    return f"""
SELECT '{dim}' AS table_name, i.id, m.{cat} AS merged_category, i.{cat} AS source_category, i.updated_at AS source_updated_at,
       CASE WHEN staged AND length(i.{cat}) > 16 THEN 'rejected'
            WHEN staged AND i.updated_at >= {_D29} THEN 'pending' ELSE 'overwritten' END AS reason
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, staged DESC, {cat} NULLS LAST) AS place
    FROM (SELECT id, {cat}, updated_at, false AS staged FROM {dim}
          UNION ALL SELECT id, {cat}, updated_at, true FROM {dim}_staging WHERE id IS NOT NULL AND updated_at IS NOT NULL)
) i LEFT JOIN ({merged}) m ON m.id = i.id
WHERE place = 1 AND (m.id IS NULL OR m.{cat} IS DISTINCT FROM i.{cat})"""


UNLIKE_SOURCE = (_unlike_source("ad_lineitem", "revenue_type", LINEITEM_MONTH_BACKFILLED) + "\nUNION ALL"
                 + _unlike_source("ad_unit", "unit_type", UNIT_MONTH_BACKFILLED))
