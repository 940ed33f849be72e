"""DuckDB reference SQL that computes the final output of each ``streams`` query as a single batch."""

from tablesieve.datasets.listings import RAW_COLUMNS
from tablesieve.datasets.telemetry import FEATURE_COLUMNS, LABEL, MONITORED_SETTINGS
from tablesieve.queries.listings_sql import CLEANED_LINES, MISSING_CELL_AGGREGATES
from tablesieve.queries.sql_parts import cells, ratio_half_up
from tablesieve.queries.telemetry_sql import TYPED_RECORDS_CTE
from tablesieve.queries.text_jobs_sql import FIRST_LISTED_ENTRIES, PRICES, WORD_TOTALS

STREAM_LISTINGS_CLEAN = CLEANED_LINES

STREAM_WORD_TOTALS = WORD_TOTALS

STREAM_PASSENGER_LOOKUP = FIRST_LISTED_ENTRIES

STREAM_LISTINGS_PROFILE = f"""
SELECT column_name, {MISSING_CELL_AGGREGATES}, count(DISTINCT [level_value]) AS distinct_count
FROM {cells("listings", RAW_COLUMNS)}
GROUP BY 1"""

STREAM_STOCK_YIELD_UPSERT = f"""
SELECT symbol, trade_date, line_id, yield_pct, mid_price
FROM {PRICES}
WHERE len(f) >= 6
QUALIFY line_id = max(line_id) OVER (PARTITION BY symbol, trade_date)"""

STREAM_DETECTION_RATES = f"""
WITH {TYPED_RECORDS_CTE}
SELECT column_name, level_value, count(*) AS row_count, avg({LABEL}) AS detection_rate
FROM {cells("typed", MONITORED_SETTINGS, [LABEL])}
WHERE {LABEL} IN (0, 1)
GROUP BY 1, 2"""

STREAM_REPORTS_DAILY_NULLS = f"""
SELECT reported_at::DATE AS report_day, column_name, count(*) AS row_count,
    count(*) - count(level_value) AS null_count, {ratio_half_up("null_count", "row_count")} AS null_ratio,
    null_ratio > 0.4 AS too_sparse
FROM {cells("device_reports", FEATURE_COLUMNS, ["reported_at"])}
WHERE reported_at IS NOT NULL
GROUP BY 1, 2"""
