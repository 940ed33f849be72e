"""DuckDB reference SQL for the ``reports`` queries."""

from tablesieve.datasets.telemetry import (
    CATEGORICAL_COLUMNS,
    KEY,
    LABEL,
    MODEL_CATEGORICAL_COLUMNS,
    MONITORED_SETTINGS,
)
from tablesieve.queries.sql_parts import (
    column_catalog,
    cells,
    render_each,
    level_table,
    strip_whitespace,
)
from tablesieve.queries.telemetry_sql import cleaned

DEVICES_FILTER_BY_KEYS = f"""
SELECT {KEY}, engine_version, smart_screen, {LABEL}
FROM devices
WHERE {KEY} IN (SELECT nullif({strip_whitespace(KEY)}, '') FROM device_reports)"""

DEVICES_MERGE_REPORTS = f"""
WITH newest AS (
    SELECT * FROM device_reports
    WHERE {KEY} IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {KEY}
        ORDER BY reported_at DESC NULLS LAST, received_at DESC, engine_version DESC NULLS LAST,
            app_version DESC NULLS LAST, smart_screen DESC NULLS LAST) = 1)
SELECT {KEY}, if(devices.{KEY} IS NULL, 'inserted', 'updated') AS outcome, reported_at,
    newest.engine_version, newest.app_version, newest.smart_screen, {LABEL}
FROM newest LEFT JOIN devices USING ({KEY})
UNION ALL
SELECT {KEY}, 'unchanged', NULL, engine_version, app_version, smart_screen, {LABEL}
FROM devices ANTI JOIN newest USING ({KEY})"""

REPORTS_LEVEL_STORE_UPSERT = f"""
SELECT column_name, level_value, count(*) AS row_count,
    min(received_at)::DATE AS first_day, max(received_at)::DATE AS last_day
FROM {cells("device_reports", CATEGORICAL_COLUMNS, ["received_at"])}
GROUP BY 1, 2"""

REPORTS_LEVEL_DRIFT = f"""
WITH sides AS (
    SELECT column_name, level_value, row_count AS device_rows, NULL AS report_rows, row_count / n AS share
    FROM {level_table("devices", MODEL_CATEGORICAL_COLUMNS)}
    UNION ALL
    SELECT column_name, level_value, NULL, row_count, -row_count / n
    FROM {level_table("device_reports", MODEL_CATEGORICAL_COLUMNS)}),
levels AS (
    SELECT column_name, max(device_rows) AS device_rows, max(report_rows) AS report_rows, abs(sum(share)) AS gap
    FROM sides GROUP BY column_name, level_value)
SELECT column_name, count(device_rows) AS device_levels, count(report_rows) AS report_levels,
    count(report_rows) FILTER (device_rows IS NULL) AS new_levels,
    coalesce(sum(report_rows) FILTER (device_rows IS NULL), 0)::BIGINT AS new_level_rows,
    if(device_levels > 0 AND report_levels > 0, sum(gap) / 2, NULL) AS share_gap
FROM {column_catalog(MODEL_CATEGORICAL_COLUMNS)} LEFT JOIN levels USING (column_name)
GROUP BY 1"""

REPORTS_APPLY_CLEANER = (
    f"SELECT * FROM {cleaned('devices', 'device_reports', f'{KEY}, received_at')}"
)


def _vocabulary_cte(cols: tuple[str, ...]) -> str:
    return f"""vocabulary AS (
    SELECT column_name, level_value,
        row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, level_value) - 1 AS slot
    FROM {level_table("devices", cols)}
    WHERE level_value IS NOT NULL)"""


def _index(name: str) -> str:
    from_clause = f"FROM vocabulary WHERE column_name = '{name}'"
    lookup_query = f"SELECT slot {from_clause} AND level_value = {name}::VARCHAR"
    return f"coalesce(({lookup_query}), (SELECT count(*) {from_clause}))::INTEGER AS {name}_index"


REPORTS_SETTING_INDEXES = f"""
WITH {_vocabulary_cte(MONITORED_SETTINGS)}
SELECT {KEY}, received_at, {render_each(_index, MONITORED_SETTINGS)} FROM device_reports"""

REPORTS_ONE_HOT = f"""
WITH {_vocabulary_cte(MODEL_CATEGORICAL_COLUMNS)}
SELECT {KEY}, received_at, column_name, coalesce(size, 0)::INTEGER AS vector_size, slot::INTEGER AS hot_slot
FROM {cells("device_reports", MODEL_CATEGORICAL_COLUMNS, [KEY, "received_at"])}
LEFT JOIN vocabulary USING (column_name, level_value)
LEFT JOIN (SELECT column_name, count(*) AS size FROM vocabulary GROUP BY 1) USING (column_name)"""
