"""DuckDB reference SQL for the ``detection`` queries."""

from tablesieve.datasets.telemetry import (
    KEY,
    LABEL,
    MODEL_CATEGORICAL_COLUMNS,
    MONITORED_PAIRS,
)
from tablesieve.queries.devices_sql import DEVICES_MODEL_TABLE, IS_COMPLETE
from tablesieve.queries.sql_parts import cells, render_each

_MODEL_CTE = f"model AS MATERIALIZED ({DEVICES_MODEL_TABLE})"
_CELLS = cells("model", MODEL_CATEGORICAL_COLUMNS, [KEY, LABEL])


def _crosstab_sql(pair: tuple[str, str]) -> str:
    row_col, pivot_col = pair
    return f"""
    SELECT '{row_col}' AS row_column, '{pivot_col}' AS pivot_column, row_level, pivot_level,
        count({LABEL}) AS row_count, coalesce(avg({LABEL}), 0) AS detection_rate
    FROM (
        SELECT row_level, unnest((SELECT list(DISTINCT {pivot_col}) FROM model)) AS pivot_level
        FROM (SELECT DISTINCT {row_col} AS row_level FROM model))
    LEFT JOIN model ON {row_col} = row_level AND {pivot_col} = pivot_level
    GROUP BY row_level, pivot_level"""


DETECTION_CLASS_BALANCE = f"""
SELECT {LABEL}, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS class_share
FROM devices
WHERE {IS_COMPLETE}
GROUP BY 1"""

DETECTION_RATE_BY_LEVEL = f"""
WITH {_MODEL_CTE}
SELECT column_name, level_value, count(*) AS row_count, sum({LABEL}) / count(*) AS detection_rate
FROM {_CELLS}
GROUP BY 1, 2"""

DETECTION_FEATURE_RANKING = f"""
SELECT column_name,
    first(level_value ORDER BY detection_rate, level_value) AS lowest_level,
    first(level_value ORDER BY detection_rate DESC, level_value) AS highest_level,
    max(detection_rate) - min(detection_rate) AS rate_spread,
    (rank() OVER (ORDER BY max(detection_rate) - min(detection_rate) DESC))::INTEGER AS spread_rank
FROM ({DETECTION_RATE_BY_LEVEL})
GROUP BY 1"""

DETECTION_RATE_PIVOT = f"""
SELECT census_activation_channel,
    coalesce(avg({LABEL}) FILTER (census_is_secure_boot_enabled = '0'), 0) AS secure_boot_0,
    coalesce(avg({LABEL}) FILTER (census_is_secure_boot_enabled = '1'), 0) AS secure_boot_1,
    coalesce(avg({LABEL}) FILTER (census_is_secure_boot_enabled NOT IN ('0', '1')), 0) AS secure_boot_others
FROM ({DEVICES_MODEL_TABLE})
GROUP BY 1"""

DETECTION_RATE_CROSSTABS = (
    f"WITH {_MODEL_CTE} {render_each(_crosstab_sql, MONITORED_PAIRS, ' UNION ALL ')}"
)

DETECTION_RATE_ALL_PAIRS = f"""
WITH {_MODEL_CTE}, cells AS MATERIALIZED {_CELLS}
SELECT a.column_name AS column_a, b.column_name AS column_b, a.level_value AS level_a, b.level_value AS level_b,
    count(*) AS row_count, avg(a.{LABEL}) AS detection_rate
FROM cells AS a JOIN cells AS b ON a.{KEY} = b.{KEY} AND a.column_name < b.column_name
GROUP BY 1, 2, 3, 4"""
