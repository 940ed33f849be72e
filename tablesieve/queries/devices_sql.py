"""DuckDB reference SQL for the ``devices`` queries."""

from tablesieve.datasets.telemetry import (
    CATEGORICAL_COLUMNS,
    FEATURE_COLUMNS,
    LABEL,
    MODEL_CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    REPAIRS,
    SCHEMA,
)
from tablesieve.queries.devices import COVERAGE_PERCENTAGES, LONG_TAIL_COLUMNS
from tablesieve.queries.sql_parts import (
    column_catalog,
    cells,
    render_each,
    ratio_half_up,
    level_table,
    sql_literals,
    verdicts,
)


def repaired(table: str) -> str:
    """Build a subquery that fills ``is_protected`` nulls and normalizes ``smart_screen`` spellings."""
    synonyms = REPAIRS.synonyms["smart_screen"]
    cases = render_each(
        lambda label: f"WHEN smart_screen IN ({sql_literals(synonyms[label])}) THEN '{label}'",
        synonyms,
        " ",
    )
    return f"""(
        SELECT * REPLACE (
            coalesce(is_protected, 0) AS is_protected, CASE {cases} ELSE smart_screen END AS smart_screen)
        FROM {table})"""


def kept_levels(table: str, cols: tuple[str, ...]) -> str:
    """Build the ``kept`` CTE of frequent levels referenced by ``collapse_level``."""
    return f"""kept AS MATERIALIZED (
        SELECT column_name || '=' || level_value AS entry FROM {level_table(table, cols)}
        WHERE (by_share OR by_coverage) AND level_value IS NOT NULL)"""


def collapse_level(name: str) -> str:
    """Build an expression that casts levels in ``kept`` to strings and maps the rest to ``zzz_others``."""
    return f"if('{name}=' || {name} IN (SELECT entry FROM kept), {name}::VARCHAR, 'zzz_others')"


def _union_per_column(template, cols) -> str:
    return render_each(
        lambda name: f"SELECT '{name}' AS column_name, {template(name)} FROM devices",
        cols,
        "\nUNION ALL ",
    )


def _is_null_or_nan(name: str) -> str:
    return f"coalesce(isnan({name}::DOUBLE), true)"


IS_COMPLETE = f"{LABEL} IN (0, 1) AND {render_each(lambda name: f'isfinite({name}::DOUBLE)', NUMERIC_COLUMNS, ' AND ')}"

DEVICES_DESCRIBE = f"""
SELECT column_position, column_name, if(column_type = 'VARCHAR', 'string', lower(column_type)) AS data_type,
    (SELECT count(*) FROM devices) AS row_count, (count(*) OVER ())::INTEGER AS column_count
FROM {column_catalog(SCHEMA.names)} JOIN (DESCRIBE devices) USING (column_name)"""

DEVICES_NULL_RATIOS = _union_per_column(
    lambda name: f"count(*) - count({name}) AS null_count, {ratio_half_up('null_count', 'count(*)')} AS null_ratio",
    SCHEMA.names,
)

DEVICES_DISTINCT_COUNTS = _union_per_column(
    lambda name: f"count(DISTINCT {name}) + (count({name}) < count(*))::BIGINT AS distinct_count",
    SCHEMA.names,
)

_LEVELS = level_table("devices", CATEGORICAL_COLUMNS)

DEVICES_VALUE_COUNTS = f"SELECT column_name, level_value, row_count FROM {_LEVELS}"

DEVICES_CUMULATIVE_SHARE = f"""
SELECT column_name, level_value, row_count / n AS level_share, running / n AS cumulative_share FROM {_LEVELS}"""

DEVICES_FREQUENT_LEVELS = f"""
SELECT column_name, level_value, row_count, by_share, by_coverage FROM {_LEVELS} WHERE by_share OR by_coverage"""

_MISSING_VALUE_COUNT = render_each(
    lambda name: f"{_is_null_or_nan(name)}::INTEGER", [*NUMERIC_COLUMNS, LABEL], " + "
)

DEVICES_ROW_LOSS = _union_per_column(
    lambda name: f"""count(*) FILTER ({_is_null_or_nan(name)}) AS missing_rows,
        count(*) FILTER ({_is_null_or_nan(name)} AND {_MISSING_VALUE_COUNT} = 1) AS only_missing_rows,
        count(*) AS rows_before, count(*) FILTER ({_MISSING_VALUE_COUNT} = 0) AS rows_after""",
    [*NUMERIC_COLUMNS, LABEL],
)

DEVICES_REPAIR_VALUES = (
    f"SELECT machine_identifier, is_protected, smart_screen FROM {repaired('devices')}"
)

DEVICES_SCREEN_COLUMNS = f"""
SELECT * REPLACE (
    if(column_name IN ({sql_literals(NUMERIC_COLUMNS)}), NULL, level_count) AS level_count,
    if(column_name IN ({sql_literals(NUMERIC_COLUMNS)}), NULL, top_count) AS top_count)
FROM {verdicts("devices", FEATURE_COLUMNS, NUMERIC_COLUMNS)}"""

DEVICES_COVERAGE_SWEEP = f"""
SELECT column_name, coverage_pct, count(*) FILTER (is_kept) AS kept_levels,
    sum(if(is_kept, 0, row_count))::BIGINT AS other_rows
FROM (
    SELECT *, level_value IS NOT NULL AND (by_share OR running * 100 <= coverage_pct * n) AS is_kept
    FROM (
        SELECT *, unnest({list(COVERAGE_PERCENTAGES)}) AS coverage_pct
        FROM {level_table("devices", MODEL_CATEGORICAL_COLUMNS)}))
GROUP BY 1, 2"""

_REPAIRED_WITH_RAW = repaired("(SELECT *, smart_screen AS raw_screen FROM devices)")

DEVICES_COLLAPSED_LEVELS = f"""
WITH {kept_levels("devices", MODEL_CATEGORICAL_COLUMNS)}
SELECT column_name, result AS level_value, count(*) AS row_count, count(DISTINCT [raw]) AS raw_levels
FROM (
    SELECT column_name, if(column_name = 'smart_screen', raw_screen, level_value) AS raw,
        if(column_name || '=' || level_value IN (SELECT entry FROM kept), level_value, 'zzz_others') AS result
    FROM {cells(_REPAIRED_WITH_RAW, MODEL_CATEGORICAL_COLUMNS, ["raw_screen"])})
GROUP BY 1, 2"""

DEVICES_COLLAPSE_LONG_TAILS = f"""
WITH {kept_levels("devices", LONG_TAIL_COLUMNS)}
SELECT machine_identifier, {render_each(lambda name: f"{collapse_level(name)} AS {name}", LONG_TAIL_COLUMNS)} FROM devices"""

DEVICES_MODEL_TABLE = f"""
WITH {kept_levels("devices", MODEL_CATEGORICAL_COLUMNS)}
SELECT machine_identifier, {render_each(lambda name: f"{collapse_level(name)} AS {name}", MODEL_CATEGORICAL_COLUMNS)},
    {", ".join(NUMERIC_COLUMNS)}, {LABEL}
FROM {repaired("devices")}
WHERE {IS_COMPLETE}"""
