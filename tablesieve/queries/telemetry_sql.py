"""DuckDB reference SQL for the ``telemetry`` queries."""

from tablesieve.datasets.telemetry import (
    CATEGORICAL_COLUMNS,
    FEATURE_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
    SCHEMA,
)
from tablesieve.queries.devices_sql import collapse_level, kept_levels, repaired
from tablesieve.queries.sql_parts import (
    column_catalog,
    parse_csv_lines,
    render_each,
    integer,
    sql_literals,
    number,
    strip_whitespace,
    verdicts,
)

_COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in SCHEMA}


def _cast_field(name: str) -> str:
    raw_expr = f"f[{SCHEMA.names.index(name) + 1}]"
    cast_exprs = {
        "string": f"nullif({raw_expr}, '')",
        "bigint": integer(raw_expr),
        "float": number(raw_expr, "FLOAT"),
    }
    return f"{cast_exprs[_COLUMN_TYPES[name]]} AS {name}"


def cleaned(fit_table: str, input_table: str, passthrough_cols: str) -> str:
    """Build a subquery that cleans ``input_table`` using statistics from ``fit_table``.

    It selects ``passthrough_cols``, ``joined_levels`` and the numeric columns.
    """
    level_exprs = render_each(
        lambda name: f"if('{name}' IN survivors, {collapse_level(name)}, NULL)",
        CATEGORICAL_COLUMNS,
    )
    numeric_exprs = render_each(
        lambda name: f"if('{name}' IN survivors, {name}, NULL) AS {name}",
        NUMERIC_COLUMNS,
    )
    # Detect NaN by casting to string: Parquet statistics exclude NaN, which can make DuckDB skip isnan.
    is_complete = render_each(
        lambda name: f"('{name}' NOT IN survivors OR {name}::VARCHAR NOT LIKE '%nan')",
        NUMERIC_COLUMNS,
        " AND ",
    )
    return f"""(
        WITH {kept_levels(fit_table, CATEGORICAL_COLUMNS)},
        screened AS (
            SELECT list(column_name) FROM {verdicts(fit_table, FEATURE_COLUMNS, NUMERIC_COLUMNS)} WHERE verdict = 'kept')
        SELECT {passthrough_cols}, concat_ws('|', {level_exprs}) AS joined_levels, {numeric_exprs}
        FROM (SELECT *, coalesce((FROM screened), []) AS survivors FROM {repaired(input_table)})
        WHERE {is_complete})"""


_RECORDS = f"""(
    SELECT * FROM {parse_csv_lines("device_lines")} WHERE {strip_whitespace("line")} <> '' AND f[1] <> 'machine_identifier')"""
TYPED_RECORDS_CTE = f"typed AS MATERIALIZED (SELECT line_id, {render_each(_cast_field, SCHEMA.names)} FROM {_RECORDS})"
_FIELDS = f"""(
    SELECT line_id, unnest(range(1, 84)) AS column_position, coalesce(unnest(f[1:83]), '') AS cell
    FROM {_RECORDS})"""
_FITS_INT32 = f"{integer('cell')} BETWEEN -2147483648 AND 2147483647"

TELEMETRY_HEAD_SAMPLE = """
SELECT line_id, (row_number() OVER (ORDER BY line_id))::INTEGER AS sample_position, file_name, line
FROM device_lines
QUALIFY sample_position <= 10000"""

TELEMETRY_INFER_SCHEMA = f"""
WITH widths AS (
    SELECT column_position, line_id IN (SELECT line_id FROM ({TELEMETRY_HEAD_SAMPLE})) AS sampled,
        CASE WHEN {_FITS_INT32} THEN 1 WHEN {integer("cell")} IS NOT NULL THEN 2
            WHEN {number("cell")} IS NOT NULL THEN 3 ELSE 4 END AS width
    FROM {_FIELDS}
    WHERE cell <> ''),
judged AS (
    SELECT *, coalesce(max(width) FILTER (sampled) OVER (PARTITION BY column_position), 4) AS inferred
    FROM {column_catalog(SCHEMA.names)} LEFT JOIN widths USING (column_position))
SELECT column_position, column_name, ['int', 'bigint', 'double', 'string'][inferred] AS inferred_type,
    count(*) FILTER (sampled) AS sample_cells, count(*) FILTER (width > inferred) AS misfit_cells
FROM judged
GROUP BY 1, 2, 3"""

TELEMETRY_CELL_AUDIT = f"""
SELECT column_name, declared_type, count(*) FILTER (cell = '') AS empty_count,
    count(*) FILTER (is_valid) AS valid_count, count(*) FILTER (cell <> '' AND NOT is_valid) AS mistyped_count,
    count(*) FILTER (declared_type = 'bigint' AND NOT {_FITS_INT32}) AS beyond_32_bits
FROM (
    SELECT *, [{sql_literals(_COLUMN_TYPES.values())}][column_position] AS declared_type,
        if(declared_type = 'bigint', {integer("cell")} IS NOT NULL, {number("cell", "FLOAT")} IS NOT NULL)
            AS is_valid
    FROM {column_catalog(SCHEMA.names)} LEFT JOIN {_FIELDS} USING (column_position))
WHERE declared_type <> 'string'
GROUP BY 1, 2"""

TELEMETRY_INGEST = f"""
WITH {TYPED_RECORDS_CTE}
SELECT line_id, machine_identifier,
    concat_ws('|', {render_each(lambda name: f"coalesce({name}::VARCHAR, '')", CATEGORICAL_COLUMNS[1:])}) AS joined_levels,
    {", ".join(NUMERIC_COLUMNS)}, {LABEL}
FROM typed"""

TELEMETRY_CLEAN = f"""
WITH {TYPED_RECORDS_CTE}
SELECT * EXCLUDE ({LABEL}), {LABEL} FROM {cleaned("typed", "typed", LABEL)} WHERE {LABEL} IS NOT NULL"""
