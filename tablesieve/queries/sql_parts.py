"""DuckDB SQL fragment builders shared by the ``*_sql`` modules.

The text parsing rules are reimplemented here. Only column lists and vocabularies are shared with
the Spark code, so comparing the two implementations is an independent check of the logic.
"""

from collections.abc import Callable, Iterable

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def render_each(template: Callable[..., str], items: Iterable, sep: str = ", ") -> str:
    """Apply ``template`` to each item and join the results with ``sep``."""
    return sep.join(map(template, items))


def sql_literals(values: Iterable[str]) -> str:
    """Format values as comma-separated, escaped SQL string literals."""
    return render_each(lambda value: "'" + value.replace("'", "''") + "'", values)


def strip_whitespace(expr: str) -> str:
    """Build an expression that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_text(expr: str) -> str:
    """Build an expression that trims a string and converts missing-value placeholders to null."""
    return f"CASE WHEN {strip_whitespace(expr)} NOT IN ('', '-', '--') THEN {strip_whitespace(expr)} END"


def missing(expr: str) -> str:
    """Build a predicate that checks whether the untrimmed string is null or a missing-value placeholder."""
    return f"coalesce({expr}, '') IN ('', ' ', '-', '--')"


def integer(expr: str) -> str:
    """Build an expression that parses a string as a 64-bit integer, or null if invalid."""
    return (
        f"TRY_CAST(regexp_extract({strip_whitespace(expr)}, '^[+-]?[0-9]+$') AS BIGINT)"
    )


def number(expr: str, dtype: str = "DOUBLE") -> str:
    """Build an expression that parses a string as a finite number, or null if invalid."""
    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    value = (
        f"TRY_CAST(regexp_extract({strip_whitespace(expr)}, '{pattern}') AS {dtype})"
    )
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def ratio_half_up(numerator: str, denominator: str) -> str:
    """Build an expression for the ratio of two counts, rounded half up to four decimal places."""
    return f"((({numerator}) * 20000 + ({denominator})) // (2 * nullif({denominator}, 0)))::DOUBLE / 10000"


def parse_csv_lines(table: str) -> str:
    """Build a subquery that parses each CSV line, including quoted fields, into the list column ``f``."""
    return f"""(
        SELECT *, list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
            lambda cell: CASE WHEN cell LIKE '"%'
                THEN replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE cell END
        ) AS f
        FROM {table})"""


def cells(table: str, cols: Iterable[str], id_cols: Iterable[str] = ()) -> str:
    """Build a subquery that unpivots ``cols`` into ``column_name`` and ``level_value``, keeping ``id_cols``."""
    values = render_each(lambda name: f"{name}::VARCHAR", cols)
    id_projection = "".join(f"{name}, " for name in id_cols)
    return f"""(
        SELECT {id_projection}unnest([{sql_literals(cols)}]) AS column_name, unnest([{values}]) AS level_value
        FROM {table})"""


def column_catalog(cols: Iterable[str]) -> str:
    """Build an inline table of each ``column_name`` and its 1-based ``column_position``."""
    rows = ", ".join(f"('{name}', {position})" for position, name in enumerate(cols, 1))
    return f"(VALUES {rows}) AS catalog(column_name, column_position)"


def level_table(table: str, cols: Iterable[str]) -> str:
    """Build a frequency subquery with each level's ``row_count``, total rows ``n`` and cumulative count ``running``."""
    return f"""(
        SELECT *, row_count * 100 >= 5 * n AS by_share, running * 100 <= 85 * n AS by_coverage
        FROM (
            SELECT column_name, level_value, count(*) AS row_count,
                sum(count(*)) OVER (PARTITION BY column_name) AS n,
                sum(count(*)) OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS running
            FROM {cells(table, cols)}
            GROUP BY column_name, level_value))"""


def verdicts(table: str, cols: Iterable[str], numeric_cols: Iterable[str]) -> str:
    """Build a subquery that returns each column's screening statistics and ``verdict``."""
    return f"""(
        SELECT column_name, null_ratio, level_count, top_count,
            CASE WHEN null_ratio > 0.4 THEN 'sparse'
                WHEN column_name IN ({sql_literals(numeric_cols)}) THEN 'kept'
                WHEN level_count * 100 > 85 * n THEN 'id_like'
                WHEN top_count * 100 > 85 * n THEN 'dominant'
                WHEN top_count * 100 < 5 * n THEN 'diffuse'
                ELSE 'kept' END AS verdict
        FROM (
            SELECT column_name, n, count(*) AS level_count, max(row_count) AS top_count,
                {ratio_half_up("sum(if(level_value IS NULL, row_count, 0))", "n")} AS null_ratio
            FROM {level_table(table, cols)}
            GROUP BY column_name, n))"""
