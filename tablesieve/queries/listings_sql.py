"""DuckDB reference SQL for the ``listings`` queries."""

from tablesieve.datasets.listings import (
    RAW_COLUMNS,
    COLORS,
    FLAG_COLUMNS,
    KNOWN_LEVELS,
    QUANTITY_COLUMNS,
)
from tablesieve.queries.listings import OTHER_CELLS, DISPLAY_CELLS
from tablesieve.queries.sql_parts import (
    column_catalog,
    cells,
    parse_csv_lines,
    render_each,
    sql_literals,
    missing,
    normalize_text,
    number,
    strip_whitespace,
    verdicts,
)


def _strip_unit(expr: str) -> str:
    return rf"regexp_replace({expr}, '([0-9]) (in|seats|gal|RPM)$', '\1')"


def _parse_quantity(expr: str) -> str:
    return number(_strip_unit(strip_whitespace(expr)))


def _parse_flag(expr: str) -> str:
    return f"CASE translate({strip_whitespace(expr)}, 'TRUEFALS', 'truefals') WHEN 'true' THEN 1 WHEN 'false' THEN 0 END"


def _convert_column(name: str) -> str:
    return f"{_parse_flag(name) if name in FLAG_COLUMNS else _parse_quantity(name)} AS {name}"


def _dummies(name: str, levels: tuple[str, ...]) -> list[str]:
    normalized = normalize_text(name)
    conditions = [
        *(f"{normalized} = '{level}'" for level in levels),
        f"{normalized} NOT IN ({sql_literals(levels)})",
    ]
    return [f"if({condition}, 1, 0)" for condition in conditions]


def _concat_dummies(name: str) -> str:
    return f"concat({', '.join(_dummies(name, KNOWN_LEVELS[name]))}) AS {name}_dummies"


_POWER = (
    f"""string_split(translate({strip_whitespace("peak_power")}, ',"', ''), ' hp @ ')"""
)
_TORQUE = f"""string_split(translate({strip_whitespace("peak_torque")}, ',"', ''), ' lb-ft @ ')"""
_MEASURE_PARTS = f"""
    if(len(power) = 2, {_parse_quantity("power[1]")}, NULL) AS power_hp,
    if(len(power) = 2, {_parse_quantity("power[2]")}, NULL) AS power_rpm,
    if(len(torque) = 2, {_parse_quantity("torque[1]")}, NULL) AS torque_lb_ft,
    if(len(torque) = 2, {_parse_quantity("torque[2]")}, NULL) AS torque_rpm"""

_LINES = f"""(
    SELECT line_id, file_name, f, {render_each(lambda name: f"f[{RAW_COLUMNS.index(name) + 1}] AS {name}", RAW_COLUMNS)},
        CASE WHEN {strip_whitespace("line")} = '' THEN 'blank' WHEN f[1] = 'vin' THEN 'header'
            WHEN len(f) < 66 THEN 'too_few_fields' WHEN len(f) > 66 THEN 'too_many_fields' END AS reason
    FROM {parse_csv_lines("listing_lines")})"""
_RECORDS = f"(SELECT * FROM {_LINES} WHERE reason IS NULL)"

_DISPLAY_CELLS_SQL = ", ".join(DISPLAY_CELLS)
_OTHER_CELLS_SQL = f"""concat_ws('|', {render_each(lambda name: f"coalesce({name}, '')", OTHER_CELLS)}) AS other_cells"""

LISTINGS_INGEST = (
    f"SELECT line_id, {_DISPLAY_CELLS_SQL}, {_OTHER_CELLS_SQL} FROM {_RECORDS}"
)

LISTINGS_REJECTED_LINES = f"""
SELECT line_id, file_name, reason, if(reason = 'blank', 0, len(f))::INTEGER AS field_count
FROM {_LINES}
WHERE reason IS NOT NULL"""

LISTINGS_CLEAN_FUNNEL = f"""
SELECT file_name, count(*) AS line_count,
    count(*) FILTER (reason = 'blank') AS blank_lines,
    count(*) FILTER (reason = 'header') AS header_lines,
    count(*) FILTER (reason LIKE 'too%') AS wrong_width,
    count(*) FILTER (reason IS NULL AND power <> 2) AS no_power,
    count(*) FILTER (reason IS NULL AND power = 2 AND torque <> 2) AS no_torque,
    count(*) FILTER (reason IS NULL AND power = 2 AND torque = 2) AS kept
FROM (SELECT file_name, reason, len({_POWER}) AS power, len({_TORQUE}) AS torque FROM {_LINES})
GROUP BY file_name"""

LISTINGS_PROFILE = f"""
SELECT column_position, column_name, count(level_value) AS record_count,
    count(level_value) FILTER ({missing("level_value")}) AS missing_count,
    missing_count / nullif(record_count, 0) AS missing_ratio, count(DISTINCT level_value) AS distinct_count
FROM {column_catalog(RAW_COLUMNS)} LEFT JOIN {cells(_RECORDS, RAW_COLUMNS)} USING (column_name)
GROUP BY 1, 2"""

CLEANED_LINES = f"""
WITH records AS MATERIALIZED (SELECT *, {_POWER} AS power, {_TORQUE} AS torque FROM {_RECORDS})
SELECT line_id, {render_each(_convert_column, [name for name in RAW_COLUMNS if name in QUANTITY_COLUMNS + FLAG_COLUMNS])},
    {_MEASURE_PARTS}, {render_each(_concat_dummies, KNOWN_LEVELS)}
FROM records
WHERE len(power) = 2 AND len(torque) = 2"""

LISTINGS_CLEAN = f"SELECT * EXCLUDE (line_id) FROM ({CLEANED_LINES})"

LISTINGS_CSV_ROUND_TRIP = f"""
SELECT {render_each(lambda name: f"coalesce({name}, '') AS {name}", DISPLAY_CELLS)}, {_OTHER_CELLS_SQL} FROM listings"""

LISTINGS_VALUE_SETS = f"SELECT DISTINCT column_name, level_value AS cell_value FROM {cells('listings', RAW_COLUMNS)}"

MISSING_CELL_AGGREGATES = f"""
    count(*) AS row_count, count(*) FILTER ({missing("level_value")}) AS missing_count,
    missing_count / row_count AS missing_ratio"""

LISTINGS_MISSING_BY_SELLER = f"""
SELECT seller_id, column_name, {MISSING_CELL_AGGREGATES} FROM {cells("listings", RAW_COLUMNS, ["seller_id"])} GROUP BY 1, 2"""

LISTINGS_MERGE_PROFILES = f"""
WITH cells AS {cells("listings", RAW_COLUMNS, ["crawl_date"])},
slices AS (
    SELECT column_name, count(DISTINCT [level_value]) AS slice_distinct
    FROM cells GROUP BY column_name, crawl_date)
SELECT column_name, count(crawl_date) AS row_count,
    count(crawl_date) FILTER ({missing("level_value")}) AS missing_count,
    missing_count / nullif(row_count, 0) AS missing_ratio,
    count(DISTINCT [level_value]) FILTER (crawl_date IS NOT NULL) AS distinct_count,
    coalesce(any_value(largest), 0) AS max_slice_distinct
FROM {column_catalog(RAW_COLUMNS)}
LEFT JOIN cells USING (column_name)
LEFT JOIN (SELECT column_name, max(slice_distinct) AS largest FROM slices GROUP BY 1) USING (column_name)
GROUP BY 1"""

LISTINGS_CELL_SHAPES = f"""
SELECT column_name,
    CASE WHEN cell IS NULL THEN 'missing'
        WHEN {number("cell")} IS NOT NULL THEN 'number'
        WHEN {_parse_flag("cell")} IS NOT NULL THEN 'flag'
        WHEN {_parse_quantity("cell")} IS NOT NULL THEN 'unit_' || lower(split_part(cell, ' ', -1))
        WHEN contains(cell, ' hp @ ') OR contains(cell, ' lb-ft @ ') THEN 'measure'
        ELSE 'text' END AS shape,
    count(*) AS cell_count
FROM (SELECT column_name, {normalize_text("level_value")} AS cell FROM {cells("listings", RAW_COLUMNS)})
GROUP BY 1, 2"""

LISTINGS_UNREADABLE_QUANTITIES = f"""
SELECT column_name, regexp_replace({_strip_unit("cell")}, '[0-9]+', '9', 'g') AS pattern,
    count(*) AS cell_count, min(cell) AS example
FROM (SELECT column_name, {normalize_text("level_value")} AS cell FROM {cells("listings", QUANTITY_COLUMNS)})
WHERE cell IS NOT NULL AND {_parse_quantity("cell")} IS NULL
GROUP BY 1, 2"""

_NORMALIZED = f"(SELECT {render_each(lambda name: f'{normalize_text(name)} AS {name}', RAW_COLUMNS)}, crawl_date FROM listings)"

LISTINGS_NORMALIZE_CELLS = (
    f"SELECT {_DISPLAY_CELLS_SQL}, crawl_date, {_OTHER_CELLS_SQL} FROM {_NORMALIZED}"
)

LISTINGS_SCREEN_COLUMNS = (
    f"SELECT * FROM {verdicts(_NORMALIZED, RAW_COLUMNS, QUANTITY_COLUMNS)}"
)

LISTINGS_REDUNDANT_COLUMNS = f"""
WITH candidates AS MATERIALIZED (
    SELECT column_name FROM ({LISTINGS_SCREEN_COLUMNS})
    WHERE verdict = 'kept' AND column_name NOT IN ({sql_literals(QUANTITY_COLUMNS)})),
filled AS MATERIALIZED (
    SELECT * FROM {cells(f"(SELECT *, row_number() OVER () AS id FROM {_NORMALIZED})", RAW_COLUMNS, ["id"])}
    WHERE level_value IS NOT NULL AND column_name IN (FROM candidates)),
together AS MATERIALIZED (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.level_value AS x, b.level_value AS y, count(*) AS n
    FROM filled a JOIN filled b ON a.id = b.id AND a.column_name <> b.column_name GROUP BY ALL),
baselines AS (
    SELECT column_a, column_b, sum(n) AS shared, max(n) AS baseline
    FROM (SELECT column_a, column_b, y, sum(n) AS n FROM together GROUP BY ALL) GROUP BY ALL),
guesses AS (
    SELECT column_a, column_b, sum(n) AS explained
    FROM (SELECT column_a, column_b, x, max(n) AS n FROM together GROUP BY ALL) GROUP BY ALL),
pairs AS (
    SELECT column_a, column_b, coalesce(shared, 0)::BIGINT AS shared_rows,
        coalesce(baseline, 0)::BIGINT AS baseline_rows, coalesce(explained, 0)::BIGINT AS explained_rows,
        (explained - baseline) / nullif(shared - baseline, 0) AS strength,
        coalesce(shared > baseline AND 100 * (explained - baseline) >= 85 * (shared - baseline), false) AS strong
    FROM (SELECT a.column_name AS column_a, b.column_name AS column_b FROM candidates a, candidates b)
    LEFT JOIN baselines USING (column_a, column_b) LEFT JOIN guesses USING (column_a, column_b)
    WHERE column_a <> column_b)
SELECT there.* EXCLUDE strong, there.strong AND back.strong AS redundant
FROM pairs there JOIN pairs back ON there.column_a = back.column_b AND there.column_b = back.column_a"""

LISTINGS_DROP_POSITIONS = f"""
SELECT {", ".join(name for name in RAW_COLUMNS if name in (*QUANTITY_COLUMNS, *FLAG_COLUMNS))}, crawl_date FROM listings"""

LISTINGS_NUMERIC_CELLS = (
    f"SELECT listing_id, {render_each(_convert_column, QUANTITY_COLUMNS)} FROM listings"
)

LISTINGS_ENCODE_FLAGS = (
    f"SELECT listing_id, {render_each(_convert_column, FLAG_COLUMNS)} FROM listings"
)

LISTINGS_SPLIT_MEASURES = f"""
SELECT listing_id, {_MEASURE_PARTS}
FROM (SELECT listing_id, {_POWER} AS power, {_TORQUE} AS torque FROM listings)"""

LISTINGS_COLOR_DUMMIES = f"""
SELECT * FROM (SELECT listing_id, {", ".join(_dummies("listing_color", COLORS))} FROM listings)
    AS dummies(listing_id, {render_each(lambda color: f"color_{color.lower()}", COLORS)}, color_others)"""

LISTINGS_FIRST_PER_VIN = f"""
SELECT car AS vin, crawl_date, listing_id, price, mileage, count(*) OVER (PARTITION BY car) AS row_count
FROM (SELECT *, {normalize_text("vin")} AS car FROM listings)
WHERE car IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY car ORDER BY crawl_date, listing_id NULLS LAST, price NULLS LAST, mileage NULLS LAST) = 1"""

LISTINGS_MAP_OPTIONS = """
SELECT listing_id, generate_subscripts(options, 1)::INTEGER AS option_position, unnest(options) AS option_name
FROM (SELECT listing_id, regexp_extract_all(major_options, '''([^'']*)''', 1) AS options FROM listings)"""

LISTINGS_REDUCE_SELLERS = f"""
SELECT seller_id, count(*) AS row_count, count(amount) AS priced_rows,
    min(amount) AS min_price, median(amount) AS median_price, max(amount) AS max_price
FROM (SELECT seller_id, {number("price")} AS amount FROM listings)
GROUP BY seller_id"""
