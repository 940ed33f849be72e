"""DuckDB reference SQL for the ``text_jobs`` queries."""

from tablesieve.queries.sql_parts import integer, number, strip_whitespace

_MANIFEST = """(
    SELECT * FROM (SELECT *, string_split(line, ',') AS f FROM passenger_lines) WHERE f[1] <> 'passenger_id')"""

_IS_LISTED = f"{strip_whitespace('f[1]')} IN (SELECT {strip_whitespace('line')} AS key FROM passenger_keys WHERE key <> '')"

_SURVIVAL_COUNTS = f"""
    count(*) AS passengers, coalesce(sum({integer("f[2]")}), 0)::BIGINT AS survived,
    count(*) FILTER (f[4] = 'male') AS male, count(*) FILTER (f[4] <> 'male') AS female"""

FIRST_LISTED_ENTRIES = f"""
SELECT {strip_whitespace("f[1]")} AS passenger_id, min(line_id) AS line_id, arg_min(f[2], line_id) AS survived
FROM {_MANIFEST}
WHERE {strip_whitespace("f[5]")} <> '' AND {_IS_LISTED}
GROUP BY 1"""

PASSENGER_LOOKUP = f"SELECT passenger_id, survived FROM ({FIRST_LISTED_ENTRIES})"

PASSENGER_COLUMN_EXTRACT = """
SELECT split_part(line, ',', 1) AS passenger_id, split_part(line, ',', 2) AS survived,
    split_part(line, ',', 10) AS fare, split_part(line, ',', 12) AS port
FROM passenger_lines"""

PASSENGER_SURVIVAL_SUMMARY = f"""
SELECT {_SURVIVAL_COUNTS}, round(avg({number("f[5]")}), 2) AS mean_age
FROM {_MANIFEST}
WHERE len(f) >= 5"""

PASSENGER_COHORTS = f"""
SELECT f[9] AS voyage, listed, {_SURVIVAL_COUNTS}, avg({number("f[5]")}) AS mean_age
FROM (SELECT f, {_IS_LISTED} AS listed FROM {_MANIFEST} WHERE len(f) >= 9)
GROUP BY 1, 2"""

PASSENGER_INGEST = f"""
SELECT line_id, c[1] AS passenger_id, {integer("c[2]")} AS survived, {integer("c[3]")} AS travel_class,
    c[4] AS sex, {number("c[5]")} AS age, {integer("c[6]")} AS siblings, {integer("c[7]")} AS parents,
    c[8] AS ticket, c[9] AS voyage, {number("c[10]")} AS fare, c[11] AS cabin, c[12] AS port
FROM (SELECT line_id, list_transform(f, lambda cell: nullif({strip_whitespace("cell")}, '')) AS c FROM {_MANIFEST})
WHERE len(c) = 12"""

EXTERNAL_MAP_REDUCE = rf"""
SELECT f[9] AS voyage, count(*) AS passengers, count(*) FILTER (f[2] = '1') AS survivors
FROM {_MANIFEST}
WHERE len(f) >= 9 AND NOT regexp_matches(line, '[\t\n\r]')
GROUP BY 1"""

PRICES = f"""(
    SELECT line_id, f, f[1] AS symbol, f[2] AS trade_date, {number("f[3]")} AS open, {number("f[6]")} AS close,
        (close - open) / nullif(open, 0) * 100 AS yield_pct,
        if(isinf(open + close), open / 2 + close / 2, (open + close) / 2) AS mid_price
    FROM (SELECT line_id, string_split({strip_whitespace("line")}, ',') AS f FROM stock_lines)
    WHERE f <> [''])"""

STOCK_DAILY_YIELD = f"""
SELECT symbol, trade_date, CASE WHEN isfinite(rounded) THEN rounded END AS yield_pct,
    'Stock name: ' || symbol || '     Date: ' || trade_date || '     Today''s yield: '
        || if(abs(yield_pct) < 1e16, regexp_replace(printf('%.2f', yield_pct), '0$', ''), yield_pct::VARCHAR)
        || ' %' AS report_line
FROM (
    SELECT f[1] AS symbol, f[2] AS trade_date, {number("f[3]")} AS open, {number("f[6]")} AS close,
        floor((close - open) / nullif(open, 0) * 100 * 100 + 0.5) / 100 AS rounded
    FROM (SELECT string_split(line, ',') AS f FROM stock_lines)
    WHERE len(f) >= 6)"""

STOCK_MID_PRICE = f"SELECT symbol, trade_date, mid_price FROM {PRICES}"

STOCK_SYMBOL_SUMMARY = f"""
SELECT symbol, count(*) AS line_count, count(DISTINCT trade_date) AS day_count,
    avg(yield_pct) AS mean_yield_pct, avg(mid_price) AS mean_mid_price
FROM {PRICES}
WHERE yield_pct IS NOT NULL
GROUP BY symbol"""

STOCK_EXTERNAL_PROGRAM = f"""
SELECT line_id, f[1] AS symbol, f[2] AS trade_date,
    {number("f[4]")} AS high_price, {number("f[5]")} AS low_price
FROM (SELECT line_id, string_split(line, ',') AS f FROM stock_lines)
WHERE len(f) >= 6"""

TEXT_LINE_COUNT = r"""
SELECT coalesce(sum(len(regexp_extract_all(text, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+'))), 0)::BIGINT AS line_count
FROM documents"""

WORD_TOTALS = f"""
SELECT f[1] AS word, count(*) AS line_count, TRY_CAST(sum({integer("f[2]")}) AS BIGINT) AS total
FROM (SELECT string_split({strip_whitespace("line")}, ' ') AS f FROM word_count_lines)
WHERE len(f) = 2 AND {integer("f[2]")} IS NOT NULL
GROUP BY 1"""

WORD_COUNT_TOTALS = f"""
SELECT word, total, row_number() OVER (ORDER BY word) AS word_position FROM ({WORD_TOTALS})"""
