"""DuckDB equivalents of the corpus queries in ``queries`` that can be expressed in SQL."""

from tablesieve.llm.queries import URL_RULES
from tablesieve.queries.sql_parts import render_each, sql_literals


def _ascii_lower_sql(text: str) -> str:
    return f"translate(coalesce({text}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


_PLAIN_WORDS = rf"regexp_extract_all({_ascii_lower_sql('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS number, doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_PLAIN_WORDS} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS MATERIALIZED (
    SELECT item_id, width,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0),
runs AS (
    SELECT number, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM texts, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT number, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT number, item_id, unnest(range(start, start + width)) AS place
        FROM runs JOIN windows USING (width, run))
    GROUP BY number)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(hits.n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (number)"""

URL_VERDICTS = f"""
WITH rules AS (
    SELECT verdict, rule, split_part(rule, '/', 1) AS domain, substr(rule, length(domain) + 1) AS prefix
    FROM (VALUES {render_each(lambda rule: f"({sql_literals(rule)})", URL_RULES)}) AS given(verdict, rule)),
urls AS (
    SELECT row_number() OVER () AS number, page_id, {_ascii_lower_sql("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(rule) DESC) = 1"""
