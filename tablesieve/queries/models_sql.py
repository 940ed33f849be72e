"""DuckDB reference SQL for the ``models`` queries that do not train a model."""

from tablesieve.datasets.telemetry import (
    KEY,
    LABEL,
    MODEL_CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
)
from tablesieve.queries.devices_sql import DEVICES_MODEL_TABLE, IS_COMPLETE
from tablesieve.queries.sql_parts import column_catalog, cells, render_each

_SUBSET_EXPR = (
    f"if(left(md5('11:' || {KEY}), 8) < '9999999a', 'train', 'test') AS subset"
)

_TRAIN_LEVELS_CTE = f"""
model AS MATERIALIZED (SELECT *, {_SUBSET_EXPR} FROM ({DEVICES_MODEL_TABLE})),
cells AS {cells("model", MODEL_CATEGORICAL_COLUMNS, [KEY, "subset"])},
train_levels AS (
    SELECT column_name, level_value, count(*) AS train_rows FROM cells WHERE subset = 'train' GROUP BY 1, 2)"""

DEVICES_TRAIN_TEST_SPLIT = f"SELECT {KEY}, {_SUBSET_EXPR}, {LABEL} FROM devices"

DEVICES_CATEGORY_INDEX = f"""
WITH {_TRAIN_LEVELS_CTE}
SELECT column_name, level_value,
    (row_number() OVER (PARTITION BY column_name ORDER BY train_rows DESC, level_value) - 1)::INTEGER
        AS level_index,
    train_rows
FROM train_levels"""

DEVICES_FEATURE_VECTORS = f"""
WITH {_TRAIN_LEVELS_CTE},
slots AS (
    SELECT column_name, level_value,
        7 + row_number() OVER (ORDER BY column_position, train_rows DESC, level_value) AS slot
    FROM train_levels JOIN {column_catalog(MODEL_CATEGORICAL_COLUMNS)} USING (column_name)),
hot AS (
    SELECT {KEY}, string_agg(slot::VARCHAR, ',' ORDER BY slot) AS hot_slots
    FROM cells JOIN slots USING (column_name, level_value)
    GROUP BY 1)
SELECT {KEY}, subset, (SELECT 8 + count(*) FROM slots)::INTEGER AS vector_size,
    {render_each(lambda name: f"{name}::DOUBLE AS slot_{NUMERIC_COLUMNS.index(name)}", NUMERIC_COLUMNS)},
    coalesce(hot_slots, '') AS hot_slots
FROM model LEFT JOIN hot USING ({KEY})"""

DETECTION_RULE_METRICS = f"""
WITH confusion AS (
    SELECT subset,
        count(*) FILTER (flagged AND {LABEL} = 1) AS tp, count(*) FILTER (flagged AND {LABEL} = 0) AS fp,
        count(*) FILTER (NOT flagged AND {LABEL} = 0) AS tn, count(*) FILTER (NOT flagged AND {LABEL} = 1) AS fn
    FROM (
        SELECT {_SUBSET_EXPR}, {LABEL}, coalesce(av_products_installed = 1, false) AS flagged
        FROM devices WHERE {IS_COMPLETE})
    GROUP BY 1),
classes AS (
    SELECT *, (tp + fn) / (tp + fp + tn + fn) AS w1, 1 - w1 AS w0,
        coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
        coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0
    FROM confusion)
SELECT subset, tp, fp, tn, fn, (tp + tn) / (tp + fp + tn + fn) AS accuracy,
    w1 * p1 + w0 * p0 AS weighted_precision, w1 * r1 + w0 * r0 AS weighted_recall,
    w1 * coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) + w0 * coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0)
        AS weighted_f1,
    r1 AS positive_recall
FROM classes"""
