"""Type inference and validation for the columns of a CSV export with a header.

The operators take a DataFrame of lines. Cells are grouped by value first, so each distinct value is parsed once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesieve.functions.names import name_at, quoted
from tablesieve.functions.parsing import INTEGER_TYPES, to_number
from tablesieve.operators.sampling import preview
from tablesieve.sources.records import csv_records, drop_blank_lines, split_fields
from tablesieve.sources.scratch import cached

# Ordered from narrowest to widest: each type accepts every value that the previous one does.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def audit_cells(lines: DataFrame, schema: StructType) -> DataFrame:
    """Count empty or missing, valid and mistyped cells per numeric column, plus integers that exceed 32 bits."""
    types = [field.dataType.simpleString() for field in schema]
    declared_type = name_at(types, "_index")
    cell = F.col("cell")
    number = F.col("number")
    parse_exprs = [
        F.when(declared_type == dtype, to_number(cell, dtype).cast("double"))
        for dtype in sorted(set(types) - {"string"})
    ]
    counts = (
        _explode_cells(lines, schema.names)
        .where(declared_type != "string")
        .groupBy("_index", "cell")
        .agg(F.count("*").alias("copies"))
        .withColumn("number", F.coalesce(*parse_exprs, F.lit(None)))
        .groupBy("_index")
        .agg(
            _weighted_count_if(cell == "").alias("empty_count"),
            _weighted_count_if(number.isNotNull()).alias("valid_count"),
            _weighted_count_if(number.isNull() & (cell != "")).alias("mistyped_count"),
            _weighted_count_if(
                declared_type.isin(*INTEGER_TYPES) & ~_fits_int32(number)
            ).alias("beyond_32_bits"),
        )
    )
    return (
        _fill_missing_indexes(counts, len(types))
        .where(declared_type != "string")
        .select(
            name_at(schema.names, "_index").alias("column_name"),
            declared_type.alias("declared_type"),
            "*",
        )
        .drop("_index")
    )


def infer_types(
    lines: DataFrame, column_names: Sequence[str], sample_lines: int = 10_000
) -> DataFrame:
    """Infer each column's type from the first ``sample_lines`` lines and validate it against all lines.

    ``inferred_type`` is the narrowest type that fits all ``sample_cells``, or ``string`` if there are none.
    ``misfit_cells`` counts the cells in the full export that would fail to parse as that type. Empty and
    missing fields are ignored.
    """
    max_sample_line_id = (
        preview(lines, sample_lines, ["line_id"], order_by="line_id")
        .agg(F.max("line_id"))
        .scalar()
    )
    cell, integer = F.col("cell"), F.col("integer")
    narrowest_type_index = (
        F.when(_fits_int32(integer), 0)
        .when(integer.isNotNull(), 1)
        .when(to_number(cell).isNotNull(), 2)
        .otherwise(3)
    )
    mismatches = [
        _weighted_count_if(F.col("narrowest") > index).alias(dtype)
        for index, dtype in enumerate(INFERRED_TYPES)
    ]
    counts = (
        _explode_cells(lines, column_names)
        .where(cell != "")
        .withColumn("sampled", F.col("line_id") <= max_sample_line_id)
        .groupBy("_index", "cell")
        .agg(
            F.count("*").alias("copies"), F.count_if("sampled").alias("sampled_copies")
        )
        .withColumn("integer", to_number(cell, "bigint"))
        .withColumn("narrowest", narrowest_type_index)
        .groupBy("_index")
        .agg(
            F.max(F.when(F.col("sampled_copies") > 0, F.col("narrowest"))).alias(
                "widest_sampled"
            ),
            F.sum("sampled_copies").alias("sample_cells"),
            *mismatches,
        )
    )
    type_index = F.when(F.col("sample_cells") > 0, F.col("widest_sampled")).otherwise(
        len(INFERRED_TYPES) - 1
    )
    return (
        _fill_missing_indexes(counts, len(column_names))
        .withColumn("chosen", type_index)
        .select(
            (F.col("_index") + 1).alias("column_position"),
            name_at(column_names, "_index").alias("column_name"),
            name_at(INFERRED_TYPES, "chosen").alias("inferred_type"),
            "sample_cells",
            F.get(F.array(*INFERRED_TYPES), "chosen").alias("misfit_cells"),
        )
    )


def infer_schema(lines: DataFrame, sample_lines: int = 10_000) -> StructType:
    """Infer a CSV export's schema, taking names from the header and types from the first ``sample_lines`` lines."""
    sample = preview(lines, sample_lines, ["line_id", "line"], order_by="line_id")
    with cached(sample):
        header = (
            split_fields(drop_blank_lines(sample), quotes=True)
            .orderBy("line_id")
            .first()
        )
        if header is None:
            raise ValueError("cannot infer a schema without a header line")
        inferred = sorted(infer_types(sample, header.fields, sample_lines).collect())
    return StructType.fromDDL(
        ", ".join(f"{quoted(row.column_name)} {row.inferred_type}" for row in inferred)
    )


def _explode_cells(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Explode records into one row per field: ``line_id``, ``_index`` and ``cell`` (empty if missing)."""
    padded = f"slice(concat(fields, array_repeat('', {len(column_names)} - size(fields))), 1, {len(column_names)})"
    fields = f"if(size(fields) = {len(column_names)}, fields, {padded})"
    return csv_records(lines, column_names[0]).selectExpr(
        "line_id", f"posexplode({fields}) AS (_index, cell)"
    )


def _weighted_count_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("copies")))


def _fits_int32(number: Column) -> Column:
    return number.between(-(2**31), 2**31 - 1)


def _fill_missing_indexes(counts: DataFrame, column_count: int) -> DataFrame:
    """Add a row for each column index missing from ``counts``, and fill null counts with zero."""
    indexes = counts.sparkSession.range(column_count, numPartitions=1).selectExpr(
        "int(id) AS _index"
    )
    return indexes.join(counts, "_index", "left").na.fill(0)
