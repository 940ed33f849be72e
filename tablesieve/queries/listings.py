"""Queries over car listings, stored as raw lines and as a table of string columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesieve.datasets.listings import (
    RAW_COLUMNS,
    ID_COLUMNS,
    COLORS,
    FLAG_COLUMNS,
    KEY,
    KNOWN_LEVELS,
    MEASURES,
    QUANTITY_COLUMNS,
    TEXT_POSITIONS,
    UNITS,
)
from tablesieve.functions.text import concat_columns
from tablesieve.operators import cleaning, shapes
from tablesieve.operators.columns import drop_positions
from tablesieve.operators.levels import distinct_values
from tablesieve.operators.ordering import first_per_key, sort_rows
from tablesieve.operators.profiling import (
    profile_missing_values,
    compute_numeric_ranges,
)
from tablesieve.operators.redundancy import compute_column_dependencies
from tablesieve.operators.sampling import sample_rows
from tablesieve.operators.screening import (
    DEFAULT_THRESHOLDS,
    compute_screening_statistics,
)
from tablesieve.plans import listings, offers
from tablesieve.queries.tables import load_table
from tablesieve.sources.readers import read_csv
from tablesieve.sources.scratch import new_scratch_path
from tablesieve.sources.writers import write_csv

# Queries that return full listings select these columns individually and concatenate the rest into other_cells.
_DISPLAY_CELL_SET = {
    KEY,
    "description",
    "listing_id",
    "major_options",
    "seller_id",
    *QUANTITY_COLUMNS,
    *FLAG_COLUMNS,
    *MEASURES,
    *KNOWN_LEVELS,
}
DISPLAY_CELLS = tuple(name for name in RAW_COLUMNS if name in _DISPLAY_CELL_SET)
OTHER_CELLS = tuple(name for name in RAW_COLUMNS if name not in _DISPLAY_CELL_SET)

_SAMPLE_ROWS = 10_000


def listings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest well-formed listing lines into a table of named string columns."""
    records = listings.run_ingest(
        load_table(spark, data_dir, "listing_lines"),
        new_scratch_path(spark, "listings"),
    )
    return records.select("line_id", *DISPLAY_CELLS, _concat_other_cells())


def listings_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection reason for each quarantined listing line."""
    lines = load_table(spark, data_dir, "listing_lines")
    return listings.run_quarantine(lines, new_scratch_path(spark, "quarantine")).drop(
        "line"
    )


def listings_clean_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped at each cleaning step and the lines retained, per listing file."""
    return listings.compute_cleaning_funnel(
        load_table(spark, data_dir, "listing_lines")
    )


def listings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing ratio and distinct count of each column in the raw listing files."""
    lines = load_table(spark, data_dir, "listing_lines")
    return listings.run_profile(lines, new_scratch_path(spark, "profile")).drop(
        "top_count"
    )


def listings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw listings into a numeric table, concatenating each column's dummy variables into one string."""
    lines = load_table(spark, data_dir, "listing_lines")
    return concat_dummies(
        listings.run_cleaning(lines, new_scratch_path(spark, "cleaned"))
    )


def listings_accident_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a past accident for each complete listing using logistic regression."""
    scored = listings.score_accidents(load_table(spark, data_dir, "listing_lines"))
    return scored.select(
        "line_id", "subset", "has_accidents", "probability", "prediction"
    )


def listings_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the listings as quoted CSV and read them back."""
    path = new_scratch_path(spark, "export")
    write_csv(load_table(spark, data_dir, "listings").selectExpr(*RAW_COLUMNS), path)
    return read_csv(spark, path, RAW_COLUMNS).select(
        *DISPLAY_CELLS, _concat_other_cells()
    )


def listings_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each listing column."""
    return distinct_values(load_table(spark, data_dir, "listings"), RAW_COLUMNS).toDF(
        "column_name", "cell_value"
    )


def listings_missing_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing count and ratio of each column by seller."""
    return profile_missing_values(
        load_table(spark, data_dir, "listings"), RAW_COLUMNS, by=["seller_id"]
    )


def listings_merge_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a profile for each crawl date and merge them into a profile of all listings."""
    path = new_scratch_path(spark, "daily_profiles")
    listings.save_daily_profiles(load_table(spark, data_dir, "listings"), path)
    return listings.merge_daily_profiles(spark, path).drop(
        "column_position", "top_count"
    )


def listings_sampled_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's missing ratio from a random sample, as a preview of the full profile."""
    sample = sample_rows(load_table(spark, data_dir, "listings"), _SAMPLE_ROWS)
    return (
        profile_missing_values(sample, RAW_COLUMNS)
        .where(F.col("row_count") > 0)
        .selectExpr(
            "column_name",
            "row_count AS sample_rows",
            "missing_ratio AS missing_ratio_estimate",
        )
    )


def listings_cell_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's values by format: number, quantity with unit, flag, measure or text."""
    separators = [measure.sep for measure in MEASURES.values()]
    return shapes.count_cell_shapes(
        load_table(spark, data_dir, "listings"), RAW_COLUMNS, UNITS, separators
    )


def listings_derive_cleaning_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a cleaning action for each column, with the units, separators and levels it requires."""
    recommendations = shapes.recommend_cleaning(
        load_table(spark, data_dir, "listings"), RAW_COLUMNS, ID_COLUMNS
    )
    return recommendations.withColumn("levels", F.to_json("levels"))


def listings_derived_spec_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the inferred cleaning spec and report the completeness and range of each output column."""
    listings_df = load_table(spark, data_dir, "listings")
    spec = shapes.spec_from_recommendations(
        shapes.recommend_cleaning(listings_df, RAW_COLUMNS, ID_COLUMNS)
    )
    return compute_numeric_ranges(
        cleaning.clean_cells(listings_df, spec, require_measures=False)
    )


def listings_unreadable_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable quantity patterns that cleaning converts to null, most frequent first."""
    unparseable = shapes.find_unparseable_numbers(
        load_table(spark, data_dir, "listings"), QUANTITY_COLUMNS, UNITS
    )
    return sort_rows(
        unparseable,
        ["cell_count", "column_name", "pattern"],
        ascending=[False, True, True],
    )


def listings_screen_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listing column as kept, too sparse, ID-like, near-constant or diffuse."""
    statistics = compute_screening_statistics(
        shapes.count_normalized_levels(
            load_table(spark, data_dir, "listings"), RAW_COLUMNS
        )
    )
    return statistics.withColumn(
        "verdict", DEFAULT_THRESHOLDS.verdict(numeric=QUANTITY_COLUMNS)
    ).drop("row_count")


def listings_redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise dependencies between categorical columns that pass screening and flag redundant pairs."""
    retained_columns_df = (
        listings_screen_columns(spark, data_dir)
        .where(F.col("verdict") == "kept")
        .select("column_name")
    )
    candidates = sorted(
        {name for (name,) in retained_columns_df.collect()} - set(QUANTITY_COLUMNS)
    )
    normalized = cleaning.normalize_cells(
        load_table(spark, data_dir, "listings"), candidates
    )
    return compute_column_dependencies(normalized, candidates)


def listings_drop_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop text columns by position, leaving the raw quantities, flags and crawl date."""
    return drop_positions(load_table(spark, data_dir, "listings"), TEXT_POSITIONS)


def listings_normalize_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim all listing values and replace placeholders with null."""
    normalized = cleaning.normalize_cells(
        load_table(spark, data_dir, "listings"), RAW_COLUMNS
    )
    return normalized.select(*DISPLAY_CELLS, "crawl_date", _concat_other_cells())


def listings_numeric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip units from the quantity columns and cast them to numbers."""
    listings_df = load_table(spark, data_dir, "listings").selectExpr(
        "listing_id", *QUANTITY_COLUMNS
    )
    return cleaning.cast_numeric(listings_df, QUANTITY_COLUMNS, units=UNITS)


def listings_encode_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each listing's true/false flags as 1 and 0."""
    return cleaning.encode_booleans(
        load_table(spark, data_dir, "listings").select("listing_id", *FLAG_COLUMNS),
        FLAG_COLUMNS,
    )


def listings_split_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split power and torque into value and RPM columns, with null for missing measures."""
    listings_df = load_table(spark, data_dir, "listings").select(
        "listing_id", *MEASURES
    )
    for name, measure in MEASURES.items():
        listings_df = cleaning.split_measure(listings_df, name, measure, UNITS)
    return listings_df.drop(*MEASURES)


def listings_color_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the listing colour, with a column per known colour and one for all others."""
    listings_df = load_table(spark, data_dir, "listings").select(
        "listing_id", "listing_color"
    )
    listings_df = cleaning.trim_cells(listings_df, ["listing_color"])
    return cleaning.dummy_encode(
        listings_df, "listing_color", COLORS, prefix="color"
    ).drop("listing_color")


def listings_first_per_vin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by VIN, returning the earliest listing and the listing count for each car."""
    order_cols = ["crawl_date", "listing_id", "price", "mileage"]
    normalized = cleaning.normalize_cells(
        load_table(spark, data_dir, "listings").select(KEY, *order_cols), [KEY]
    )
    return first_per_key(
        normalized.where(F.isnotnull(KEY)), [KEY], order_cols, count_as="row_count"
    )


def listings_map_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each listing into one row per vehicle option using a Python mapper."""
    return offers.explode_listing_options(load_table(spark, data_dir, "listings"))


def listings_reduce_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's minimum, median and maximum price using a Python reducer."""
    return offers.summarise_seller_prices(load_table(spark, data_dir, "listings"))


def concat_dummies(cleaned: DataFrame) -> DataFrame:
    """Replace each group of dummy columns with a single string of digits, such as ``00100``."""
    dummy_groups = {
        f"{name}_dummies": cleaning.dummy_names(name, levels)
        for name, levels in KNOWN_LEVELS.items()
    }
    concatenated = cleaned.withColumns(
        {
            output_col: concat_columns(dummies, "")
            for output_col, dummies in dummy_groups.items()
        }
    )
    return concatenated.drop(
        *[name for dummies in dummy_groups.values() for name in dummies]
    )


def _concat_other_cells() -> Column:
    return concat_columns(OTHER_CELLS, "|").alias("other_cells")
