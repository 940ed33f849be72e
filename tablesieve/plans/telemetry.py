"""Jobs for raw telemetry exports: sampling, ingestion, cleaning and end-to-end modelling."""

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesieve.datasets.telemetry import KEY, LABEL, REPAIRS, ROLES, SCHEMA
from tablesieve.ml.classifiers import validate_model_kind
from tablesieve.operators.cleaner import TableCleaner
from tablesieve.operators.levels import value_counts
from tablesieve.operators.sampling import preview
from tablesieve.plans.modelling import Report, run_modelling
from tablesieve.session import run_concurrently
from tablesieve.sources.filesystem import Location
from tablesieve.sources.records import csv_records, extract_typed_fields
from tablesieve.sources.scratch import checkpoint, staging
from tablesieve.sources.writers import write_lines, write_parquet

TRIAL_LINES = 10_000

# Stored in the cleaned table's directory. Spark readers skip it because of the leading underscore.
REPORT_FILE = "_cleaning_report.json"


@dataclass(frozen=True)
class CleaningReport:
    """Summary of a cleaning run: input digest, table shape before and after, and per-feature results."""

    input_digest: str
    rows_before: int
    columns_before: int
    rows_after: int
    columns_after: int
    null_ratios: dict[str, float]
    dropped_columns: dict[str, str]
    level_counts: dict[str, int]


def parse_telemetry_records(
    lines: DataFrame, keep: Sequence[str] = (), only: Collection[str] | None = None
) -> DataFrame:
    """Parse batch or streaming lines with the telemetry schema, optionally limited to the columns in ``only``."""
    return extract_typed_fields(csv_records(lines, KEY), SCHEMA, keep, only)


def run_head_sample(
    lines: DataFrame, output_path: str, line_count: int = TRIAL_LINES
) -> DataFrame:
    """Write the first lines of an export, in order, to a single text file for trial runs."""
    sample = preview(lines, line_count, order_by="line_id")
    # The unpartitioned window only processes the sample, and leaves it sorted in a single partition.
    sample = checkpoint(
        sample.withColumn(
            "sample_position", F.row_number().over(Window.orderBy("line_id"))
        )
    )
    write_lines(sample.select("line"), output_path)
    return sample


def run_ingest(lines: DataFrame, output_path: str) -> DataFrame:
    """Parse the lines and write the records to a new typed Parquet table."""
    return write_parquet(parse_telemetry_records(lines, keep=["line_id"]), output_path)


def run_cleaning(
    lines: DataFrame, output_path: str
) -> tuple[DataFrame, CleaningReport]:
    """Screen columns, repair values, collapse rare levels and write complete rows to a new Parquet table.

    The input is parsed only once. The report is written last, to the table's directory.
    """
    target = Location(lines.sparkSession, output_path)
    if target.exists():
        raise FileExistsError(f"{output_path} already exists")
    with staging(lines.sparkSession) as stage:
        records = stage(_parse_records_with_hash(lines))
        cleaner, digest = run_concurrently(
            lines.sparkSession,
            lambda: TableCleaner.fit(records, ROLES, REPAIRS),
            lambda: _compute_input_digest(records),
        )
        cleaned = write_parquet(cleaner.transform(records), output_path)
    categorical_cols = cleaner.roles.categorical
    aggregates = F.count("*").alias("levels"), F.sum("row_count").alias("rows")
    summary = (
        value_counts(cleaned, [*categorical_cols, LABEL], single_scan=True)
        .groupBy("column_name")
        .agg(*aggregates)
    )
    column_stats = {row.column_name: row for row in summary.collect()}
    report = CleaningReport(
        input_digest=digest,
        rows_before=cleaner.screening.row_count,
        columns_before=len(SCHEMA),
        rows_after=column_stats[LABEL].rows if column_stats else 0,
        columns_after=len(cleaned.columns),
        null_ratios=dict(cleaner.screening.null_ratios),
        dropped_columns=dict(cleaner.screening.dropped),
        level_counts={
            name: column_stats[name].levels if column_stats else 0
            for name in categorical_cols
        },
    )
    (target / REPORT_FILE).write_json(asdict(report))
    return cleaned, report


def run_cleaning_and_modelling(
    lines: DataFrame, work_dir: str, kind: str = "tree"
) -> Report:
    """Write a cleaned table under ``work_dir``, train a model on it and return the modelling report.

    Each stage attempt uses its own directory. The cleaning report acts as a success marker, so a
    restart reuses completed output and skips partial output. Raises ``ValueError`` if the existing
    cleaned table was built from different input.
    """
    validate_model_kind(kind)
    work_root = Location(lines.sparkSession, work_dir)
    attempts = (
        work_root / name / "table"
        for name in work_root.names()
        if name.startswith("cleaning-")
    )
    table_dir = next(
        (attempt for attempt in attempts if (attempt / REPORT_FILE).exists()), None
    )
    if table_dir is None:
        table_dir = work_root.new_folder("cleaning") / "table"
        run_cleaning(lines, table_dir.url)
    elif (table_dir / REPORT_FILE).read_json().get(
        "input_digest"
    ) != _compute_input_digest(_parse_records_with_hash(lines)):
        raise ValueError(
            f"{work_dir} holds the cleaning of other input; use a new folder"
        )
    return run_modelling(
        lines.sparkSession,
        table_dir.url,
        kind,
        work_root.new_folder(f"modelling-{kind}").url,
    )


def _parse_records_with_hash(lines: DataFrame) -> DataFrame:
    return parse_telemetry_records(
        lines.withColumn("line_hash", F.xxhash64("line")), keep=["line_hash"]
    )


def _compute_input_digest(records: DataFrame) -> str:
    """Return a digest of the records that is independent of row order and file layout."""
    return records.agg(
        F.concat_ws(":", F.count("*"), F.sum(F.col("line_hash").cast("decimal(28, 0)")))
    ).first()[0]
