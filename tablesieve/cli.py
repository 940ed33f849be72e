"""Command-line interface, run with ``python -m tablesieve <job> ...`` or through ``spark-submit``.

Each job is a function whose parameters define the CLI arguments and whose docstring is the help text.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesieve.datasets import listings as listing_layout
from tablesieve.datasets.telemetry import CATEGORICAL_COLUMNS, REPORT_SCHEMA
from tablesieve.ml.classifiers import MODEL_KINDS
from tablesieve.operators.level_store import LevelStore
from tablesieve.operators.ordering import sort_rows
from tablesieve.operators.type_audit import infer_schema
from tablesieve.plans import listings, modelling, passengers, stocks, telemetry, text
from tablesieve.plans.detection import Detector
from tablesieve.plans.device_store import DeviceStore
from tablesieve.session import build_session
from tablesieve.sources.readers import LINE_SCHEMA, read_head, read_lines
from tablesieve.sources.writers import write_parquet
from tablesieve.streaming import jobs as streams
from tablesieve.streaming.sources import stream_table

_MAX_DISPLAY_ROWS = 100

# Streaming jobs that only need an input and an output, as name -> (start function, input schema).
_STREAMS = {
    "clean-listings": (streams.start_listing_cleaning, LINE_SCHEMA),
    "profile-listings": (streams.start_listing_profile, listing_layout.SCHEMA),
    "word-totals": (streams.start_word_totals, LINE_SCHEMA),
    "stock-yields": (streams.start_stock_yields, LINE_SCHEMA),
    "detection-rates": (streams.start_detection_rates, LINE_SCHEMA),
    "null-monitor": (streams.start_null_monitor, REPORT_SCHEMA),
}

# Additional argparse options, keyed by parameter name.
_ARGUMENTS = {
    "kind": {"choices": MODEL_KINDS},
    "name": {"choices": list(_STREAMS)},
    "positions": {"type": int, "nargs": "+", "help": "field positions, counted from 1"},
    "lines": {"type": int, "help": "how many lines to use"},
    "files": {"nargs": "+", "help": "local side files that the programs read"},
    "combiner": {
        "help": "a program that reduces each mapper's output before the shuffle"
    },
    "key": {"help": "a column to split rows by; it is not used as a feature"},
    "every": {
        "help": 'keep running, with a batch at this interval, such as "1 minute"'
    },
}

_JOBS: list[Callable[..., None]] = []


def _job(function: Callable[..., None]) -> Callable[..., None]:
    _JOBS.append(function)
    return function


@_job
def count_lines(spark: SparkSession, source: str, output: str) -> None:
    """Count the lines in text files."""
    _show(text.run_line_count(read_lines(spark, source), output))


@_job
def extract_fields(
    spark: SparkSession,
    source: str,
    output: str,
    positions: Sequence[int],
    sep: str = ",",
) -> None:
    """Extract fields from delimited lines by position."""
    text.run_extract(read_lines(spark, source), positions, output, sep)


@_job
def word_totals(spark: SparkSession, source: str, output: str) -> None:
    """Sum partial word counts and write the totals sorted by word."""
    text.run_word_totals(read_lines(spark, source), output)


@_job
def map_reduce(
    spark: SparkSession,
    mapper: str,
    reducer: str,
    source: str,
    output: str,
    combiner: str | None = None,
    files: Sequence[str] = (),
) -> None:
    """Run a custom mapper and reducer, given as program files or shell commands, over text files."""
    text.run_map_reduce(
        read_lines(spark, source), mapper, reducer, output, combiner, files
    )


@_job
def stock_yields(spark: SparkSession, source: str, output: str) -> None:
    """Compute the daily open-to-close yield for each stock."""
    stocks.run_daily_yields(read_lines(spark, source), output)


@_job
def stock_mid_prices(spark: SparkSession, source: str, output: str) -> None:
    """Compute the mean of the open and close prices for each stock and day."""
    stocks.run_mid_prices(read_lines(spark, source), output)


@_job
def ingest_passengers(spark: SparkSession, source: str, output: str) -> None:
    """Load manifests into a typed Parquet table."""
    passengers.run_ingest(read_lines(spark, source), output)


@_job
def lookup_passengers(spark: SparkSession, source: str, keys: str, output: str) -> None:
    """Report whether the passengers in the key files survived."""
    passengers.run_lookup(read_lines(spark, source), read_lines(spark, keys), output)


@_job
def summarize_passengers(spark: SparkSession, source: str, output: str) -> None:
    """Count survivors, men and women in manifests, and compute the mean age."""
    _show(passengers.run_survival_summary(read_lines(spark, source), output))


@_job
def ingest_listings(
    spark: SparkSession, source: str, output: str, quarantine: str | None = None
) -> None:
    """Load quoted listing CSV into a Parquet table of strings, optionally quarantining malformed lines."""
    lines = read_lines(spark, source)
    listings.run_ingest(lines, output)
    if quarantine:
        _show(listings.run_quarantine(lines, quarantine).groupBy("reason").count())


@_job
def profile_listings(spark: SparkSession, source: str, output: str) -> None:
    """Report the missing ratio, cardinality and values of every column in quoted listing CSV."""
    _show(
        listings.run_profile(read_lines(spark, source), output).orderBy(
            "column_position"
        )
    )


@_job
def clean_listings(spark: SparkSession, source: str, output: str) -> None:
    """Convert quoted listing CSV to 66 comma-separated numeric columns."""
    listings.run_cleaning(read_lines(spark, source), output)


@_job
def head_sample(
    spark: SparkSession, source: str, output: str, lines: int = telemetry.TRIAL_LINES
) -> None:
    """Write the first lines of a large export to a sample file."""
    telemetry.run_head_sample(read_head(spark, source, lines), output, lines)


@_job
def suggest_schema(
    spark: SparkSession, source: str, lines: int = telemetry.TRIAL_LINES
) -> None:
    """Print the schema inferred from the first lines of CSV files with headers."""
    print(infer_schema(read_head(spark, source, lines), lines).treeString())


@_job
def ingest_telemetry(spark: SparkSession, source: str, output: str) -> None:
    """Load telemetry CSV with headers into a typed Parquet table."""
    telemetry.run_ingest(read_lines(spark, source), output)


@_job
def clean_telemetry(spark: SparkSession, source: str, output: str) -> None:
    """Screen features, repair values and collapse levels in telemetry CSV with headers, then write Parquet."""
    _, report = telemetry.run_cleaning(read_lines(spark, source), output)
    print(json.dumps(asdict(report), indent=2))


@_job
def model_telemetry(
    spark: SparkSession, cleaned: str, kind: str, output: str, key: str | None = None
) -> None:
    """Report detection rates in cleaned telemetry, then train and evaluate a classifier."""
    _show_report(modelling.run_modelling(spark, cleaned, kind, output, key))


@_job
def clean_and_model(
    spark: SparkSession, source: str, work_dir: str, kind: str = "tree"
) -> None:
    """Clean telemetry CSV and train a model. A restart reuses the output of a completed cleaning step."""
    _show_report(
        telemetry.run_cleaning_and_modelling(read_lines(spark, source), work_dir, kind)
    )


@_job
def train_detector(spark: SparkSession, devices: str, kind: str, output: str) -> None:
    """Train a detector on the typed device table and save it with its preprocessing steps."""
    Detector.fit(spark.read.parquet(devices), kind).save(spark, output)


@_job
def score_reports(
    spark: SparkSession, detector: str, reports: str, output: str
) -> None:
    """Score a Parquet table of reports with a saved detector."""
    write_parquet(
        Detector.load(spark, detector).score(spark.read.parquet(reports)), output
    )


@_job
def merge_reports(spark: SparkSession, devices: str, reports: str, store: str) -> None:
    """Merge each machine's latest report into a device store, creating it from the device table if needed."""
    device_store = DeviceStore(spark, store)
    if not device_store.exists():
        device_store.create(spark.read.parquet(devices))
    device_store.merge(spark.read.parquet(reports))


@_job
def merge_levels(spark: SparkSession, reports: str, store: str) -> None:
    """Merge new daily report batches into a stored table of categorical levels."""
    LevelStore(spark, store, CATEGORICAL_COLUMNS).merge(
        spark.read.parquet(reports), F.col("received_at").cast("date")
    )


@_job
def stream(
    spark: SparkSession, name: str, source: str, output: str, every: str | None = None
) -> None:
    """Start or resume a streaming job over Parquet files arriving in a directory."""
    start_stream, schema = _STREAMS[name]
    start_stream(
        stream_table(spark, source, schema), output, every
    ).query.awaitTermination()


@_job
def stream_lookup(
    spark: SparkSession, source: str, keys: str, output: str, every: str | None = None
) -> None:
    """Look up the passengers from the key files in a stream of manifest line tables."""
    lines = stream_table(spark, source, LINE_SCHEMA)
    streams.start_passenger_lookup(
        lines, read_lines(spark, keys), output, every
    ).query.awaitTermination()


@_job
def stream_scores(
    spark: SparkSession,
    detector: str,
    source: str,
    output: str,
    every: str | None = None,
) -> None:
    """Score a stream of reports with a saved detector."""
    reports = stream_table(spark, source, REPORT_SCHEMA)
    streams.start_report_scoring(
        reports, detector, output, every
    ).query.awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Invalid arguments exit with a usage message before Spark starts."""
    arguments = vars(_build_parser().parse_args(argv))
    job = arguments.pop("job")
    job(build_session(f"tablesieve {job.__name__}"), **arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablesieve", description="Profile, clean and model wide, dirty tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            options = _ARGUMENTS.get(parameter.name, {})
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                subparser.add_argument(
                    f"--{parameter.name}", default=parameter.default, **options
                )
    return parser


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_report(report: modelling.Report) -> None:
    for name, df in report.items():
        print(name)
        _show(sort_rows(df, df.columns))
