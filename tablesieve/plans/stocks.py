"""Jobs for daily stock prices, given as comma-separated lines of symbol, date, open, high, low and close."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesieve.functions.arithmetic import short_decimal
from tablesieve.operators.cleaning import cast_numeric
from tablesieve.operators.external import pipe_rows
from tablesieve.operators.ordering import last_per_key
from tablesieve.operators.summaries import add_daily_return, format_rows, mid_price
from tablesieve.plans.programs import PRICE_RANGE
from tablesieve.sources.records import (
    drop_blank_lines,
    filter_field_count,
    extract_string_fields,
    split_fields,
    strip_lines,
)
from tablesieve.sources.writers import write_delimited, write_lines

FIELD_NAMES = ("symbol", "trade_date", "open", "high", "low", "close")
PRICE_KEY = ("symbol", "trade_date")

# Line format for the yield report.
_YIELD_TEMPLATE = (
    "Stock name: {symbol}     Date: {trade_date}     Today's yield: {yield_text} %"
)


def run_daily_yields(lines: DataFrame, output_path: str) -> DataFrame:
    """Write a formatted report line for each quote with a valid open-to-close yield."""
    yields = add_daily_return(
        _cast_prices(_parse_quotes(lines)), "open", "close", digits=2
    )
    report = format_rows(
        yields.withColumn("yield_text", short_decimal(F.col("yield_pct"))),
        _YIELD_TEMPLATE,
        "report_line",
    )
    report = report.select(*PRICE_KEY, "yield_pct", "report_line")
    write_lines(report.select("report_line"), output_path, replace=True)
    return report


def run_mid_prices(lines: DataFrame, output_path: str) -> DataFrame:
    """Write the mean of open and close for every non-blank line, as tab-separated text with NA for null."""
    quotes = extract_string_fields(
        split_fields(strip_lines(drop_blank_lines(lines))), FIELD_NAMES
    )
    prices = mid_price(_cast_prices(quotes), "open", "close").select(
        *PRICE_KEY, "mid_price"
    )
    write_delimited(prices, output_path, null_text="NA", replace=True)
    return prices


def summarise_by_symbol(lines: DataFrame) -> DataFrame:
    """Compute line count, day count, mean yield and mean mid price per symbol, over lines with a valid yield."""
    metrics = _add_price_metrics(_parse_quotes(strip_lines(lines)))
    daily_totals = metrics.groupBy(*PRICE_KEY).agg(
        F.count("yield_pct").alias("lines"),
        F.sum("yield_pct").alias("yield_sum"),
        F.sum(F.when(F.isnotnull("yield_pct"), F.col("mid_price"))).alias("mid_sum"),
    )
    return (
        daily_totals.where(F.col("lines") > 0)
        .groupBy("symbol")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("day_count"),
            (F.sum("yield_sum") / F.sum("lines")).alias("mean_yield_pct"),
            (F.sum("mid_sum") / F.sum("lines")).alias("mean_mid_price"),
        )
    )


def get_latest_price_metrics(lines: DataFrame) -> DataFrame:
    """Return the yield and mid price for each symbol and date.

    Uses the last line for each key, so corrections override earlier values. Supports streaming input.
    """
    quotes = _parse_quotes(strip_lines(lines)).select(
        *PRICE_KEY, "line_id", "open", "close"
    )
    return _add_price_metrics(last_per_key(quotes, PRICE_KEY, ["line_id"])).drop(
        "open", "close"
    )


def extract_price_ranges(lines: DataFrame) -> DataFrame:
    """Extract the high and low price from each line using an external awk script."""
    schema = "line_id bigint, symbol string, trade_date string, high_price double, low_price double"
    return pipe_rows(
        lines.select("line_id", "line"),
        f"awk -f {PRICE_RANGE.name}",
        schema,
        files=[PRICE_RANGE],
    )


def _parse_quotes(lines: DataFrame) -> DataFrame:
    complete_records = filter_field_count(
        split_fields(lines), len(FIELD_NAMES), or_more=True
    )
    return extract_string_fields(complete_records, FIELD_NAMES, keep=["line_id"])


def _cast_prices(quotes: DataFrame) -> DataFrame:
    return cast_numeric(quotes, ["open", "close"])


def _add_price_metrics(quotes: DataFrame) -> DataFrame:
    return mid_price(
        add_daily_return(_cast_prices(quotes), "open", "close"), "open", "close"
    )
