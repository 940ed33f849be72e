"""Skew-tolerant joins against lookup tables of any size with unique join keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesieve.functions.names import column, quoted
from tablesieve.functions.text import is_blank, strip
from tablesieve.operators.columns import drop_incomplete_rows
from tablesieve.operators.ordering import first_per_key
from tablesieve.sources.scratch import checkpoint

# Broadcast threshold. Table size is measured as the values' string size plus a fixed overhead per row.
BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 48

# In a shuffle join, each key gets one salt bucket per this many rows.
ROWS_PER_SALT = 2_000_000

# Maximum number of keys to salt. Any other key accounts for less than 1 / _HOT_KEYS of the rows.
_HOT_KEYS = 10_000


def row_size_bytes(df: DataFrame) -> Column:
    """Return an expression that estimates the in-memory size of a row in a narrow table."""
    row_text = F.concat_ws("", *[column(name).cast("string") for name in df.columns])
    return F.octet_length(row_text) + ROW_OVERHEAD_BYTES


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a narrow table by scanning all its rows."""
    return df.agg(F.zeroifnull(F.sum(row_size_bytes(df)))).first()[0]


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    table_bytes: float | None = None,
    row_keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must have one row per key, using a left, inner, semi or anti join.

    Lookup tables up to ``BROADCAST_BYTES`` are broadcast; pass ``table_bytes`` if an upper bound is known.
    Larger tables use a sort-merge join, with keys counted first so that hot keys can be salted across
    several tasks. ``row_keys`` can supply the join keys of ``rows`` from a cheaper plan for that count.
    Streams cannot be counted in advance, so they must be joined per micro-batch.
    """
    on = list(on)
    if (
        measure_size_bytes(lookup_df) if table_bytes is None else table_bytes
    ) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), on, how)

    key_hash = F.xxhash64(*map(quoted, on))
    hot_keys_df = checkpoint(
        (rows if row_keys is None else row_keys)
        .groupBy(key_hash.alias("_hot_key"))
        .agg(F.ceil(F.count("*") / ROWS_PER_SALT).cast("int").alias("_salts"))
        .where(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(_HOT_KEYS)
    )
    rows, lookup_df = (
        df.join(F.broadcast(hot_keys_df), key_hash == F.col("_hot_key"), "left")
        for df in (rows, lookup_df)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    # Salting by partition id distributes even identical rows and is stable across task retries.
    rows = rows.withColumn("_salt", F.spark_partition_id() % num_salts).drop(
        "_hot_key", "_salts"
    )
    lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_hot_key", "_salts")
    return rows.join(lookup_df.hint("merge"), [*on, "_salt"], how).drop("_salt")


class KeySet(NamedTuple):
    """A single-column DataFrame of distinct keys, with an upper bound on its size in bytes."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, keys_df: DataFrame, name: str) -> "KeySet":
        """Build a set of trimmed, non-blank keys in column ``name``. Computing the size bound needs no shuffle."""
        if len(keys_df.columns) != 1:
            raise ValueError(f"a key list has one column, not {keys_df.columns}")
        key = column(keys_df.columns[0]).cast("string")
        return cls(
            keys_df.where(~is_blank(key)).select(strip(key).alias(name)).distinct(),
            measure_size_bytes(keys_df),
        )

    def fixed(self) -> "KeySet":
        """Checkpoint the key set and measure its deduplicated size, for reuse across joins."""
        checkpointed_df = checkpoint(self.table)
        return KeySet(checkpointed_df, measure_size_bytes(checkpointed_df))

    def first_records(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return the first row for each key in the set, filtering out unmatched rows before grouping."""
        join_keys = self.table.columns
        return first_per_key(
            lookup(df, self.table, join_keys, "left_semi", self.size),
            join_keys,
            order_by,
        )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: str, unique: bool = False
) -> DataFrame:
    """Return the rows whose ``on`` value appears in the single-column ``keys_df``.

    Keys are trimmed, blank keys are ignored, and duplicate keys never duplicate rows. Set ``unique``
    to skip hot key detection when ``on`` is unique in ``df``.
    """
    distinct_keys_df, size_bytes = KeySet.of(keys_df, on)
    row_keys = df.limit(0) if unique else None
    return lookup(df, distinct_keys_df, [on], "left_semi", size_bytes, row_keys).select(
        *map(quoted, df.columns)
    )


def flag_by_keys(df: DataFrame, keys_df: DataFrame, on: str, flag: str) -> DataFrame:
    """Add a boolean ``flag`` column that marks the rows ``filter_by_keys`` would keep."""
    distinct_keys_df, size_bytes = KeySet.of(keys_df, on)
    joined_df = lookup(
        df, distinct_keys_df.withColumn(flag, F.lit(True)), [on], "left", size_bytes
    )
    return joined_df.select(
        *map(quoted, df.columns), F.isnotnull(quoted(flag)).alias(flag)
    )


def lookup_records(
    df: DataFrame,
    keys_df: DataFrame,
    on: str,
    order_by: Sequence[str],
    require: Sequence[str] = (),
) -> DataFrame:
    """Return the first row for each key in ``keys_df``, ignoring rows with a null or NaN in a ``require`` column."""
    return KeySet.of(keys_df, on).first_records(
        drop_incomplete_rows(df, require), order_by
    )
