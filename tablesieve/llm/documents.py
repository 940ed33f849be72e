"""Shared helpers for corpus operators: building document keys and joining results back to input rows.

Operators read ``doc_id`` and ``text`` and work on their own narrow DataFrames. All other columns are
ignored regardless of name, and operators that filter a corpus pass them through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesieve.operators.joins import lookup, measure_size_bytes
from tablesieve.sources.scratch import stage

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"


def document_key(*extra_columns: Column) -> Column:
    """Build a composite key from the document id and a hash of the text and any ``extra_columns``.

    Keys sort by id, nulls first, and are never null. Rows with a null or shared id but different texts
    therefore get separate results; only duplicate rows share a key.
    """
    digest = F.xxhash64(F.isnull("text"), "text", *extra_columns)
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), digest.alias("digest")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``key`` and ``text`` for every row."""
    return docs.select(document_key().alias("key"), "text")


def select_keyed_rows(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``key`` and the full ``row``, nested in a struct to avoid column name collisions."""
    return docs.select(
        document_key(*extra_columns).alias("key"), F.struct("*").alias("row")
    )


def drop_documents(
    docs: DataFrame, rejected: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Drop the rows whose key appears in the ``key`` column of ``rejected``."""
    rejected_keys = stage(rejected.select("key").distinct())
    return lookup(
        select_keyed_rows(docs, *extra_columns), rejected_keys, ["key"], "left_anti"
    ).select("row.*")


def deduplicate_by_key(df: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Return one row per ``key``. Only rows with duplicate keys are shuffled.

    ``keys`` optionally supplies every row's key from a cheaper query plan.
    """
    duplicate_keys = stage(
        (df if keys is None else keys)
        .groupBy("key")
        .count()
        .where(F.col("count") > 1)
        .select("key")
    )
    size_bytes = measure_size_bytes(duplicate_keys)
    if not size_bytes:
        return df
    unique_rows, duplicate_rows = (
        lookup(df, duplicate_keys, ["key"], how, size_bytes, keys)
        for how in ("left_anti", "left_semi")
    )
    row_struct = F.struct(*df.columns)
    deduplicated = duplicate_rows.groupBy("key").agg(
        F.min_by(row_struct, F.to_json(row_struct)).alias("one")
    )
    return unique_rows.unionByName(deduplicated.select("one.*"))


def deterministic_uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a uniform number in (0, 1) that is stable across retries and reruns."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / 2.0**52
