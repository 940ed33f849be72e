"""Run user-defined Python mappers and reducers on the executors, transferring rows as Arrow batches."""

import inspect
import sys
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, repeat
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablesieve.functions.names import quoted
from tablesieve.sources.scratch import checkpoint

Batches = Iterable[pa.RecordBatch]
Record = dict[str, Any]
CountedRows = Iterator[tuple[tuple, int]]

_OUTPUT_BATCH_ROWS = 10_000

# cloudpickle's pickle-by-value registry is global to the process.
_PICKLING_LOCK = threading.Lock()


@dataclass(frozen=True)
class Group:
    """All rows for one grouping key.

    ``rows`` yields each distinct row once, in no particular order, as a pair of its non-key values and its
    occurrence count. It is a single-pass iterator and is never materialised in memory.
    """

    key: tuple
    rows: CountedRows


@dataclass(frozen=True)
class Slice(Group):
    """A contiguous range of a group's rows, sorted ascending with nulls first, and its offset in the group.

    ``row_count`` and ``filled_counts`` (non-null counts per column) describe the whole group.
    """

    rows_before: int
    row_count: int
    filled_counts: Sequence[int]


Reducer = Callable[[Group], Iterable[tuple]]


def map_batches(
    df: DataFrame,
    fn: Callable[[Batches], Batches],
    schema: StructType | str,
    uses: Sequence[Callable] = (),
) -> DataFrame:
    """Run ``mapInArrow`` with code that is not installed on the executors.

    ``fn`` and the functions in ``uses`` are pickled by value and shipped with the tasks, along with
    anything they reference in their own modules.
    """
    with _PICKLING_LOCK, _pickle_by_value([fn, *uses]):
        return df.mapInArrow(fn, schema)


def map_rows(
    df: DataFrame, fn: Callable[[Record], Iterable[tuple]], schema: StructType | str
) -> DataFrame:
    """Flat-map rows with ``fn``, which takes a row as a dict and returns zero or more tuples matching ``schema``."""
    return map_batches(
        df,
        partial(_run_mapper, fn=fn, schema=_resolve_arrow_schema(schema)),
        schema,
        uses=[fn],
    )


def reduce_groups(
    df: DataFrame, keys: Sequence[str], fn: Reducer, schema: StructType | str
) -> DataFrame:
    """Group by ``keys`` and reduce each ``Group`` with ``fn`` to tuples matching ``schema``.

    Duplicate rows are pre-aggregated across the cluster, so select only the columns that ``fn`` needs. A single
    task reads all distinct rows for a key; for very large or skewed groups, use ``reduce_groups_in_slices``.
    """
    value_cols = [name for name in df.columns if name not in keys]

    def reduce_group(key: tuple, batches: Batches) -> Iterable[tuple]:
        return fn(Group(key, _iter_counted_rows(batches, value_cols)))

    return _apply_per_group(
        _count_duplicates(df).groupBy(*map(quoted, keys)), reduce_group, schema, uses=fn
    )


def reduce_groups_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    summarise: Callable[[Slice], Iterable[tuple]],
    summary_schema: StructType | str,
    merge: Reducer,
    schema: StructType | str,
) -> DataFrame:
    """Reduce each group in two stages, so that large or skewed groups are distributed across the cluster.

    Sorting range-partitions the rows, splitting large groups into slices. ``summarise`` reduces each ``Slice``
    to a few tuples matching ``summary_schema``, which must include the key columns, and ``merge`` combines them.
    """
    key_cols = list(map(quoted, keys))
    value_cols = [name for name in df.columns if name not in keys]
    # Wrap the join key in a struct to make the join null-safe.
    id_cols = {
        "_key": F.struct(*key_cols),
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(
        _count_duplicates(df)
        .orderBy(*key_cols, *map(quoted, value_cols))
        .withColumns(id_cols)
    )

    sums = [
        F.sum("_copies"),
        *(
            F.expr(f"sum(if({quoted(name)} IS NULL, 0, _copies))")
            for name in value_cols
        ),
    ]
    totals = [F.sum(F.get("_sums", index)) for index in range(len(sums))]
    # These window partitions contain only one row per slice of a group.
    key_window = Window.partitionBy("_key")
    offset = totals[0].over(key_window.orderBy("_slice")) - F.get("_sums", 0)
    slices = sorted_df.groupBy("_key", "_slice").agg(F.array(*sums).alias("_sums"))
    slices = slices.withColumn(
        "_counts", F.array(offset, *[total.over(key_window) for total in totals])
    ).drop("_sums")

    def reduce_slice(_: tuple, batches: Batches) -> Iterable[tuple]:
        table = pa.Table.from_batches(batches).sort_by("_serial")
        *key, (rows_before, row_count, *non_null_counts) = (
            table[name][0].as_py() for name in (*keys, "_counts")
        )
        return summarise(
            Slice(
                tuple(key),
                _iter_counted_rows(table.to_batches(), value_cols),
                rows_before,
                row_count,
                non_null_counts,
            )
        )

    grouped = sorted_df.join(slices, ["_key", "_slice"]).groupBy("_key", "_slice")
    return reduce_groups(
        _apply_per_group(grouped, reduce_slice, summary_schema, uses=summarise),
        keys,
        merge,
        schema,
    )


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("_copies"))


def _apply_per_group(
    groups: GroupedData, reducer: Callable, schema: StructType | str, uses: Callable
) -> DataFrame:
    arrow_schema = _resolve_arrow_schema(schema)

    def run_reducer(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from _to_batches(
            reducer(tuple(scalar.as_py() for scalar in key), batches), arrow_schema
        )

    with _PICKLING_LOCK, _pickle_by_value([run_reducer, uses]):
        return groups.applyInArrow(run_reducer, schema)


def _run_mapper(batches: Batches, fn: Callable, schema: pa.Schema) -> Batches:
    return _to_batches(chain.from_iterable(map(fn, _iter_records(batches))), schema)


def _iter_records(batches: Batches) -> Iterator[Record]:
    for batch in batches:
        column_names = batch.column_names
        for row in zip(*map(_to_list, batch.columns), strict=True):
            yield dict(zip(column_names, row, strict=True))


def _iter_counted_rows(batches: Batches, column_names: Sequence[str]) -> CountedRows:
    for batch in batches:
        rows = (
            zip(*[_to_list(batch[name]) for name in column_names], strict=True)
            if column_names
            else repeat(())
        )
        yield from zip(rows, _to_list(batch["_copies"]), strict=False)


def _to_list(values: pa.Array) -> list:
    """Convert an Arrow array to a list, using NumPy when lossless because it is much faster than ``to_pylist``."""
    is_numeric = pa.types.is_integer(values.type) or pa.types.is_floating(values.type)
    if pa.types.is_string(values.type) or (is_numeric and not values.null_count):
        return values.to_numpy(zero_copy_only=False).tolist()
    return values.to_pylist()


def _to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    for chunk in batched(rows, _OUTPUT_BATCH_ROWS):
        columns = zip(zip(*chunk, strict=True), schema.types, strict=True)
        yield pa.record_batch(
            [pa.array(values, dtype) for values, dtype in columns], schema=schema
        )


def _resolve_arrow_schema(schema: StructType | str) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


@contextmanager
def _pickle_by_value(functions: Iterable[Callable]) -> Iterator[None]:
    source_modules = (
        inspect.getmodule(fn.func if isinstance(fn, partial) else fn)
        for fn in functions
    )
    excluded_names = {
        "__main__",
        *sys.stdlib_module_names,
        *cloudpickle.list_registry_pickle_by_value(),
    }
    modules = {
        module
        for module in source_modules
        if module is not None and module.__name__ not in excluded_names
    }
    for module in modules:
        cloudpickle.register_pickle_by_value(module)
    try:
        yield
    finally:
        for module in modules:
            cloudpickle.unregister_pickle_by_value(module)
