"""Feature vectors for MLlib."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tablesieve.functions.names import is_in_sql, quoted
from tablesieve.ml.indexing import CategoryIndex
from tablesieve.operators.collapsing import INLINE_BYTES
from tablesieve.operators.columns import Roles
from tablesieve.operators.joins import ROW_OVERHEAD_BYTES
from tablesieve.operators.levels import value_counts
from tablesieve.sources.filesystem import Location
from tablesieve.sources.readers import read_parquet
from tablesieve.sources.writers import write_parquet

_SLOT_COLUMN = "_slot_in_block"


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes feature vectors: the unscaled numeric columns, then a one-hot block per categorical column.

    A block has a slot for each level seen in training, ordered by descending frequency and then by value.
    Null and unseen values are encoded as all zeros. ``blocks`` maps each column to its block size. Small
    vocabularies are held ``inline``; high-cardinality ones stay in the ``stored`` index and are joined.
    """

    numeric: Sequence[str]
    blocks: Mapping[str, int]
    inline: Mapping[str, Sequence[str]]
    stored: CategoryIndex | None = None

    @classmethod
    def fit(cls, train: DataFrame, roles: Roles) -> "FeatureEncoder":
        """Learn the categorical levels from the training data."""
        if not roles.categorical:
            return cls(list(roles.numeric), {}, {})
        return cls.from_levels(value_counts(train, roles.categorical), roles)

    @classmethod
    def from_levels(cls, level_counts_df: DataFrame, roles: Roles) -> "FeatureEncoder":
        """Build an encoder from the level counts of the training data."""
        levels_df = level_counts_df.where(F.isnotnull("level_value"))
        # Reference the counts on both sides of the join, so Spark reuses the shuffle instead of counting twice.
        vocab_bytes = F.sum(
            F.when(
                F.col("row_count") > 0,
                F.octet_length("level_value") + ROW_OVERHEAD_BYTES,
            )
        )
        inline_flags_df = levels_df.groupBy("column_name").agg(
            (vocab_bytes <= INLINE_BYTES).alias("is_short")
        )
        # A large vocabulary is reduced to one row here, so at most INLINE_BYTES per column are collected.
        level = F.when(F.col("is_short"), F.struct(-F.col("row_count"), "level_value"))
        vocab_df = (
            levels_df.join(F.broadcast(inline_flags_df), "column_name", "left")
            .select("column_name", level)
            .distinct()
        )
        inline: dict[str, list[str]] = {name: [] for name in roles.categorical}
        for name, level in sorted(vocab_df.collect()):
            if level is None:
                del inline[name]
            else:
                inline[name].append(level.level_value)
        large_vocab_cols = [name for name in roles.categorical if name not in inline]
        stored_index = (
            CategoryIndex.from_levels(
                levels_df.where(is_in_sql("column_name", large_vocab_cols)),
                large_vocab_cols,
            )
            if large_vocab_cols
            else None
        )
        block_sizes = {
            name: len(inline[name]) if name in inline else stored_index.sizes[name]
            for name in roles.categorical
        }
        return cls(list(roles.numeric), block_sizes, inline, stored_index)

    @property
    def size(self) -> int:
        """The length of the feature vector."""
        return len(self.numeric) + sum(self.blocks.values())

    @property
    def slot_columns(self) -> list[str]:
        """The source column of each vector slot."""
        return [
            *self.numeric,
            *(name for name, size in self.blocks.items() for _ in range(size)),
        ]

    @property
    def slot_names(self) -> list[str]:
        """The feature name of each slot, for labelling model weights: a numeric column name or ``column=level``."""
        levels = {
            name: self.inline.get(name) or [""] * size
            for name, size in self.blocks.items()
        }
        if self.stored:
            for row in self.stored.table.where(
                is_in_sql("column_name", self.stored.sizes)
            ).toLocalIterator():
                levels[row.column_name][row.level_index] = row.level_value
        return [
            *self.numeric,
            *(f"{name}={level}" for name in levels for level in levels[name]),
        ]

    def only(self, categorical_cols: Collection[str]) -> "FeatureEncoder":
        """Return an encoder for all numeric columns and only the given categorical columns."""

        def filter_columns(by_column: Mapping) -> dict:
            return {
                name: value
                for name, value in by_column.items()
                if name in categorical_cols
            }

        stored_index = self.stored and replace(
            self.stored, sizes=filter_columns(self.stored.sizes)
        )
        return FeatureEncoder(
            self.numeric,
            filter_columns(self.blocks),
            filter_columns(self.inline),
            stored_index,
        )

    def transform(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add the full sparse feature vector as ``output_col``. Null numeric values become NaN."""
        return self._with_vectors(
            df, _sparse_vector(self.numeric, self.blocks, self.inline, output_col)
        )

    def one_hot_encode(self, df: DataFrame) -> DataFrame:
        """Add a one-hot vector column named ``<column>_one_hot`` for each categorical column."""
        block_sizes = self.blocks.items()
        vectors = [
            _sparse_vector((), {name: size}, self.inline, f"{name}_one_hot")
            for name, size in block_sizes
        ]
        return self._with_vectors(df, *vectors)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory: the layout and small vocabularies as JSON, large vocabularies as Parquet."""
        directory = Location(spark, path)
        if self.stored:
            write_parquet(self.stored.table, (directory / "long_vocabularies").url)
        index_metadata = self.stored and [self.stored.sizes, self.stored.level_bytes]
        (directory / "layout.json").write_json(vars(self) | {"stored": index_metadata})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        """Load an encoder written by ``save``."""
        directory = Location(spark, path)
        layout = (directory / "layout.json").read_json()
        if layout["stored"]:
            layout["stored"] = CategoryIndex(
                read_parquet(spark, (directory / "long_vocabularies").url),
                *layout["stored"],
            )
        return cls(**layout)

    def _with_vectors(self, df: DataFrame, *vectors: Column) -> DataFrame:
        indexed_df = self.stored.transform(df, _SLOT_COLUMN) if self.stored else df
        return indexed_df.select("*", *vectors).drop(
            *indexed_df.columns[len(df.columns) :]
        )


def _sparse_vector(
    numeric_cols: Sequence[str],
    block_sizes: Mapping[str, int],
    inline: Mapping[str, Sequence[str]],
    output_col: str,
) -> Column:
    """Build a sparse vector column using vectorised operations on each Arrow batch.

    MLlib's encoders and assembler convert every row to objects and back, and take three times as long.
    """
    vocabularies = [
        pa.array(inline[name], pa.string()) if name in inline else None
        for name in block_sizes
    ]
    block_offsets = np.cumsum([len(numeric_cols), *block_sizes.values()])
    numeric_count = int(block_offsets[0])
    vector_size = int(block_offsets[-1])
    arrow_type = to_arrow_type(VectorUDT())

    @F.arrow_udf(VectorUDT())
    def assemble(batch: pa.Array) -> pa.Array:
        inputs = batch.flatten()[1:]
        slots = np.empty((len(batch), len(inputs)), np.int32)
        values = np.empty(slots.shape)
        for index, numeric_values in enumerate(inputs[:numeric_count]):
            slots[:, index], values[:, index] = index, numeric_values.to_numpy(
                zero_copy_only=False
            )
        for index, (vocab, (start, stop)) in enumerate(
            zip(vocabularies, pairwise(block_offsets), strict=True), numeric_count
        ):
            level_indices = (
                inputs[index]
                if vocab is None
                else pc.index_in(inputs[index], vocab).fill_null(len(vocab))
            )
            slots[:, index] = start + level_indices.to_numpy()
            values[:, index] = slots[:, index] < stop
        is_nonzero = values != 0
        offsets = np.append(0, is_nonzero.sum(axis=1).cumsum()).astype(np.int32)
        field_arrays = {
            "type": pa.repeat(pa.scalar(0, pa.int8()), len(batch)),
            "size": pa.repeat(pa.scalar(vector_size, pa.int32()), len(batch)),
            "indices": pa.ListArray.from_arrays(
                offsets, slots[is_nonzero], arrow_type["indices"].type
            ),
            "values": pa.ListArray.from_arrays(
                offsets, values[is_nonzero], arrow_type["values"].type
            ),
        }
        return pa.StructArray.from_arrays(
            [field_arrays[field.name] for field in arrow_type], fields=list(arrow_type)
        )

    level_exprs = [
        f"string({quoted(name)})" if name in inline else quoted(name + _SLOT_COLUMN)
        for name in block_sizes
    ]
    # The leading constant keeps the struct from being empty when there are no features.
    input_exprs = [
        "true",
        *(f"double({quoted(name)})" for name in numeric_cols),
        *level_exprs,
    ]
    fields = ", ".join(
        f"{expr} AS cell_{index}" for index, expr in enumerate(input_exprs)
    )
    return assemble(F.expr(f"struct({fields})")).alias(
        output_col, metadata={"ml_attr": {"num_attrs": vector_size}}
    )
