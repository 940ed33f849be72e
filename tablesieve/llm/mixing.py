"""Mix sources according to target weights, with exact word counts.

Each source gets a word budget, which is first filled with as many full epochs as fit. For the remainder,
its documents are ordered by hash, and a distributed prefix sum of their sizes locates the cutoff where
the budget runs out. Everything runs in the JVM, and only sizes are sorted, not texts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesieve.llm.documents import WHITESPACE_PATTERN, WORD_PATTERN
from tablesieve.llm.prefix_sums import add_exclusive_prefix_sums
from tablesieve.operators.joins import lookup
from tablesieve.sources.scratch import stage


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a mix.

    ``weights`` is either a mapping by source, where missing sources have weight 0, or a sequence assigned
    round-robin to the sources in code point order, nulls last. The mix contains ``volume`` times the corpus
    word count. Each source is capped at ``max_epochs`` epochs; its excess is redistributed to the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )

    def weight(self, source: Column, source_index: Column) -> Column:
        if isinstance(self.weights, Mapping):
            cases = [
                F.when(source.eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            ]
            return F.coalesce(*cases, F.lit(0.0))
        return F.get(
            F.lit([float(weight) for weight in self.weights]),
            (source_index % len(self.weights)).cast("int"),
        )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each input row's ``size`` in words, its source's size and target, and the number of words ``taken``.

    Within a source, ``taken`` sums to the rounded target. Null and empty texts have size 0, and null is treated
    as a regular source. Duplicate rows count as separate documents, and empty input gives empty output.
    The result depends only on the rows and the config, not on row order or partitioning.
    """
    allocations, _ = _allocate_documents(docs, config)
    partial_epoch_words = F.least(F.greatest(F.col("room"), F.lit(0)), F.col("size"))
    words_taken = F.col("epochs") * F.col("size") + partial_epoch_words
    return allocations.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        words_taken.alias("taken"),
        "group.source",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix described by ``plan_mix``, emitting each row with all its columns once per time it is sampled.

    At most one copy per source is truncated to fit the word budget; its ``n_chars`` column, if present, is
    updated to match. Texts without words are dropped. Rows are selected by comparing their sampling hash
    with their source's cutoff, so the corpus is joined only with a table of one row per source.
    """
    allocations, budgets = _allocate_documents(docs, config)
    # The cutoff is the last sampling hash in the partial epoch, with the word budget left for rows with that hash.
    cutoff = F.max(F.struct("draw", "room")).alias("cut")
    cutoffs = (
        allocations.where((F.col("room") > 0) & (F.col("size") > 0))
        .groupBy("group")
        .agg(cutoff)
    )
    cutoffs = stage(budgets.select("group", "epochs").join(cutoffs, "group", "left"))
    candidates = docs.where(F.col("text").rlike(WORD_PATTERN)).select(
        *_order_columns(config), F.struct("*").alias("row")
    )
    candidates = lookup(candidates, cutoffs, ["group"], "inner")

    n_copies = F.col("epochs") + F.when(F.col("draw") < F.col("cut.draw"), 1).otherwise(
        0
    )
    full_copies = candidates.select(
        F.explode(F.array_repeat("row", n_copies.cast("int"))).alias("row")
    )
    return full_copies.union(
        _fill_remaining_budget(candidates.where(F.col("draw") == F.col("cut.draw")))
    ).select("row.*")


def _order_columns(config: MixConfig) -> list[Column]:
    """Return the source, wrapped in a struct as a null-safe join key, and the document's sampling hash."""
    return [
        F.struct(F.col("source").cast("string").alias("source")).alias("group"),
        F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("draw"),
    ]


def _allocate_documents(
    docs: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with the partial-epoch budget left before each (``room``), and the source budgets."""
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast(
        "bigint"
    )
    doc_sizes = stage(
        docs.select("doc_id", *_order_columns(config), word_count.alias("size"))
    )
    source_order = F.col("group.source").asc_nulls_last()
    sources = add_exclusive_prefix_sums(
        doc_sizes.groupBy("group").agg(F.sum("size").alias("source_size")),
        [source_order],
        {"place": F.lit(1), "source_start": F.col("source_size")},
    )
    budgets = _compute_source_budgets(sources, config)
    doc_offsets = add_exclusive_prefix_sums(
        doc_sizes,
        [source_order, F.col("draw"), F.col("doc_id")],
        {"start": F.col("size")},
    )
    remaining_budget = F.col("remainder") - (F.col("start") - F.col("source_start"))
    return (
        lookup(doc_offsets, budgets, ["group"], "inner", row_keys=doc_sizes).withColumn(
            "room", remaining_budget
        ),
        budgets,
    )


def _compute_source_budgets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` and split its rounded budget into full ``epochs`` and a ``remainder``."""
    size = F.col("source_size")
    weight = config.weight(F.col("group.source"), F.col("place"))
    sources = stage(
        sources.withColumns({"weight": weight, "cap": size * config.max_epochs})
    )
    target = F.least(
        F.col("weight") * _words_per_weight(sources, config.volume), F.col("cap")
    )
    budget = F.floor(target + 0.5)
    divisor = F.greatest(size, F.lit(1))
    return sources.select(
        "group",
        "source_size",
        "source_start",
        target.alias("target"),
        F.call_function("div", budget, divisor).alias("epochs"),
        (budget % divisor).alias("remainder"),
    )


def _words_per_weight(sources: DataFrame, volume: float) -> float:
    """Compute the words per unit of weight after redistributing the excess from capped sources."""
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight >= F.col("cap")
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(is_capped, F.col("cap")))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (volume * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _fill_remaining_budget(cutoff_rows: DataFrame) -> DataFrame:
    """Repeat each source's cutoff document to fill the remaining budget exactly, truncating the last copy."""
    row_schema = cutoff_rows.schema["row"].dataType
    cutoff_docs = cutoff_rows.groupBy("group", "cut.room").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    words = F.col("words")
    remaining_budget = F.col("room")
    copies = cutoff_docs.withColumn(
        "words",
        F.regexp_extract_all(
            "row.text", F.lit(rf"\G{WHITESPACE_PATTERN}*{WORD_PATTERN}"), 0
        ),
    ).select(
        "row",
        "words",
        F.explode(F.sequence(remaining_budget, F.lit(1), -F.size(words))).alias("room"),
    )
    text = F.concat_ws("", F.slice(words, 1, remaining_budget.cast("int")))
    truncated_row = F.col("row").withField("text", text)
    if "n_chars" in row_schema.names:
        truncated_row = truncated_row.withField(
            "n_chars", F.length(text).cast(row_schema["n_chars"].dataType)
        )
    return copies.select(
        F.when(remaining_budget < F.size(words), truncated_row)
        .otherwise(F.col("row"))
        .alias("row")
    )
