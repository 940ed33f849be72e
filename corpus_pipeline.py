"""Pipeline that turns crawled documents into token shards for training.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages
except the last preserve the document schema. The first stage drops null or empty text, and the second
drops duplicate rows. Every stage accepts an empty DataFrame.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tablesieve.llm.decontamination import drop_contaminated
from tablesieve.llm.jaccard_join import drop_near_duplicates
from tablesieve.llm.mixing import mix_documents
from tablesieve.llm.quality_rules import drop_low_quality
from tablesieve.llm.queries import TRAINING_MIX, load_corpus_table, store_tokens
from tablesieve.sources.scratch import new_scratch_path, stage, staging


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to meet each source's word budget in the training mix."""
    return mix_documents(docs, TRAINING_MIX)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write a token store and return each document's location and checksum."""
    return store_tokens(docs, store or new_scratch_path(spark, "tokens"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_shards", write_tokens),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each intermediate result is materialized as Parquet and retained until the next stage finishes.
    The token store is written to ``store``, or by default to a scratch path removed when the application ends.
    """
    docs = load_corpus_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_output) = STAGES
    with ExitStack() as staging_stack:
        for _, transform in transform_stages:
            with staging_stack.pop_all():
                materialize = staging_stack.enter_context(staging(spark))
                docs = materialize(transform(spark, docs, sf_dir))
        return stage(write_output(spark, docs, sf_dir, store))
