"""Predefined corpus queries over a directory of Parquet tables, each stored as ``<name>.parquet``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesieve.llm.decontamination import find_contamination
from tablesieve.llm.html_extraction import extract_main_text
from tablesieve.llm.importance import ImportanceModel, resample
from tablesieve.llm.jaccard_join import cluster_near_duplicates
from tablesieve.llm.language_id import LanguageIdentifier
from tablesieve.llm.mixing import MixConfig, plan_mix
from tablesieve.llm.quality_rules import evaluate_documents
from tablesieve.llm.substring_dedup import remove_repeated_passages
from tablesieve.llm.token_store import read_token_store, write_token_store
from tablesieve.llm.url_filter import ALLOW, BLOCK, evaluate_urls, create_rule_table
from tablesieve.operators.joins import lookup
from tablesieve.queries.tables import table_path
from tablesieve.sources.scratch import new_scratch_path

TRAINING_MIX = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and compute its length in code points."""
    texts_df = extract_main_text(load_corpus_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against ``URL_RULES``. URLs that match no rule are allowed."""
    return evaluate_urls(
        load_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 25% ``held_out`` split from training to measure accuracy."""
    docs_df = load_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = LanguageIdentifier.fit(docs_df.where(~is_held_out)).predict(
        docs_df
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "lang_share"
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and verdict, using its source as the host."""
    return evaluate_documents(load_corpus_table(spark, data_dir, "documents")).drop(
        "key"
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and sampling rank, targeting those labelled high-quality and non-toxic.

    The sampling fraction is the fraction of labels marked high-quality, or 1.0 if there are no labels.
    """
    docs_df, labels_df = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    target_ids_df = (
        labels_df.where((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1))
        .select("doc_id")
        .distinct()
    )
    model = ImportanceModel.fit(
        lookup(
            docs_df.select("doc_id", "text"), target_ids_df, ["doc_id"], "left_semi"
        ),
        docs_df,
    )
    sample_fraction = labels_df.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    return resample(docs_df, model, round(sample_fraction * docs_df.count())).drop(
        "key"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(
        load_corpus_table(spark, data_dir, "documents")
    ).drop("key")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence, and report removals per document."""
    return remove_repeated_passages(load_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a SHA-256 digest of the matched item ids."""
    contamination_df = find_contamination(
        *(
            load_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return plan_mix(load_corpus_table(spark, data_dir, "documents"), TRAINING_MIX)


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a token store, then read it back and return each document's offset and checksum."""
    return store_tokens(
        load_corpus_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "tokens"),
    )


def store_tokens(
    docs_df: DataFrame, path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store at ``path`` and return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` from its files.

    ``tokenizer_dir`` must contain ``TOKENIZER_FILE`` and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_store(docs_df, path, tokenizer_file, END_OF_DOCUMENT, by_word=True)
    tokens_df = read_token_store(docs_df.sparkSession, path, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
