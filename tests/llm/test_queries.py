"""Tests for the built-in queries and the corpus pipeline on the shared test tables."""

import html
import os
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tablesieve.llm import queries, queries_sql
from tablesieve.llm.token_store import read_token_store
from tablesieve.sources.scratch import stage
from tests.helpers import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    replace_words,
    prose,
    table,
    split_words,
)


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    return lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", ["benchmark_contamination", "url_verdicts"])
def test_query_matches_reference_sql(spark, small_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, small_dir),
        getattr(queries_sql, name.upper()),
        small_dir,
    )


def test_shard_checksums_match_tokenizer_output(spark, tiny_dir, encode):
    expected, start = [], 0
    for row in (
        read_pandas_table(tiny_dir, "documents").sort_values("doc_id").itertuples()
    ):
        ids = np.array(encode(row.text), "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sort_rows(queries.token_shards(spark, tiny_dir).collect()) == sort_rows(
        expected
    )


def test_identifies_languages_of_held_out_documents(spark, small_dir):
    predictions = (
        queries.document_languages(spark, small_dir)
        .toPandas()
        .merge(read_pandas_table(small_dir, "documents"))
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() >= 0.97


def test_importance_sampling_selects_high_quality_held_out_documents(
    spark, large_dir, tmp_path
):
    labels = read_pandas_table(large_dir, "labels")
    labels[::2].to_parquet(tmp_path / "labels.parquet", index=False)
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")
    held_out = (
        queries.importance_sample(spark, str(tmp_path)).toPandas().merge(labels[1::2])
    )
    selection_rates = held_out.groupby("quality").selected.mean()
    assert selection_rates[1] >= 0.9 and selection_rates[0] <= 0.4


def test_quality_rules_agree_with_labels(spark, small_dir):
    evaluated = (
        queries.host_quality_rules(spark, small_dir)
        .toPandas()
        .merge(read_pandas_table(small_dir, "labels"))
    )
    assert evaluated[(evaluated.quality == 1) & ~evaluated.base_failed].kept.all()
    assert evaluated[evaluated.quality == 0].kept.mean() < 0.15


def test_main_texts_match_article_elements(spark, large_dir):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_pandas_table(large_dir, "pages").itertuples()
    expected = [
        (row.page_id, row.url, text := extract_article(row.html), len(text))
        for row in pages
    ]
    assert sort_rows(queries.main_texts(spark, large_dir).collect()) == sort_rows(
        expected
    )


class TestPipeline:
    QUESTION = prose("question", 20)
    ROWS = [
        (1, prose(1, 200), "en", "small"),
        (2, replace_words(prose(1, 200), 100), "en", "big"),
        (3, f"{prose(3, 100)} {QUESTION}", "en", "big"),
        (4, prose(4, 100).replace(" ", "### "), "en", "small"),
        *EDGE_CASE_ROWS,
    ]

    @pytest.fixture
    def folder(self, spark, tmp_path):
        table(spark, [(1, self.QUESTION)], "item_id bigint, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    def test_applies_every_stage(self, spark, folder, encode, monkeypatch):
        stage_inputs = []

        def capture_inputs(stage_fn):
            def run_stage(spark, docs_df, *args):
                stage_inputs.append(docs_df.collect())
                return stage_fn(spark, docs_df, *args)

            return run_stage

        docs_df = stage(table(spark, self.ROWS))
        docs_df.write.parquet(f"{folder}/documents.parquet")
        stages = [
            (name, capture_inputs(stage_fn))
            for name, stage_fn in corpus_pipeline.STAGES
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        result = corpus_pipeline.run_pipeline(
            spark, folder, f"{folder}/tokens"
        ).collect()

        _, filtered, deduplicated, decontaminated, mixed = stage_inputs
        assert [
            sorted(row.doc_id or 0 for row in rows)
            for rows in (filtered, deduplicated, decontaminated)
        ] == [
            [0, 0, 1, 2, 3, 904, 907, 907, 908],
            [0, 0, 1, 3, 904, 907, 908],
            [0, 0, 1, 904, 907, 908],
        ]
        assert (
            set(decontaminated) <= set(docs_df.collect())
            and list(mixed[0].asDict()) == docs_df.columns
        )
        assert sum(len(split_words(row.text)) for row in mixed) == 1.5 * sum(
            len(split_words(row.text)) for row in decontaminated
        )
        stored = (
            read_token_store(spark, f"{folder}/tokens")
            .select("doc_id", "ids")
            .collect()
        )
        assert sort_rows(stored) == sort_rows(
            (row.doc_id, encode(row.text)) for row in mixed
        ) and len(result) == len(mixed)

    def test_empty_input_returns_no_rows(self, spark, folder):
        table(spark, []).write.parquet(f"{folder}/documents.parquet")
        assert corpus_pipeline.run_pipeline(spark, folder).collect() == []
