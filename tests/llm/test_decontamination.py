import random
import re

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from tablesieve.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, lowercase_ascii, prose, table

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = prose("question", 20)
BENCHMARK = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "Short, item!"),
    (3, None),
    (4, "?"),
    (None, "nameless"),
]
ROWS = [
    (1, f"{prose(1, 380)} {QUESTION}"),
    (2, f"{prose(2, 381)} {QUESTION}"),
    (3, QUESTION.replace(" ", ",\n").replace("a", "A")),
    (4, " ".join(QUESTION.split()[:12])),
    (5, " ".join(QUESTION.split()[12:])),
    (6, "a short item; short items, nameless"),
    (None, QUESTION),
    *EDGE_CASE_ROWS,
]


def brute_force_contamination(text, items, ngram_size=13):
    words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split(text)) for item_id, text in items if split(text)
    ):
        length = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
        }
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + length]) in ngrams
        ):
            hit_positions |= set(range(start, start + length))
            matched_ids |= {str(item_id)} - {"None"}
    return len(words), sorted(hit_positions), sorted(matched_ids)


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


@hypothesis.settings(deadline=None)
@hypothesis.given(st.integers(), st.integers(2, 6), st.integers(1, 13))
def test_index_finds_all_ngram_matches(seed, vocab_size, ngram_size):
    rng = random.Random(seed)
    items, texts = (
        [
            " ".join(rng.choices("abcdef"[:vocab_size], k=rng.randint(0, max_words)))
            for _ in range(5)
        ]
        for max_words in (16, 400)
    )
    index = BenchmarkIndex(
        pa.table({"item_id": list("01234"), "text": items}), ngram_size
    )
    word_counts, hit_positions, matched_ids = index.match(pa.array(texts))
    actual = list(
        zip(
            word_counts.tolist(),
            hit_positions.to_pylist(),
            matched_ids.to_pylist(),
            strict=True,
        )
    )
    assert actual == [
        brute_force_contamination(text, list(enumerate(items)), ngram_size)
        for text in texts
    ]


@pytest.mark.parametrize("block_bytes", [2**20, 300])
def test_find_contamination_matches_brute_force_across_block_sizes(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr("tablesieve.llm.decontamination.BLOCK_BYTES", block_bytes)
    actual = find_contamination(
        table(spark, ROWS), table(spark, BENCHMARK, ITEM_SCHEMA)
    ).collect()
    assert sort_rows(
        (row.doc_id, row.n_words, row.hit_words, row.item_ids) for row in actual
    ) == sort_rows(
        (row[0], *brute_force_contamination(row[1], BENCHMARK)) for row in ROWS
    )
    assert {row.doc_id for row in actual if row.contaminated} == {1, 3, 6, None}


@pytest.mark.parametrize("block_bytes", [2**20, 500])
def test_drop_contaminated_preserves_clean_rows(
    spark, monkeypatch, join_strategy, block_bytes
):
    monkeypatch.setattr("tablesieve.llm.decontamination.BLOCK_BYTES", block_bytes)
    docs_df = table(spark, ROWS)
    clean_rows = drop_contaminated(
        docs_df, table(spark, BENCHMARK, ITEM_SCHEMA)
    ).collect()
    assert sort_rows(clean_rows) == sort_rows(
        row
        for row in docs_df.collect()
        if row.doc_id not in (1, 3, 6) and row.text != QUESTION
    )


def test_find_contamination_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            table(spark, []), table(spark, BENCHMARK, ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert [
        row.n_hit
        for row in find_contamination(
            table(spark, ROWS), table(spark, [], ITEM_SCHEMA)
        ).collect()
    ] == [0] * 20
