import re

import hypothesis
import numpy as np
import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablesieve.llm.arrays import iter_batch_bounds, merge_spans
from tablesieve.llm.prefix_sums import add_exclusive_prefix_sums
from tablesieve.llm.words import ALPHANUMERIC, NON_SPACE, Words
from tests.llm.corpus import lowercase_ascii

TEXTS = st.lists(st.none() | st.text("aA\x00é. \n ", max_size=40), max_size=6)
WORD_DEFINITIONS = [
    (NON_SPACE, r"[^\x20\x09-\x0D]+"),
    (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
]


@hypothesis.settings(deadline=None)
@hypothesis.given(TEXTS, st.sampled_from(WORD_DEFINITIONS))
def test_words_match_regex_and_hash_consistently_without_collisions(texts, definition):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], definition[0])
    expected = [re.findall(definition[1], lowercase_ascii(text)) for text in texts]
    flat_words = [word.encode() for text in expected for word in text]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spelled(np.arange(len(flat_words))).to_pylist() == flat_words
    assert (
        len(set(zip(flat_words, words.hashes.tolist(), strict=True)))
        == len(set(flat_words))
        == len(set(words.hashes.tolist()))
    )


def test_short_text_yields_one_order_sensitive_shingle():
    hashes, offsets = Words.of(
        pa.array(["a b", "", "b a", "A  b", "a b c d"])
    ).shingles(3)
    assert offsets.tolist() == [0, 1, 1, 2, 3, 5]
    assert hashes[0] == hashes[2] != hashes[1]


def test_batches_respect_size_limit_unless_single_item_exceeds_it():
    assert list(iter_batch_bounds(np.array([2, 3, 9, 0, 1]), 5)) == [
        (0, 2),
        (2, 3),
        (3, 5),
    ]


def test_merges_only_overlapping_spans():
    starts, stops = merge_spans(np.array([5, 0, 1, 9]), np.array([7, 5, 2, 10]))
    assert (starts.tolist(), stops.tolist()) == ([0, 5, 9], [5, 7, 10])


def test_prefix_sums_accumulate_across_range_partitions_and_ties(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(300).select(F.greatest("id", F.lit(200)).alias("value"))
    actual = (
        add_exclusive_prefix_sums(
            df, [F.col("value")], {"place": F.lit(1), "sum": F.col("value")}
        )
        .orderBy("place")
        .collect()
    )
    values = [max(value, 200) for value in range(300)]
    assert list(map(tuple, actual)) == [
        (value, pos, sum(values[:pos])) for pos, value in enumerate(values)
    ]
