import os
from itertools import accumulate

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablesieve.llm import simple8b
from tablesieve.llm.token_store import read_token_store, write_token_store
from tablesieve.llm.tokenizing import TextEncoder
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, prose, table

WORD_LEVEL, BYTE_LEVEL = (
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
TOKEN_IDS = st.integers(0, 32).flatmap(
    lambda bits: st.integers(0, 2**bits - 1)
) | st.just(simple8b.ESCAPE_THRESHOLD)
TOKEN_RUNS = st.lists(
    st.tuples(TOKEN_IDS, st.sampled_from([1, 1, 1, 7, 500])), max_size=30
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(WORD_LEVEL)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TextEncoder(tokenizer.to_str(), by_word=True)


@hypothesis.settings(deadline=None)
@hypothesis.given(TOKEN_RUNS, st.sampled_from([1, 5, 1024]))
def test_simple8b_round_trips_from_first_and_middle_block(runs, block_size):
    ids = np.array([value for value, count in runs for _ in range(count)], np.uint32)
    words, word_offsets, id_offsets = simple8b.encode(ids, block_size)
    for start_block in (0, len(id_offsets) // 2):
        tail = simple8b.PackedBlocks(
            words[word_offsets[start_block] :],
            word_offsets[start_block:],
            id_offsets[start_block:],
        )
        assert simple8b.decode(tail).tolist() == ids[id_offsets[start_block] :].tolist()


def test_selector_and_escape_bit_layout_matches_format():
    assert simple8b.encode(np.zeros(60, np.uint32)).words.tolist() == [
        2 << 60 | 2**60 - 1
    ]
    escaped = simple8b.encode(
        np.array([4, simple8b.ESCAPE_THRESHOLD + 9, 6], np.uint32)
    )
    assert escaped.words.tolist() == [12 << 60 | 9 << 45 | 7 << 30 | 0 << 15 | 5]


@hypothesis.settings(deadline=None, max_examples=300)
@hypothesis.given(
    st.lists(
        st.sampled_from([*"aZs't.,1 \n\x1c\x85 ́ΣİéÉß", "The", "<|endoftext|>"])
        | st.text(max_size=3)
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, fragments):
    text = "".join(fragments)
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_per_word_encoding_rejects_byte_level_tokenizer():
    with pytest.raises(ValueError):
        TextEncoder(Tokenizer.from_file(BYTE_LEVEL).to_str(), by_word=True)


@pytest.mark.parametrize(
    ("file", "by_word"),
    [(WORD_LEVEL, True), (BYTE_LEVEL, False)],
    ids=["words", "bytes"],
)
def test_store_round_trips_all_documents_in_order(
    spark, settings, tmp_path, file, by_word
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = EDGE_CASE_ROWS + [(i * 37 % 101 - 50, prose(i, i)) for i in range(100)]
    store_path = str(tmp_path / "a store")
    write_token_store(
        table(spark, rows), store_path, file, 2, by_word, shard_tokens=1500
    )
    actual = read_token_store(spark, store_path).orderBy("start").collect()

    encode = Tokenizer.from_file(file).encode
    expected = [
        (row[0], [*encode(row[1] or "", add_special_tokens=False).ids, 2])
        for row in rows
    ]
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.ids) for row in actual)
    )
    assert len(list(tmp_path.glob("*/*.s8b"))) > 5 and not list(
        tmp_path.glob("*/*.draft")
    )


def test_empty_store_can_be_read_but_not_overwritten(spark, tmp_path):
    write_token_store(table(spark, []), str(tmp_path), WORD_LEVEL, 2)
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(table(spark, []), str(tmp_path), WORD_LEVEL, 2)


def test_reading_truncated_shard_raises(spark, tmp_path):
    write_token_store(table(spark, [(1, "some words")]), str(tmp_path), WORD_LEVEL, 2)
    (shard,) = tmp_path.glob("*.s8b")
    shard.write_bytes(shard.read_bytes()[:-8])
    with pytest.raises(Exception, match="not a whole token shard"):
        read_token_store(spark, str(tmp_path)).collect()
