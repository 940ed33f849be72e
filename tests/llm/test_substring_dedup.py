import random
import tracemalloc
from contextlib import suppress
from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from tablesieve.llm import substring_dedup
from tablesieve.llm.arrays import to_offsets
from tablesieve.llm.compact_windows import compute_band_signatures, find_compact_windows
from tablesieve.llm.substring_dedup import PassageDedupConfig, remove_repeated_passages
from tablesieve.llm.words import Words
from tablesieve.sources import scratch
from tablesieve.sources.readers import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    replace_words,
    prose,
    table,
    split_words,
)


@hypothesis.settings(deadline=None)
@hypothesis.given(
    st.lists(st.lists(st.integers(0, 5), max_size=30), max_size=4), st.integers(1, 8)
)
def test_compact_windows_map_each_subsequence_to_leftmost_minimum_once(texts, width):
    values = np.array(sum(texts, []), np.uint32)
    offsets = to_offsets(np.array(list(map(len, texts)), np.int64))
    windows = zip(*find_compact_windows(values, offsets, width), strict=True)
    actual = [
        (start, min_pos)
        for first, last, min_pos in windows
        for start in range(first, last + 1)
    ]
    starts = [
        start
        for low, high in zip(offsets, offsets[1:], strict=False)
        for start in range(low, high - width + 1)
    ]
    assert actual == [
        (start, start + values[start : start + width].argmin()) for start in starts
    ]


@pytest.mark.parametrize("everything_is_hot", [False, True])
def test_exact_duplicate_removal_matches_brute_force(
    spark, monkeypatch, everything_is_hot
):
    """Texts built from a small phrase pool have many signature collisions but few duplicate passages."""
    if everything_is_hot:
        monkeypatch.setattr("tablesieve.llm.substring_dedup._SAMPLE_SHARE", 1.0)
        monkeypatch.setattr("tablesieve.operators.joins.BROADCAST_BYTES", -1)
    rng = random.Random(0)
    phrases = [prose(seed, 12) for seed in range(40)]
    texts = [" ".join(rng.sample(phrases, rng.randint(1, 40))) for _ in range(60)]
    seen, expected = set(), []
    for words in map(str.split, texts):
        duplicate_positions = set()
        for start in range(len(words) - 19):
            if (passage := tuple(words[start : start + 20])) in seen:
                duplicate_positions |= set(range(start, start + 20))
            seen.add(passage)
        expected.append(
            [word for pos, word in enumerate(words) if pos not in duplicate_positions]
        )

    deduplicated_df = remove_repeated_passages(
        table(spark, list(enumerate(texts))),
        PassageDedupConfig(min_words=20, threshold=1.0),
    )
    assert [row.text.split() for row in sorted(deduplicated_df.collect())] == expected


def test_detects_minimum_length_duplicates_with_one_changed_word(spark):
    """Each copy is one passage with Jaccard similarity 41 / 51. The target recall allows one miss per 1,000 on average."""
    passages = [prose(f"passage {i}", 50) for i in range(1000)]
    rows = list(
        enumerate([*passages, *(replace_words(passage, 25) for passage in passages)])
    )
    n_detected = (
        remove_repeated_passages(table(spark, rows))
        .where("n_removed_words = 50")
        .count()
    )
    assert 997 <= n_detected <= 1000


def test_removes_near_duplicate_passages_and_preserves_other_text(spark):
    passage = prose("passage", 600)
    rows = [
        (1, f"{prose(1, 300)}\n{passage}"),
        (2, replace_words(passage, *range(30, 600, 60)).replace(" edit90 ", " ")),
        (
            3,
            f"{prose(3, 100)}  {prose('passage', 51).replace('a', 'A')}\n{prose(33, 100)}",
        ),
        (4, f"{prose(4, 100)} {prose('passage', 49)} {prose(44, 100)}"),
        (5, replace_words(passage, *range(0, 600, 15))),
        (
            6,
            " ".join(
                f"{prose(100 + i, 40)} {' '.join([f'stutter{i}'] * 6)}"
                for i in range(100)
            ),
        ),
        *EDGE_CASE_ROWS,
    ]
    actual = remove_repeated_passages(table(spark, rows)).collect()
    by_id = {row.doc_id: row for row in actual}
    assert (by_id[1].n_removed_words, by_id[1].n_shared_words > 570) == (0, True)
    assert by_id[2].n_removed_words > 570
    assert (by_id[3].removed, by_id[3].text) == (
        [(100, 151)],
        f"{prose(3, 100)}  {prose(33, 100)}",
    )
    assert by_id[905].text == "same "
    changed_ids = (2, 3, 905)
    assert sort_rows(
        (row.doc_id, row.text) for row in actual if row.doc_id not in changed_ids
    ) == sort_rows(row[:2] for row in rows if row[0] not in changed_ids)
    assert all(
        len(split_words(row.text)) == row.n_words - row.n_removed_words
        for row in actual
    )


def test_fully_removes_duplicates_with_missing_words(spark):
    """The passages start at a range of offsets from the tile boundaries."""
    deletion_cases = [(size, [size // 2]) for size in range(60, 100)] + [
        (470, range(46, 460, 47))
    ]
    rows, expected = [], []
    for i, (size, deleted_positions) in enumerate(deletion_cases):
        passage = prose(f"passage {i}", size)
        copy = [
            word
            for pos, word in enumerate(passage.split())
            if pos not in deleted_positions
        ]
        rows.append(
            (
                2 * i,
                f"{prose(f'before {i}', 170 + 2 * i)} {passage} {prose(f'after {i}', 30)}",
            )
        )
        rows.append(
            (
                2 * i + 1,
                " ".join([prose(f"head {i}", 20), *copy, prose(f"tail {i}", 20)]),
            )
        )
        expected += [([], size), ([(20, 20 + len(copy))], len(copy))]
    actual = sorted(remove_repeated_passages(table(spark, rows)).collect())
    assert [(row.removed, row.n_shared_words) for row in actual] == expected


def test_passage_endpoints_do_not_self_match(spark):
    passage = prose("passage", 50)
    assert (
        remove_repeated_passages(
            table(spark, [(1, f"{passage} {replace_words(passage, 0)}")])
        )
        .first()
        .removed
        == []
    )


def find_near_duplicate_positions(texts: list[str]) -> list[set[int]]:
    """Return each text's duplicate word positions by comparing every passage with all passages in earlier texts."""
    earlier_windows, duplicate_positions = [], []
    for words in map(str.split, texts):
        shingles = [
            " ".join(words[start : start + 5]) for start in range(len(words) - 4)
        ]
        windows = [
            set(shingles[start : start + 46]) for start in range(len(words) - 49)
        ]
        duplicate_positions.append(set())
        for start, window in enumerate(windows):
            endpoints = {shingles[start], shingles[start + 45]}
            if any(
                endpoints <= other and len(window & other) / len(window | other) >= 0.8
                for other in earlier_windows
            ):
                duplicate_positions[-1] |= set(range(start, start + 50))
        earlier_windows += windows
    return duplicate_positions


def has_matching_band(left: str, right: str) -> bool:
    """Return whether two 50-word passages have the same signature in any LSH band."""
    shingles, offsets = Words.of(pa.array([left, right])).ngrams(5)
    bands = (
        compute_band_signatures(shingles, offsets, 46, [2 * band, 2 * band + 1])
        for band in range(PassageDedupConfig().bands)
    )
    return any(signatures[0] == signatures[1] for signatures, _ in bands)


@pytest.mark.parametrize("in_blocks", [False, True])
def test_near_duplicates_containing_frequent_line_match_brute_force(
    spark, monkeypatch, in_blocks
):
    """Each line first appears within unrelated text. The third version of each passage matches only the second."""
    if in_blocks:
        monkeypatch.setattr("tablesieve.llm.substring_dedup._BLOCK_RUNS", 5)
        monkeypatch.setattr("tablesieve.operators.joins.BROADCAST_BYTES", -1)
    texts, lsh_misses = [], []
    for line in (prose(f"line {i}", 40) for i in range(8)):
        texts.append(
            f"{prose(f'before {line}', 30)} {line} {prose(f'after {line}', 30)}"
        )
        for i in range(10):
            passage = f"{line} {prose(f'{i} {line}', 10)}"
            versions = [
                passage,
                replace_words(passage, 44),
                replace_words(passage, 10 + i, 44),
            ]
            lsh_misses += [
                len(texts) + n
                for n in (1, 2)
                if not has_matching_band(versions[n - 1], versions[n])
            ]
            for version in versions:
                texts.append(
                    f"{prose(f'head {len(texts)}', i)} {version} {prose(f'tail {len(texts)}', 3)}"
                )
    expected = find_near_duplicate_positions(texts)
    assert sum(map(len, expected)) == 8 * 10 * 2 * 50
    # The target recall allows about one pair in 1,000 to share no signature. All other pairs must be detected.
    assert len(lsh_misses) <= 1
    expected = [
        set() if i in lsh_misses else positions for i, positions in enumerate(expected)
    ]

    actual = sorted(
        remove_repeated_passages(table(spark, list(enumerate(texts)))).collect()
    )
    assert [
        {pos for span in row.removed for pos in range(*span)} for row in actual
    ] == expected


def test_removes_near_duplicates_with_bounded_shuffle_size(spark, monkeypatch):
    """Edits make some passages in every copy fail to match, so the search over earlier passages also runs."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    original_write = scratch._through_parquet
    shuffle_sizes = {}

    def get_shuffle_file_sizes() -> dict[Path, int]:
        file_sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[path] = path.stat().st_size
        return file_sizes

    def write_and_record_sizes(df, path):
        staged_df = original_write(df, path)
        shuffle_sizes.update(get_shuffle_file_sizes())
        return staged_df

    monkeypatch.setattr(scratch, "_through_parquet", write_and_record_sizes)
    originals = [prose(i, 1000) for i in range(100)]
    texts = [
        *originals,
        *(replace_words(text, *range(50, 1000, 100)) for text in originals),
    ]
    existing_files = get_shuffle_file_sizes()
    docs_df = create_local_dataframe(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    )
    actual = sorted(remove_repeated_passages(docs_df).collect())
    assert [row.n_removed_words for row in actual] == [0] * 100 + [1000] * 100
    assert (
        0
        < sum(
            size for path, size in shuffle_sizes.items() if path not in existing_files
        )
        / len("".join(texts).encode())
        < 8
    )


@pytest.fixture
def searches(monkeypatch) -> list[tuple]:
    """Record the batch function and input rows of each search over earlier passages."""
    original_map_batches = substring_dedup.map_batches
    calls = []

    def record_call(df, batch_fn, schema):
        calls.append((batch_fn, df.toArrow()))
        return original_map_batches(df, batch_fn, schema)

    monkeypatch.setattr(substring_dedup, "map_batches", record_call)
    return calls


def make_repetitive_texts(count: int) -> list[tuple[int, str]]:
    """Build synthetic texts that repeat one bigram. The last two share a single-word substitution."""
    repeated_text = " ".join(["tick", "tock"] * 200)
    bodies = [repeated_text] * (count - 2) + [replace_words(repeated_text, 201)] * 2
    return [
        (i, f"head{i} " * 20 + body + f" tail{i}" * 20) for i, body in enumerate(bodies)
    ]


def test_search_memory_is_bounded_for_repetitive_texts(spark, searches):
    actual = sorted(
        remove_repeated_passages(table(spark, make_repetitive_texts(300))).collect()
    )
    assert [row.removed for row in actual[1:]] == [[(20, 420)]] * 297 + [
        [(20, 221), (222, 420)],
        [(20, 420)],
    ]
    ((search, rows),) = searches
    tracemalloc.start()
    try:
        list(search(rows.to_batches()))
        assert len(rows) >= 300 and tracemalloc.get_traced_memory()[1] < 50 * 2**20
    finally:
        tracemalloc.stop()


def test_tiles_with_many_runs_are_distributed_across_more_blocks(
    spark, monkeypatch, searches
):
    monkeypatch.setattr(substring_dedup, "_BLOCK_RUNS", 100)
    actual = sorted(
        remove_repeated_passages(
            table(spark, [(i, "same " * 300) for i in range(150)])
        ).collect()
    )
    assert [row.n_removed_words for row in actual] == [299] + [300] * 149
    ((_, rows),) = searches
    assert np.unique(rows["group"], return_counts=True)[1].max() < 75


def test_run_deduplication_and_chunking_do_not_change_matches(
    spark, monkeypatch, searches
):
    """The synthetic texts repeat one word with a few random substitutions, so they share most signatures."""
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["la", "di", "da"], [30, 1, 1], k=rng.randint(50, 300)))
        for _ in range(15)
    ]
    remove_repeated_passages(table(spark, list(enumerate(texts * 2))))
    ((search, rows),) = searches

    def collect_matched_positions() -> set[tuple]:
        matches = set()
        for keys, *spans, source_keys, source_starts, source_stops in search(
            rows.to_batches()
        ):
            pairs = list(
                zip(
                    keys.field("doc_id").to_pylist(),
                    source_keys.field("doc_id").to_pylist(),
                    strict=True,
                )
            )
            for side, bounds in enumerate([spans, (source_starts, source_stops)]):
                matches |= {
                    (pair, side, pos)
                    for pair, *span in zip(pairs, *bounds, strict=True)
                    for pos in range(*span)
                }
        return matches

    with monkeypatch.context() as patch:
        patch.setattr(substring_dedup, "_without_twins", lambda runs, *_: runs)
        expected = collect_matched_positions()
    monkeypatch.setattr(substring_dedup, "_INDEXED_RUNS", 64)
    monkeypatch.setattr(substring_dedup, "_UNPACKED_RUNS", 1)
    assert len(expected) > 1000 and collect_matched_positions() == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
