"""Tests for word-level and byte-level substring deduplication against brute-force window counts."""

import random
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm import packing, queries, queries_sql
from pricetide.llm.arrays import mix64
from pricetide.llm.byte_dedup import remove_repeated_bytes
from pricetide.llm.corpus import to_keyed_rows
from pricetide.llm.count_min import CountMin
from pricetide.llm.run_length_index import build_index
from pricetide.llm.spans import find_anchors
from pricetide.llm.text import split_words, to_utf8_bytes
from pricetide.llm.window_dedup import remove_repeated_windows, find_candidate_windows
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_prose,
    read_rows,
    generate_rows_with_duplicates,
    rows_of,
    find_flagged_spans,
)

fast_settings = settings(deadline=None, database=None, max_examples=150)


def flag_repeated_positions(sequences: list, width: int) -> list[list[bool]]:
    counts = Counter(
        sequence[pos : pos + width]
        for sequence in sequences
        for pos in range(len(sequence) - width + 1)
    )
    flags = []
    for sequence in sequences:
        flags.append([False] * len(sequence))
        for pos in range(len(sequence) - width + 1):
            if counts[sequence[pos : pos + width]] > 1:
                flags[-1][pos : pos + width] = [True] * width
    return flags


def without(sequence, flags: list[bool]) -> list:
    return [symbol for symbol, is_flagged in zip(sequence, flags) if not is_flagged]


def expected_words(rows: list[tuple], width: int) -> list[tuple]:
    word_sequences = [tuple((text or "").encode().split()) for _, text in rows]
    return sort_rows(
        (
            row[0],
            b" ".join(without(words, flags)).decode(),
            len(words),
            sum(flags),
            find_flagged_spans(flags),
        )
        for row, words, flags in zip(
            rows, word_sequences, flag_repeated_positions(word_sequences, width)
        )
    )


def expected_bytes(rows: list[tuple], width: int) -> list[tuple]:
    byte_sequences = [(text or "").encode() for _, text in rows]
    return sort_rows(
        (
            row[0],
            bytes(without(text_bytes, flags)),
            len(text_bytes),
            sum(flags),
            find_flagged_spans(flags),
        )
        for row, text_bytes, flags in zip(
            rows, byte_sequences, flag_repeated_positions(byte_sequences, width)
        )
    )


@pytest.mark.parametrize(
    "width, sketch", [(6, CountMin()), (6, CountMin(depth=2, width=8)), (1, CountMin())]
)
def test_removes_repeated_words_regardless_of_sketch_saturation(spark, width, sketch):
    rows = generate_rows_with_duplicates(1)
    result = remove_repeated_windows(documents(spark, rows), width, sketch)
    assert rows_of(
        result, "doc_id", "text", "n_words", "n_removed", "removed"
    ) == expected_words(rows, width)


@pytest.mark.parametrize("tile_bytes", [2**18, 300])
def test_removes_repeated_bytes_regardless_of_tile_size(spark, tile_bytes):
    rows = generate_rows_with_duplicates(2)
    result = remove_repeated_bytes(documents(spark, rows), 40, tile_bytes)
    assert rows_of(
        result, "doc_id", "kept_bytes", "n_bytes", "n_removed", "removed"
    ) == expected_bytes(rows, 40)


def test_window_dedup_handles_multiple_shards_and_batches_per_task(spark, monkeypatch):
    monkeypatch.setattr(packing, "RECORDS_IN_MEMORY", 100)
    monkeypatch.setattr("pricetide.llm.text.BLOCK_SIZE", 500)
    rows = generate_rows_with_duplicates(6)
    result = remove_repeated_windows(documents(spark, rows), 6)
    assert rows_of(
        result, "doc_id", "text", "n_words", "n_removed", "removed"
    ) == expected_words(rows, 6)


def test_detects_repeats_at_end_of_long_text(spark):
    words = generate_prose(random.Random(3), 100_000)
    rows = [(1, " ".join(words + words[500:9000])), (2, " ".join(words[-70:]))]
    docs = documents(spark, rows)
    word_result = rows_of(
        remove_repeated_windows(docs),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
        "removed",
    )
    assert word_result == expected_words(rows, 35)
    byte_result = rows_of(
        remove_repeated_bytes(docs, 100),
        "doc_id",
        "kept_bytes",
        "n_bytes",
        "n_removed",
        "removed",
    )
    assert byte_result == expected_bytes(rows, 100)


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).collect() == []


def test_sketch_excludes_unique_windows_from_candidates(spark):
    rng = random.Random(4)
    texts = [" ".join(generate_prose(rng, 500)) for _ in range(30)]
    candidates = find_candidate_windows(
        to_keyed_rows(documents(spark, [*enumerate(texts), (30, texts[0])])),
        35,
        CountMin(),
    )
    assert {row.id for row in candidates.collect()} == {0, 30}


@fast_settings
@given(
    st.lists(st.lists(st.integers(0, 40), max_size=30), max_size=4), st.integers(1, 64)
)
def test_merged_sketches_never_underestimate(partitions, width):
    sketch = CountMin(width=width)
    counters = sketch.empty()
    true_counts = Counter(value for values in partitions for value in values)
    for values in partitions:
        sketch.merge(
            counters,
            sketch.sketch(
                *np.unique(mix64(np.array(values)), return_counts=True)
            ).ravel(),
        )
    assert (
        sketch.estimate(counters, mix64(np.array(list(true_counts))))
        >= np.minimum(list(true_counts.values()), 2)
    ).all()


@fast_settings
@given(st.lists(st.text("ab", max_size=30), min_size=1, max_size=4), st.integers(1, 8))
def test_each_window_has_one_content_defined_anchor(texts, width):
    anchors, seen = {}, []
    for row, start, stop, _, anchor in zip(
        *find_anchors(to_utf8_bytes(pa.array(texts)), width, (width + 1) // 2)
    ):
        for pos in range(start, stop):
            assert anchors.setdefault(texts[row][pos : pos + width], anchor) == anchor
            seen.append((row, pos))
    assert seen == [
        (row, pos)
        for row, text in enumerate(texts)
        for pos in range(len(text) - width + 1)
    ]


def test_periodic_text_has_one_anchor_with_multiple_occurrences():
    anchors = find_anchors(to_utf8_bytes(pa.array(["abc" * 100_000])), 400, 200)
    assert (anchors.start.tolist(), anchors.stop.tolist()) == (
        [0],
        [300_000 - 399],
    ) and anchors.copies[0] > 1


@fast_settings
@given(
    st.lists(st.none() | st.text("ab\x00é \t\x1f", max_size=90), min_size=1, max_size=6)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = [word for text in texts for word in (text or "").encode().split()]
    hashes = (
        split_words(to_utf8_bytes(pa.array(texts, pa.string())))
        .hashed()
        .symbols.tolist()
    )
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@fast_settings
@given(st.lists(st.integers(1, 3), max_size=60))
def test_matching_statistics_equal_longest_match_at_other_positions(symbols):
    text = [*symbols, 0]
    actual = [
        length
        for _, lengths in build_index(np.array(text)).matching_statistics()
        for length in lengths
    ]
    positions = range(len(text))
    expected = [
        max(
            (len(commonprefix([text[i:], text[j:]])) for j in positions if j != i),
            default=0,
        )
        for i in positions
    ]
    assert actual == expected


def test_run_length_index_size_is_nearly_constant_for_repeated_text():
    text = list(" ".join(generate_prose(random.Random(5), 200)).encode())
    single_index, repeated_index = (
        build_index(np.array(text * copies + [0])) for copies in (1, 50)
    )
    assert len(repeated_index.symbols) <= len(single_index.symbols) + 4
    assert sorted(np.repeat(repeated_index.symbols, repeated_index.lengths)) == sorted(
        text * 50 + [0]
    )


def test_window_query_matches_reference_sql(spark, tables):
    data_dir = str(tables / "sf0.01")
    assert_same_rows(
        queries.window_dedup(spark, data_dir),
        run_sql(queries_sql.WINDOW_DEDUP, data_dir, ["documents"]),
    )


def test_byte_query_matches_brute_force(spark, tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(tables / "sf0.001", "documents")
    ]
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), sha256(kept_bytes).hexdigest())
        for doc_id, kept_bytes, n_bytes, n_removed, spans in expected_bytes(rows, 400)
    ]
    assert any(row[2] for row in expected)
    assert sorted(
        queries.byte_dedup(spark, str(tables / "sf0.001")).collect()
    ) == sorted(expected)
