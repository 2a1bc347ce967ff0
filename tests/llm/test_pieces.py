import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pricetide.llm import queries
from pricetide.llm.lattice import boundary_states, cut_into_chunks
from pricetide.llm.pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    load_vocabulary,
)
from pricetide.llm.vocabulary import normalised
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_prose,
    read_rows,
    rows_of,
)

FRAGMENTS = [
    " ",
    " " * 17,
    "\n",
    "a",
    "aaaaa",
    "the",
    "tion",
    "=",
    "=" * 15,
    "é",
    "梦",
    "𒀀",
    "▁",
    "<s>",
    "12",
    "\x00",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=25).map("".join),
    st.integers(1, 40),
)
def test_chunked_encoding_matches_full_text_encoding(
    vocabulary, model, text, chunk_size
):
    chunks = list(cut_into_chunks(normalised(text), chunk_size, vocabulary.longest))
    states = boundary_states([chunk.transfer_matrix(vocabulary) for chunk in chunks])
    ids = np.concatenate(
        [
            chunk.backtrace(vocabulary, *chunk_states)
            for chunk, *chunk_states in zip(chunks, states, states[1:])
        ]
    )
    assert ids.tolist() == model.encode(text)


def test_encoding_matches_sentencepiece_and_round_trips(spark, vocabulary, model):
    words = generate_prose(random.Random(1), 50_000)
    rows = [
        (1, " ".join(words)),
        (2, "".join(words[:500])),
        (3, " " * 700),
        *[(4, "=" * 999)] * 2,
        *EDGE_CASE_ROWS,
    ]
    encoded = encode_pieces(documents(spark, rows), vocabulary, chunk_chars=301)
    expected = [(doc_id, text or "", model.encode(text or "")) for doc_id, text in rows]
    assert rows_of(
        decode_pieces(encoded, vocabulary), "doc_id", "text", "ids"
    ) == sort_rows(expected)


def test_decoding_handles_null_special_and_invalid_token_ids(spark, vocabulary, model):
    lead_byte_id = model.piece_to_id("<0xC3>")
    word_ids = model.encode("word")
    rows = [
        (1, None),
        (2, [model.bos_id(), *word_ids, model.eos_id()]),
        (3, [*word_ids, None, 10**6]),
        (4, [lead_byte_id]),
    ]
    decoded = decode_pieces(
        spark.createDataFrame(rows, "n int, ids array<int>"), vocabulary
    )
    assert [row.text for row in decoded.orderBy("n").collect()] == [
        "",
        "word",
        "word ⁇  ⁇ ",
        "�",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_query_matches_sentencepiece(spark, tables, model):
    expected = {
        row["doc_id"]: model.encode(row["text"])
        for row in read_rows(tables / "sf0.01", "documents")
    }
    result = queries.sentence_pieces(spark, str(tables / "sf0.01")).collect()
    assert sorted(result) == [
        (doc_id, len(ids), ids, True) for doc_id, ids in sorted(expected.items())
    ]
