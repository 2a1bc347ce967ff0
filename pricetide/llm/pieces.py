"""Encode and decode SentencePiece token ids, distributing long documents across tasks.

Long documents are split into chunks, which are repartitioned and reduced to small transfer matrices. A
scan over each document's matrices resolves the state at every chunk boundary, and each chunk then
backtraces its tokens independently. Single-chunk documents are encoded without a shuffle. The ids are
identical to those from encoding the whole text at once.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    flatten,
    length,
    lit,
    sort_array,
    struct,
)

from pricetide.llm.arrays import sizes_to_offsets
from pricetide.llm.corpus import (
    KEY_COLUMNS,
    to_keyed_rows,
    pack_other_columns,
    restore_columns,
    with_computed_columns,
)
from pricetide.llm.lattice import Chunk, boundary_states, cut_into_chunks
from pricetide.llm.steps import save_result
from pricetide.llm.text import Sequences, blocks, strings
from pricetide.llm.vocabulary import Vocabulary, normalised

DEFAULT_MODEL = "piece_bpe_32k.model"


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load and validate the model at ``path``, defaulting to ``DEFAULT_MODEL`` under ``$TOKENIZER_DIR``."""
    vocabulary = Vocabulary(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )
    vocabulary.require_supported()
    return vocabulary


def encode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int = 16_384
) -> DataFrame:
    """Replace ``text`` with token ``ids``, empty for null or empty text. ``chunk_chars`` does not affect the result."""
    keyed_df = to_keyed_rows(docs)
    is_long = coalesce(length("text") >= chunk_chars, lit(False))

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids = vocabulary.encode_words(list(map(normalised, strings(batch["text"]))))
        return {"ids": pa.ListArray.from_arrays(ids.bounds, ids.symbols)}

    short_encoded_df = with_computed_columns(
        keyed_df.filter(~is_long).select("text", "rest"),
        encode_batch,
        "ids array<int>",
        ["rest"],
    )
    long_df = keyed_df.filter(is_long)
    long_encoded_df = long_df.drop("text").join(
        _encode_in_chunks(long_df.drop("rest"), vocabulary, chunk_chars), KEY_COLUMNS
    )
    return restore_columns(
        short_encoded_df.unionByName(long_encoded_df.drop(*KEY_COLUMNS)),
        docs.drop("text"),
        "ids",
    )


def decode_pieces(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column.

    Text round-trips, except that null becomes empty and U+2581, the SentencePiece whitespace marker, becomes
    a space. Null and out-of-vocabulary ids decode to the unknown token, and invalid UTF-8 bytes to U+FFFD.
    """

    def decode_batch(batch: pa.RecordBatch) -> dict:
        offsets = sizes_to_offsets(
            pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        )
        return {
            "text": vocabulary.decode(
                Sequences(batch["ids"].flatten().fill_null(-1).to_numpy(), offsets)
            )
        }

    ids_df = encoded_df.select("ids", pack_other_columns(encoded_df, "ids", "text"))
    return restore_columns(
        with_computed_columns(
            ids_df, decode_batch, "text string", ids_df.columns, sized_by="ids"
        ),
        encoded_df,
        "ids",
        "text",
    )


def _encode_in_chunks(
    keyed_df: DataFrame, vocabulary: Vocabulary, chunk_chars: int
) -> DataFrame:
    def split_documents(batches):
        for batch in blocks(batches):
            chunks = [
                {**key, "number": chunk_index, **chunk._asdict()}
                for key, text in zip(
                    batch.select(KEY_COLUMNS).to_pylist(), strings(batch["text"])
                )
                for chunk_index, chunk in enumerate(
                    cut_into_chunks(normalised(text), chunk_chars, vocabulary.longest)
                )
            ]
            yield pa.RecordBatch.from_pylist(chunks)

    def to_chunks(batch: pa.RecordBatch) -> list[Chunk]:
        return [Chunk(**fields) for fields in batch.select(Chunk._fields).to_pylist()]

    def compute_matrices(batch: pa.RecordBatch) -> dict:
        return {
            "matrix": [
                chunk.transfer_matrix(vocabulary).tolist() for chunk in to_chunks(batch)
            ]
        }

    def resolve_boundary_states(batch: pa.RecordBatch) -> dict:
        return {
            "states": [
                boundary_states(list(map(np.array, matrices)))
                for matrices in batch["matrices"].to_pylist()
            ]
        }

    def backtrace_chunks(batch: pa.RecordBatch) -> dict:
        chunks_with_states = zip(
            to_chunks(batch), batch["entry"].to_pylist(), batch["exit"].to_pylist()
        )
        return {
            "ids": [
                chunk.backtrace(vocabulary, *states)
                for chunk, *states in chunks_with_states
            ]
        }

    def collect_in_order(col_name: str):
        return sort_array(collect_list(struct("number", col_name)))[col_name]

    chunk_key = [*KEY_COLUMNS, "number"]
    chunks_df = keyed_df.mapInArrow(
        split_documents,
        "id long, digest long, number long, context string, start long, stop long",
    )
    chunks_df = chunks_df.repartition(*chunk_key).dropDuplicates(chunk_key)
    chunks_df = with_computed_columns(
        chunks_df,
        compute_matrices,
        "matrix array<array<double>>",
        chunks_df.columns,
        "context",
    )
    chunks_df = save_result(chunks_df)

    matrices_df = chunks_df.groupBy(KEY_COLUMNS).agg(
        collect_in_order("matrix").alias("matrices")
    )
    states_df = with_computed_columns(
        matrices_df,
        resolve_boundary_states,
        "states array<int>",
        KEY_COLUMNS,
        "matrices",
    ).selectExpr(
        *KEY_COLUMNS,
        "inline(transform(sequence(0, size(states) - 2),"
        " n -> struct(n AS number, states[n] AS entry, states[n + 1] AS exit)))",
    )
    encoded_df = with_computed_columns(
        chunks_df.drop("matrix").join(states_df, chunk_key),
        backtrace_chunks,
        "ids array<int>",
        chunk_key,
        "context",
    )
    return encoded_df.groupBy(KEY_COLUMNS).agg(
        flatten(collect_in_order("ids")).alias("ids")
    )
