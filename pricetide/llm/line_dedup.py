"""Deduplicate runs of lines, keeping the first occurrence.

Each repeated line is assigned an id, and unique lines act as sequence separators. A suffix array over
these sequences gives the longest previously seen run starting at each line. All such runs are removed,
regardless of length, unless the caller sets a minimum size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    posexplode,
    split,
    xxhash64,
)

from pricetide.llm import spans
from pricetide.llm.arrays import sizes_to_offsets, merge_ranges
from pricetide.llm.corpus import (
    KEY_COLUMNS,
    WORD_PATTERN,
    to_keyed_rows,
    restore_columns,
    with_computed_columns,
)
from pricetide.llm.steps import SaveFn, save_result, working_tables
from pricetide.llm.suffix_array import find_earlier_matches, rank_suffixes
from pricetide.llm.text import strings

_WHITE_SPACE = " \t\n\v\f\r"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 50, depth: int = 16
) -> DataFrame:
    """Remove runs of lines that occurred earlier and have at least ``min_lines`` lines or ``min_chars`` characters.

    By default, only the first occurrence of a line is kept. For source code, ``min_lines=2`` preserves short
    lines such as a closing brace, unless adjacent lines are duplicated with them.

    Occurrences are ordered by document id (nulls last), then by position in the document. Runs are matched
    against the original input. Blank lines are ignored for matching and dropped only inside a removed run.

    Adds ``n_lines``, ``n_removed`` and ``removed`` (the maximal removed ranges), all measured in non-blank
    lines. Null text stays null. Rows with the same id and text count as one document and get the same
    result. ``depth``, the number of lines by which suffixes are sorted, does not affect the result.
    """
    keyed_docs = to_keyed_rows(docs)
    with working_tables(docs.sparkSession) as save:
        suffixes = save(
            rank_suffixes(
                _find_repeated_lines(keyed_docs, save), max(depth, min_lines), save
            )
        )
        matches = save_result(find_earlier_matches(suffixes, save))

    def deduplicate_text(
        text: str, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[str, int, int, list]:
        lines = text.split("\n")
        nonblank_indices = [
            index for index, line in enumerate(lines) if line.strip(_WHITE_SPACE)
        ]
        if not len(starts):
            return text, len(nonblank_indices), 0, []
        char_offsets = sizes_to_offsets(
            [len(lines[index]) for index in nonblank_indices]
        )
        meets_threshold = (stops - starts >= min_lines) | (
            char_offsets[stops] - char_offsets[starts] >= min_chars
        )
        runs = list(
            zip(
                *(
                    bounds.tolist()
                    for bounds in merge_ranges(
                        starts[meets_threshold], stops[meets_threshold]
                    )
                )
            )
        )
        removed_ranges = [
            (nonblank_indices[start], nonblank_indices[stop - 1] + 1)
            for start, stop in runs
        ]
        deduplicated_text = "\n".join(
            line for gap in spans.gaps(removed_ranges) for line in lines[gap]
        )
        return (
            deduplicated_text,
            len(nonblank_indices),
            sum(stop - start for start, stop in runs),
            runs,
        )

    def deduplicate_batch(batch: pa.RecordBatch) -> dict:
        row_indices, starts, stops = spans.flatten_spans(batch)
        splits = np.searchsorted(row_indices, np.arange(1, len(batch)))
        texts, *stats = zip(
            *map(
                deduplicate_text,
                strings(batch["text"]),
                np.split(starts, splits),
                np.split(stops, splits),
            )
        )
        texts = [
            text if is_not_null else None
            for text, is_not_null in zip(texts, batch["text"].is_valid().to_pylist())
        ]
        return dict(zip(("text", "n_lines", "n_removed", "removed"), (texts, *stats)))

    schema = (
        f"text string, n_lines long, n_removed long, removed {spans.SPAN_LIST_TYPE}"
    )
    result = with_computed_columns(
        spans.with_spans(keyed_docs, matches), deduplicate_batch, schema, ["rest"]
    )
    return restore_columns(result, docs, "n_lines", "n_removed", "removed")


def _find_repeated_lines(keyed_docs: DataFrame, save: SaveFn) -> DataFrame:
    """Return the position and ``symbol`` of each repeated line, comparing lines by a 128-bit fingerprint."""
    nonblank_lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    fingerprint = {"high": xxhash64("line"), "low": xxhash64(lit(1), "line")}
    lines = save(
        keyed_docs.select(
            *KEY_COLUMNS, posexplode(nonblank_lines).alias("start", "line")
        )
        .withColumns(fingerprint)
        .drop("line")
    )
    repeated = lines.groupBy(*fingerprint).count().filter("count > 1")
    symbols = save(
        repeated.select(*fingerprint, monotonically_increasing_id().alias("symbol"))
    )
    return (
        lines.join(symbols, list(fingerprint))
        .select(*KEY_COLUMNS, "start", "symbol")
        .repartition(*KEY_COLUMNS)
        .distinct()
    )
