import random
from os.path import commonprefix

import pytest

from pricetide.llm import queries
from pricetide.llm.line_dedup import remove_repeated_lines
from pricetide.llm.steps import working_tables
from pricetide.llm.suffix_array import rank_suffixes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    read_rows,
    rows_of,
    find_flagged_spans,
)
from tests.settings import session_settings, force_shuffle_joins


def brute_force_line_dedup(
    rows: list[tuple], min_lines: int = 1, min_chars: int = 50
) -> list[tuple]:
    occurrences, results = {}, {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = (text or "").split("\n")
        line_indices = [i for i, line in enumerate(lines) if line.encode().split()]
        nonblank_lines, flags = [lines[i] for i in line_indices], [False] * len(
            line_indices
        )
        for pos, line in enumerate(nonblank_lines):
            matches = (
                commonprefix([nonblank_lines[pos:], other[start:]])
                for other, start in occurrences.get(line, [])
            )
            longest_match = max(matches, key=len, default=[])
            if (
                len(longest_match) >= min_lines
                or sum(map(len, longest_match)) >= min_chars
            ):
                flags[pos : pos + len(longest_match)] = [True] * len(longest_match)
            occurrences.setdefault(line, []).append((nonblank_lines, pos))
        removed_indices = {
            i
            for start, stop in find_flagged_spans(flags)
            for i in range(line_indices[start], line_indices[stop - 1] + 1)
        }
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(nonblank_lines),
            sum(flags),
            find_flagged_spans(flags),
        )
    return sort_rows(results[row] for row in rows)


def run_line_dedup(docs, **options) -> list[tuple]:
    return rows_of(
        remove_repeated_lines(docs, **options),
        "doc_id",
        "text",
        "n_lines",
        "n_removed",
        "removed",
    )


def test_keeps_first_occurrence_and_min_lines_preserves_isolated_short_lines(spark):
    notice = "All rights reserved by the owners of this made-up site."
    rows = [
        (1, f"a\nb\n}}\n{notice}"),
        (2, "new\na\n\nb\n\nend\n}"),
        (3, f"{notice}\nb\na"),
    ]
    assert run_line_dedup(documents(spark, rows)) == [
        (1, rows[0][1], 4, 0, []),
        (2, "new\n\nend", 5, 3, [(1, 3), (4, 5)]),
        (3, "", 3, 3, [(0, 3)]),
    ]
    assert run_line_dedup(documents(spark, rows), min_lines=2) == [
        (1, rows[0][1], 4, 0, []),
        (2, "new\n\nend\n}", 5, 2, [(1, 3)]),
        (3, "b\na", 3, 1, [(0, 1)]),
    ]


def test_shared_short_line_is_kept_only_in_first_document(spark):
    # Synthetic documents in which the lines adjacent to the shared line are unique.
    rows = [(n, f"opening {n}\nRead more\nending {n}") for n in range(40)]
    deduped_rows = [
        (n, f"opening {n}\nending {n}", 3, 1, [(1, 2)]) for n in range(1, 40)
    ]
    assert run_line_dedup(documents(spark, rows)) == sort_rows(
        [(0, rows[0][1], 3, 0, []), *deduped_rows]
    )


@pytest.mark.parametrize("min_lines, depth", [(1, 16), (4, 4), (7, 16)])
def test_removed_spans_match_brute_force(spark, min_lines, depth):
    rng = random.Random(min_lines)
    lines = ["a", "a", "b", "", " ", "a line of some twenty-five", "c" * 60]
    texts = [
        "\n".join(rng.choices(lines, [9, 9, 9, 2, 1, 3, 1], k=rng.randrange(40)))
        for _ in range(60)
    ]
    texts += [texts[0]] * 30 + [
        "same\n" * 70,
        "\n".join(map(str, [*range(20_000), *range(5_000, 5_050)])),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    # Use many range partitions and tiny Arrow batches so longest common prefix (LCP) intervals cross both boundaries.
    with force_shuffle_joins(spark), session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        result = run_line_dedup(
            documents(spark, rows), min_lines=min_lines, depth=depth
        )
    assert result == brute_force_line_dedup(rows, min_lines)


def test_suffix_ranks_match_lexicographic_order(spark):
    word = [ord(letter) for letter in "mississippi"]
    rows = [(1, 1, start, symbol) for start, symbol in enumerate(word)]
    symbols = spark.createDataFrame(
        rows, "id long, digest long, start int, symbol long"
    )
    with working_tables(spark) as save:
        order = [
            row.start
            for row in rank_suffixes(symbols, 64, save).orderBy("rank").collect()
        ]
    assert order == sorted(range(len(word)), key=lambda start: word[start:])


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(documents(spark, [])) == []


def test_query_matches_brute_force(spark, tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(tables / "sf0.01", "documents")
    ]
    expected = [
        (doc_id, n_lines, n_removed, len(spans), text)
        for doc_id, text, n_lines, n_removed, spans in brute_force_line_dedup(rows)
    ]
    assert sorted(
        queries.line_dedup(spark, str(tables / "sf0.01")).collect()
    ) == sorted(expected)
