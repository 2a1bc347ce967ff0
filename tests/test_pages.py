import pytest

from pricetide.analytics.fetching import fetch_reconciliation, missing_pages
from pricetide.jobs.extract import extract_listings
from pricetide.operators.pages import (
    extract_page_listings,
    plan_pages,
    response_headers,
    search_metadata,
    usable_pages,
)
from pricetide.schemas import SEARCH_METADATA
from pricetide.sinks.snapshots import read_snapshots, write_snapshots
from tests.builders import (
    day,
    entry,
    make_df,
    page,
    response,
    responses,
    result,
    values,
    watchlist,
)

pytestmark = pytest.mark.usefixtures("spark")


def taken(responses_df, strict=False):
    return extract_page_listings(
        usable_pages(response_headers(responses_df)), responses_df, strict
    )


def test_invalid_responses_get_rejection_reason():
    valid_body = page(1, 1)
    # The malformed bodies are synthetic test data.
    cases = [
        (200, valid_body, None),
        (200, f" \n{valid_body}\n", None),
        (200, page(0, 0), None),
        (200, page(1, [result("dear")]), None),
        (None, None, "no_answer"),
        (206, valid_body, "failed_status"),
        (200, None, "malformed_body"),
        (200, "", "malformed_body"),
        (200, valid_body[:-1], "malformed_body"),
        (200, valid_body[:-40], "malformed_body"),
        (200, valid_body + "}", "malformed_body"),
        (200, valid_body + ',"x":1', "malformed_body"),
        (200, valid_body + ',"complete":true}<html>', "malformed_body"),
        (200, valid_body + ',{}],"x":[{}', "malformed_body"),
        (200, f"{valid_body},{valid_body}", "malformed_body"),
        (200, valid_body + valid_body, "malformed_body"),
        (200, valid_body.replace('"', "'"), "malformed_body"),
        (200, f"[{valid_body}]", "malformed_body"),
        (200, "<html></html>", "malformed_body"),
        (200, '{"error": "later"}', "not_a_result_page"),
        (200, page(None, 1), "not_a_result_page"),
        (200, page(1, None), "not_a_result_page"),
    ]
    headers = response_headers(
        responses(*(response(body, status=status) for status, body, _ in cases))
    )
    assert values(headers, "fetch_id", "reason") == [
        (n, case[2]) for n, case in enumerate(cases)
    ]


def test_pagination_in_default_and_strict_modes():
    responses_df = responses(
        response(page(14, 50), search_terms="short"),
        response(page(14, 9), 50, search_terms="short"),
        response(page(50, 50), search_terms="one page"),
        response(page(50, 9), 50, search_terms="one page"),
        response(page(87, 50), search_terms="long"),
        response(page(87, 41), 50, search_terms="long"),
        response(page(87, 5), 100, search_terms="long"),
        response(page(100, 50), search_terms="hole"),
        response(page(100, 50), 50, search_terms="hole", status=500),
        response(page(100, 3), 100, search_terms="hole"),
        response(page(87, 41), 50, search_terms="headless"),
    )

    def count_by_search(strict):
        return dict(
            taken(responses_df, strict).groupBy("search_terms").count().collect()
        )

    assert count_by_search(False) == {
        "short": 14,
        "one page": 50,
        "long": 91,
        "hole": 53,
    }
    assert count_by_search(True) == {
        "short": 14,
        "one page": 50,
        "long": 87,
        "hole": 50,
    }
    report = values(
        fetch_reconciliation(responses_df),
        "search_terms",
        "primary_results",
        "n_taken",
        "n_distinct",
        "n_strict",
    )
    assert report[:3] == [
        ("headless", None, 0, 0, 0),
        ("hole", 100, 53, 50, 50),
        ("long", 87, 91, 50, 87),
    ]


def test_uses_latest_valid_response_and_parses_invalid_fields_as_null():
    responses_df = responses(
        response(page(1, [result(1.0)])),
        response(page(3, [result(2, surprise=[1]), result("dear"), {}])),
        response("{oops"),
    )
    assert values(taken(responses_df), "pos", "price", "title") == [
        (0, 2.0, "Lamp"),
        (1, None, "Lamp"),
        (2, None, None),
    ]


def test_planned_offsets_use_primary_results_as_inclusive_upper_bound():
    result_counts = (0, 50, 51, 100, 119, 1_200_000)
    metadata = [
        {"search_date": day(0), "search_terms": str(n), "primary_results": n}
        for n in result_counts
    ]
    planned_offsets = values(
        plan_pages(make_df(SEARCH_METADATA, metadata)), "search_terms", "page_offset"
    )
    assert planned_offsets == sorted(
        (str(n), offset)
        for n in result_counts
        if n > 50
        for offset in range(50, n + 1, 50)
    )


def test_missing_pages_report_includes_reason():
    responses_df = responses(
        response(page(160, 50)),
        response(None, status=500),
        response("{oops", 50),
        response("{oops", 100),
        response(None, 100, status=None),
    )
    report = missing_pages(
        responses_df, watchlist(entry(), entry("never run"), entry(None))
    )
    assert values(
        report, "search_terms", "page_offset", "n_attempts", "last_status", "reason"
    ) == [
        ("lamp", 50, 1, 200, "bad_body"),
        ("lamp", 100, 2, None, "failed"),
        ("lamp", 150, 0, None, "never_requested"),
        ("never run", 0, 0, None, "never_requested"),
    ]


def test_rerun_overwrites_only_matching_snapshots(warehouse):
    special_char_search = " 1/2 100% ñ 16:9 "
    malformed_response = response("{oops", fetch_id=9)
    initial_df = responses(
        response(page(2, 2)),
        response(page(1, [result(surprise=1)]), search_terms=special_char_search),
        malformed_response,
    )
    extract_listings(initial_df, warehouse)
    extract_listings(
        responses(response(page(0, 0), fetch_id=20), malformed_response), warehouse
    )

    assert values(read_snapshots(warehouse, "selected"), "search_terms", "pos") == [
        (special_char_search, 0)
    ]
    assert values(
        read_snapshots(warehouse, "metadata", day(0), special_char_search), "fetch_id"
    ) == [1]
    assert read_snapshots(warehouse, "metadata", day(1)).isEmpty()
    metadata = warehouse["metadata_snapshots"].read()
    assert values(metadata, "search_terms", "primary_results") == [
        (special_char_search, 1),
        ("lamp", 0),
    ]
    bodies = values(warehouse["raw_snapshots"].read(), "search_terms", "body")
    assert bodies == [
        (special_char_search, page(1, [result(surprise=1)])),
        ("lamp", page(0, 0)),
    ]
    assert values(warehouse["response_quarantine"].read(), "body", "reason") == [
        ("{oops", "malformed_body")
    ]


def test_late_arriving_fetch_does_not_overwrite_newer_snapshots(warehouse):
    newer_df, older_df = (
        responses(response(page(1, [result(n)]), fetch_id=n)) for n in (9, 3)
    )
    for responses_df in newer_df, older_df, newer_df.union(older_df):
        extract_listings(responses_df, warehouse)
        write_snapshots(
            warehouse, "metadata", search_metadata(response_headers(older_df))
        )
        assert [
            values(read_snapshots(warehouse, kind), "fetch_id")
            for kind in ("raw", "metadata")
        ] == [[9], [9]]
        assert values(read_snapshots(warehouse, "selected"), "price") == [9]
