import json

import pytest
from pricetide.schemas import ARCHIVE_FILE
from pricetide.sources.watchlist import read_watchlist
from tests.builders import entry, make_df, product, result, values, watchlist

pytestmark = pytest.mark.usefixtures("spark")

# The truncated and misnamed files are synthetic test cases.
FILES = {
    "2025-03-03 lamp.M.json": '{"paging": {"primary_results": 3}}',
    "2025-03-03 lamp.P.json": json.dumps([result(5)]),
    "2025-03-03 lamp.PS.json": json.dumps(
        [{"price": 5, "condition": c} for c in ("new", "new", "used", None)]
    ),
    "2025-03-03 lamp.PF.json": '{"price": {"9": 1, "2": 6.5, "0": 5}, "id": {"0": "a", "2": null}}',
    "2025-03-04 2.5 l ñ+ 100% 16:9.PS.json": '[\n{"title": "\\u00f1", "attributes": {"a": null}}\n]',
    "2025-03-05 cut.PS.json": '[{"id": "a"}, {"id": "b"',
    "2025-03-05 cut.PF.json": '{"id": {"0": "a"}',
    "2025-03-06 shape.PS.json": '{"id": "a"}',
    "2025-03-06 shape.PF.json": "{}",
    "2025-02-30 lamp.PS.json": '[{"id": "a"}]',
    "2025-03-03 lamp.PS.json.bak": '[{"id": "a"}]',
}


def make_archive_df(contents):
    return make_df(
        ARCHIVE_FILE,
        ({"file_name": name, "content": text} for name, text in contents.items()),
    )


def test_watchlist_preserves_text_and_assigns_entry_ids_by_position(spark, tmp_path):
    text = '\ufeff[\n {"searchTerms": "baño ", "keywords": ["par ", null], "category": "c", "name": "n"},\n {}\n]'
    (tmp_path / "a list.json").write_text(text, encoding="utf-8")
    (tmp_path / "b list.json").write_text('[{"searchTerms": "more"}]', encoding="utf-8")

    assert values(read_watchlist(spark, f"{tmp_path}/a list.json"), "*") == [
        (1, "baño ", ["par ", None], "c", "n"),
        (2, None, None, None, None),
    ]
    sorted_entries = values(
        read_watchlist(spark, str(tmp_path)), "entry_id", "search_terms"
    )
    assert [terms for _, terms in sorted_entries] == ["baño ", None, "more"]


@pytest.mark.parametrize(
    "text",
    ['[{"searchTerms": "a"},]', '{"searchTerms": "a"}', '[{"keywords": "pack"}]'],
)
def test_malformed_watchlist_raises(spark, tmp_path, text):
    (tmp_path / "list.json").write_text(text)
    with pytest.raises(Exception, match="Not a JSON array of watchlist entries"):
        read_watchlist(spark, f"{tmp_path}/list.json").collect()


def test_empty_watchlist_file_raises(spark, tmp_path):
    (tmp_path / "list.json").touch()
    with pytest.raises(ValueError, match="is empty"):
        read_watchlist(spark, f"{tmp_path}/list.json")
