"""Tests for explorer search and sorting, checked against plain Python filtering and sorting."""

import pytest

from tests import tables
from venuelens.errors import SetupError
from venuelens.plans.dashboard import cleaning, search
from venuelens.plans.dashboard.explorer import grid_columns
from venuelens.plans.dashboard.filters import apply_filters
from venuelens.plans.dashboard.search import Search, search_pages
from venuelens.sources.tables import read_listings, read_table


def get_filtered_rows(spark, data_dir, listings: list[dict], pages: list[int]):
    filters = [tables.make_saved_filter(page, page_no=page) for page in pages]
    data_dir = tables.write_tables(
        data_dir, listings=listings, dashboard_filters=filters
    )
    priced_df = cleaning.with_prices(
        cleaning.clean_base_listings(read_listings(spark, data_dir))
    )
    return apply_filters(priced_df, read_table(spark, data_dir, "dashboard_filters"))


def test_paginates_shallow_deep_and_missing_pages_in_sort_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(search, "SHALLOW_ROWS", 30)
    df = get_filtered_rows(
        spark, tmp_path, tables.generate_listings(400), pages=[1, 2, 3, 5, 2**31 - 1]
    )
    criteria = Search(
        ["-rating", "restaurant"], at_least={"votes": 5}, at_most={"rating": 4.5}
    )
    actual = search_pages(df, {"asked": criteria}).orderBy("position").collect()

    rows = df.filter("filter_id = 1").select("row_id", *grid_columns()).collect()
    rows = [row for row in rows if row.votes >= 5 and row.rating <= 4.5]
    rows.sort(key=lambda row: (-row.rating, row.restaurant, row.row_id))
    expected = [
        (n // 15 + 1, "asked", n + 1, len(rows), *row) for n, row in enumerate(rows)
    ]
    assert actual == expected[:45] + expected[60:75]


def test_substring_match_is_literal_and_ignores_only_case(spark, tmp_path):
    names = [
        "LE CAF\xc9 100%",
        "le caf\xe9 100%",
        "Cafe 100%",
        "Cafe\u0301 100%",
        "Caf\xe9 1000",
    ]
    listings = [tables.listing(n, name=name) for n, name in enumerate(names)]
    searches = {"cafes": Search(contains={"restaurant": "cAf\xc9 100%"})}
    result_df = search_pages(
        get_filtered_rows(spark, tmp_path, listings, pages=[1]), searches
    )
    assert sorted(row.restaurant for row in result_df.collect()) == names[:2]


def test_rejects_unknown_column():
    with pytest.raises(SetupError, match="phone"):
        Search(["-phone"])
