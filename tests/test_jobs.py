"""Tests for batch job outputs after an initial run, a rerun and a failure."""

import csv
import random
from pathlib import Path

import pytest

from tests import tables
from tests.comparing import assert_matches_sql, assert_same_rows
from venuelens.errors import EmptyInputError, MissingInputError, SetupError
from venuelens.plans.business import duckdb_sql as business_sql
from venuelens.plans.business.jobs import run_report_pack
from venuelens.plans.dashboard import duckdb_sql as dashboard_sql
from venuelens.plans.dashboard import jobs as dashboard
from venuelens.plans.dashboard import queries as dashboard_queries
from venuelens.plans.dashboard import views
from venuelens.plans.dashboard.filters import apply_filters, filter_settings
from venuelens.plans.exploration import jobs as exploration
from venuelens.plans.ingestion.jobs import run_full_refresh, run_named_import
from venuelens.plans.labs import duckdb_sql as labs_sql
from venuelens.plans.labs.jobs import run_sales_analysis
from venuelens.plans.quality.jobs import run_retention_audit
from venuelens.sources.listings import ListingSource
from venuelens.sources.publishing import get_current_version, read_published
from venuelens.sources.schemas import LISTING_COLUMNS
from venuelens.sources.tables import read_table

# Maps each materialized view to its reference SQL.
VIEW_SQL = {
    "controls/options": dashboard_sql.DASHBOARD_FILTER_OPTIONS,
    "overview/kpis": dashboard_sql.DASHBOARD_EXECUTIVE_KPIS,
    "overview/leading_localities": dashboard_sql.DASHBOARD_LEADING_LOCALITIES,
    "overview/rating_histogram": dashboard_sql.DASHBOARD_RATING_HISTOGRAM_BY_FILTER,
    "localities/hubs": dashboard_sql.DASHBOARD_LOCALITY_HUBS,
    "cuisines/supply": dashboard_sql.DASHBOARD_CUISINE_SUPPLY,
    "reliability/points": dashboard_sql.DASHBOARD_RELIABILITY_POINTS,
    "reliability/booking_spread": dashboard_sql.DASHBOARD_BOOKING_RATING_SPREAD,
    "pricing/segments": dashboard_sql.DASHBOARD_PRICING_SEGMENTS,
    "ranking/bayesian": dashboard_sql.DASHBOARD_BAYESIAN_RANKING_BY_FILTER,
    "explorer/page": dashboard_sql.DASHBOARD_EXPLORER_PAGE,
    "explorer/grid": dashboard_sql.DASHBOARD_EXPLORER_PREVIEW,
    "comparison/outlets": dashboard_sql.COMPARE_OUTLETS_WITHIN_FILTERS,
}


def write_export(folder: Path, listings: list[dict], name: str = "listings.csv") -> str:
    (folder / name).write_bytes(tables.csv_text(listings).encode())
    return str(folder / name)


def test_full_refresh_overwrites_previous_load(spark, tmp_path):
    output = str(tmp_path / "imported")
    run_full_refresh(
        spark, write_export(tmp_path, [tables.listing(1)], "old.csv"), output
    )
    new_listings = [tables.listing(2), tables.listing(3, votes="many", rate="x" * 21)]
    published = run_full_refresh(
        spark, write_export(tmp_path, new_listings, "new.csv"), output
    )

    snapshot_df = ListingSource(table=output).load(spark).snapshot(["name"])
    assert [row.name for row in snapshot_df.collect()] == ["Outlet 2"]
    (rejected,) = published["quarantine"].collect()
    assert (rejected.record_no, rejected.reasons) == (2, ["rate_length", "votes_type"])
    assert "Outlet 3" in rejected.record


def test_named_table_exposes_latest_import_to_sql(spark, tmp_path):
    output = str(tmp_path / "it's imported")
    statement = "SELECT name, votes FROM latest_listings"
    for listings in (
        [tables.listing(1)],
        [],
        [tables.listing(2), tables.listing(3, votes="many")],
    ):
        run_named_import(
            spark, write_export(tmp_path, listings), "latest_listings", output
        )
        assert spark.sql(statement).collect() == [
            (row["name"], 10) for row in listings[:1]
        ]
    schema = spark.table("latest_listings").schema
    assert "varchar(20)" in schema["rate"].metadata.values()
    assert schema["votes"].dataType.simpleString() == "int"


def test_named_import_does_not_overwrite_unrelated_table(spark, tmp_path):
    spark.range(1).write.saveAsTable("someone_elses")
    with pytest.raises(SetupError):
        run_named_import(
            spark, write_export(tmp_path, []), "someone_elses", str(tmp_path / "output")
        )
    assert spark.table("someone_elses").count() == 1


def test_reports_from_shared_aggregates_match_reference_sql(spark, odd_dir, tmp_path):
    published = run_report_pack(spark, ListingSource.in_folder(odd_dir), str(tmp_path))
    for name, report_df in published.items():
        assert_matches_sql(report_df, getattr(business_sql, name.upper()), odd_dir)


def test_sales_job_publishes_all_tables(spark, odd_dir, tmp_path):
    run_sales_analysis(
        spark, read_table(spark, odd_dir, "sales_records"), str(tmp_path)
    )
    expected = {
        "regional_summary": labs_sql.REGIONAL_SALES_SUMMARY,
        "high_revenue_records": labs_sql.HIGH_REVENUE_SALES,
        "category_revenue": labs_sql.CATEGORY_REVENUE,
        "units_revenue_points": labs_sql.SALES_UNITS_REVENUE_POINTS,
    }
    for name, sql in expected.items():
        assert_matches_sql(read_published(spark, str(tmp_path), name), sql, odd_dir)


def test_comparison_uses_first_listing_per_name_within_each_filter(spark, tmp_path):
    outlets = [
        ("Chain", "Harbour"),
        ("Chain", "Hill"),
        ("Solo", "Hill"),
        ("Bistro", "Harbour"),
    ]
    data_dir = tables.write_tables(
        tmp_path,
        listings=[
            tables.listing(n, name=name, location=loc)
            for n, (name, loc) in enumerate(outlets)
        ],
        dashboard_filters=[
            tables.make_saved_filter(1),
            tables.make_saved_filter(2, locations=["Hill"]),
        ],
        comparison_requests=[{"request_id": 7, "outlet_names": ["Solo", "Chain"]}],
    )
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("dashboard_filters", "comparison_requests")
    )
    source = ListingSource.in_folder(data_dir)
    output = str(tmp_path / "views")
    published = dashboard.run_views_refresh(spark, source, *inputs, output)
    assert sorted(row[:5] for row in published["comparison/outlets"].collect()) == [
        (1, 7, "Chain", 2, "Harbour"),
        (1, 7, "Solo", 3, "Hill"),
        (2, 7, "Chain", 1, "Hill"),
        (2, 7, "Solo", 2, "Hill"),
    ]
    choices = sorted(row[:2] for row in published["comparison/choices"].collect())
    assert choices == [
        (1, "Bistro"),
        (1, "Chain"),
        (1, "Solo"),
        (2, "Chain"),
        (2, "Solo"),
    ]


def test_report_pack_publishes_all_reports_and_overwrites_on_rerun(
    spark, odd_dir, empty_dir, tmp_path
):
    for data_dir in (odd_dir, empty_dir):
        published = run_report_pack(
            spark, ListingSource.in_folder(data_dir), str(tmp_path)
        )
    version_dir = Path(get_current_version(spark, str(tmp_path)))
    assert len(published) == 19
    assert {entry.name for entry in version_dir.iterdir() if entry.is_dir()} == set(
        published
    )
    assert read_published(spark, str(tmp_path), "market_leaders").isEmpty()


@pytest.mark.parametrize(
    ("job", "outputs"),
    [
        (exploration.run_delivery_analysis, 7),
        (exploration.run_price_segmentation, 8),
        (exploration.run_operating_models, 8),
        (dashboard.run_clean_table, 1),
        (dashboard.run_measures, 2),
    ],
)
def test_job_results_match_for_csv_and_table_sources(spark, tmp_path, job, outputs):
    listings = tables.generate_listings(120)
    tables.append_part_file(tmp_path, "listings", listings)
    from_table = job(spark, ListingSource.in_folder(str(tmp_path)), str(tmp_path / "a"))
    from_csv = job(
        spark,
        ListingSource(exports=write_export(tmp_path, listings)),
        str(tmp_path / "b"),
    )
    assert len(from_table) == outputs
    for name in from_table:
        expected = from_table[name].drop("row_id", "source").collect()
        assert expected, name
        assert_same_rows(from_csv[name].drop("row_id", "source").collect(), expected)


def test_empty_or_missing_input_does_not_overwrite_clean_table(
    spark, odd_dir, tmp_path
):
    output = str(tmp_path / "clean")
    dashboard.run_clean_table(spark, ListingSource.in_folder(odd_dir), output)
    last_good_version = get_current_version(spark, output)
    null_name_source = ListingSource(
        exports=write_export(tmp_path, [tables.listing(1, name=None)])
    )
    with pytest.raises(EmptyInputError):
        dashboard.run_clean_table(spark, null_name_source, output)
    with pytest.raises(MissingInputError):
        dashboard.run_clean_table(
            spark, ListingSource(exports=str(tmp_path / "absent")), output
        )
    assert get_current_version(spark, output) == last_good_version
    assert set(LISTING_COLUMNS) < set(
        read_published(spark, output, "clean_listings").columns
    )


def test_clean_table_accepts_missing_optional_columns_and_csv_headers(spark, tmp_path):
    minimal_df = spark.sql(
        "SELECT 'A' name, 'B' location, '1,200' `approx_cost(for two people)`"
    )
    minimal_df.write.parquet(str(tmp_path / "sparse"))
    source = ListingSource(table=str(tmp_path / "sparse"))
    output = str(tmp_path / "clean")
    row = dashboard.run_clean_table(spark, source, output)["clean_listings"].first()
    assert (row.clean_cost, row.clean_rate, row.weighted_score) == (1200, None, 3.5)
    assert (row.votes, row.rest_type, row.has_dish_liked) == (0, "Quick Bites", 0)


def test_csv_download_preserves_special_characters(spark, tmp_path):
    # Generate random names from characters that CSV writers and readers treat specially.
    rng, alphabet = (
        random.Random(0),
        'a,"\\\r\n \t#\0\x1a\x85\u2028\ufeff\uffff\U0001f35c',
    )
    names = ["".join(rng.choices(alphabet, k=rng.randint(0, 4))) for _ in range(3000)]
    listings = [
        tables.listing(n, name=name, book_table=name) for n, name in enumerate(names)
    ]
    filters = [tables.make_saved_filter(1)]
    data_dir = tables.write_tables(
        tmp_path, listings=listings, dashboard_filters=filters
    )
    download_df = dashboard_queries.export_filtered_listings(spark, data_dir)
    assert_same_rows(
        download_df.select("restaurant", "booking").collect(), zip(names, names)
    )


def test_only_unparseable_listings_are_quarantined(spark, tmp_path):
    listings = [
        tables.listing(1),
        tables.listing(2, rate="NEW", approx_cost_for_two="ask"),
        tables.listing(3, rate="3,8/5", votes=None),
        tables.listing(4, rate="3,8/5"),
        tables.listing(5, approx_cost_for_two="Rs 500"),
    ]
    tables.append_part_file(tmp_path, "listings", listings)
    published = run_retention_audit(
        spark, ListingSource.in_folder(tmp_path), str(tmp_path / "audit")
    )
    assert sorted(row.row_id for row in published["quarantine"].collect()) == [4, 5]


def test_downloads_job_writes_standard_csv_per_filter(spark, tmp_path):
    name = ' "Caf\xe9", back\\\r\nroom '
    filters = [
        tables.make_saved_filter(1),
        tables.make_saved_filter(2, locations=["Nowhere"]),
    ]
    data_dir = tables.write_tables(
        tmp_path,
        listings=[tables.listing(1, name=name, cuisines="")],
        dashboard_filters=filters,
    )
    source = ListingSource.in_folder(data_dir)
    output = str(tmp_path / "downloads")
    filters_df = read_table(spark, data_dir, "dashboard_filters")
    for _ in range(2):
        dashboard.run_downloads(spark, source, filters_df, output)

    def read_download(filter_id: int) -> list[list[str]]:
        (part_file,) = Path(
            get_current_version(spark, output), f"filter_id={filter_id}"
        ).glob("*.csv")
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            return list(csv.reader(csv_file))

    header = "Restaurant Locality Rating Votes Cost Cuisines Delivery Booking".split()
    assert read_download(1) == [
        header,
        [name, "Harbour", "4.0", "10", "500.0", "", "Yes", "No"],
    ]
    assert read_download(2) == [header]


@pytest.fixture(scope="module")
def stored_views(spark, odd_dir, tmp_path_factory):
    return dashboard.run_views_refresh(
        spark,
        ListingSource.in_folder(odd_dir),
        read_table(spark, odd_dir, "dashboard_filters"),
        read_table(spark, odd_dir, "comparison_requests"),
        str(tmp_path_factory.mktemp("views")),
    )


@pytest.mark.parametrize("view", VIEW_SQL)
def test_materialized_view_matches_reference_sql(odd_dir, stored_views, view):
    assert_matches_sql(stored_views[view], VIEW_SQL[view], odd_dir)


def test_materialized_cube_supports_ad_hoc_filter(spark, stored_views):
    filter_df = filter_settings(spark, price_tiers=["Premium"], book_table="Yes")
    actual_df = views.executive_kpis(
        apply_filters(stored_views["controls/cube"], filter_df), filter_df
    )
    expected_df = stored_views["overview/kpis"].filter("filter_id = 7 AND venues > 0")
    assert_same_rows(
        actual_df.drop("filter_id").collect(), expected_df.drop("filter_id").collect()
    )


def test_views_refresh_reports_row_count_per_view(spark, odd_dir, stored_views):
    row_counts = dict(
        dashboard_queries.dashboard_views_refresh(spark, odd_dir).collect()
    )
    assert row_counts == {name: df.count() for name, df in stored_views.items()}


def test_deep_pagination_breaks_ties_by_load_order(spark, tmp_path):
    ids = [n**3 for n in range(400)]
    data_dir = tables.write_tables(
        tmp_path,
        listings=[tables.listing(-1, votes=11), *map(tables.listing, ids)],
        dashboard_filters=[
            tables.make_saved_filter(1, page_no=20),
            tables.make_saved_filter(2, page_no=27),
        ],
    )
    page_df = dashboard_queries.dashboard_explorer_page(spark, data_dir).select(
        "position", "row_id"
    )
    positions = [*range(286, 301), *range(391, 402)]
    assert sorted(page_df.collect()) == [
        (position, ids[position - 2]) for position in positions
    ]
