"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql.functions import udf

from tests.comparing import assert_same_rows, configured
from venuelens.operators import joins
from venuelens.plans.business import queries as business
from venuelens.plans.business.jobs import report_pack
from venuelens.plans.dashboard import cleaning
from venuelens.plans.dashboard import queries as dashboard
from venuelens.plans.exploration import queries as exploration
from venuelens.plans.ingestion import queries as ingestion
from venuelens.plans.market import queries as market
from venuelens.plans.modelling import queries as modelling
from venuelens.sources.tables import read_listings

LONG_TEXT_COLUMNS = "reviews_list|menu_item|address|url|phone"


@pytest.fixture
def executed_plan(spark, small_dir, capsys):
    # Disable automatic broadcast joins, which Spark could not use on large tables.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }

    def get_plan(query) -> str:
        with configured(spark, settings):
            result_df = query(spark, small_dir)
            result_df.collect()
            result_df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return get_plan


@pytest.mark.parametrize(
    "query",
    [
        business.online_order_share,
        business.locality_running_votes,
        dashboard.dashboard_executive_kpis,
        dashboard.compare_outlets,
        exploration.rating_density_by_delivery,
        ingestion.import_rule_violations,
        market.cost_histogram_with_density,
        modelling.encode_model_features,
    ],
)
def test_plans_avoid_cross_joins_python_udfs_and_long_text_columns(
    executed_plan, query
):
    plan = executed_plan(query)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    assert not re.search(rf"ReadSchema: .*\b({LONG_TEXT_COLUMNS}):", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(executed_plan):
    assert "GreaterThan(votes,500)" in executed_plan(business.market_leaders)
    assert "IsNotNull(rest_type)" in executed_plan(exploration.top_brands_by_outlets)
    read_schema = "ReadSchema: struct<online_order:string,approx_cost_for_two:string>"
    assert read_schema in executed_plan(business.cost_by_online_order)


@pytest.mark.parametrize(
    "query", [business.pricing_tier_ratings, market.top_vote_markets]
)
def test_strings_are_aggregated_before_parsing(executed_plan, query):
    plan = executed_plan(query)
    post_shuffle, scan_stage = plan.rsplit("Exchange", 1)
    assert "regexp_extract" in post_shuffle and "regexp_extract" not in scan_stage


def test_window_group_limit_is_applied_before_shuffle(executed_plan):
    scan_stage = executed_plan(business.top_voted_per_locality).rsplit("Exchange", 1)[1]
    assert re.search("WindowGroupLimit .* 3, Partial", scan_stage)


def test_medians_and_imputed_rows_reuse_deduplication_shuffle(executed_plan):
    plan = executed_plan(exploration.dedupe_and_impute_listings)
    assert re.search(r"ReusedExchange .*min#", plan)


def test_summary_statistics_use_single_scan(executed_plan):
    assert executed_plan(market.describe_clean_listings).count("FileScan") == 1


def test_dashboard_filters_use_single_scan_and_broadcast_join(executed_plan):
    plan = executed_plan(dashboard.dashboard_reliability_points)
    assert plan.count("listings.parquet") == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_filters_above_broadcast_threshold_use_salted_join(
    spark, small_dir, executed_plan, monkeypatch
):
    query = dashboard.dashboard_reliability_points
    expected = query(spark, small_dir).collect()
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert re.search(
        r"SortMergeJoin \[is_anywhere#\d+, place#\d+, _salt#", executed_plan(query)
    )
    assert_same_rows(query(spark, small_dir).collect(), expected)


@pytest.mark.parametrize(
    "query", [modelling.training_feature_table, modelling.seeded_train_test_split]
)
def test_imputation_and_train_test_split_do_not_shuffle(executed_plan, query):
    assert "Exchange" not in executed_plan(query)


@pytest.fixture
def scans_of(spark, small_dir):
    """Return a function that counts an action's full scans of the listings table."""

    def count_scans(action) -> float:
        listings = read_listings(spark, small_dir)
        rows_read = spark.sparkContext.accumulator(0)
        count_row = udf(
            lambda _: rows_read.add(1) or True, "boolean"
        ).asNondeterministic()
        action(listings.where(count_row("row_id")))
        return rows_read.value / listings.count()

    return count_scans


def test_report_pack_uses_nine_scans(scans_of):
    def run_reports(listings):
        for report in report_pack(listings).values():
            report().collect()

    assert scans_of(run_reports) == 9


def test_clean_listings_scans_once_for_statistics_and_once_for_output(scans_of):
    assert scans_of(lambda listings: cleaning.clean_listings(listings).collect()) == 2
