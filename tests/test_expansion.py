"""Test batch scoring of venue plans across candidate localities."""

import pytest
from pyspark.sql.functions import expr

from tests.comparing import assert_same_rows
from venuelens.plans.modelling import expansion, jobs, scoring
from venuelens.plans.modelling.model import VotesModel
from venuelens.plans.modelling.regressors import Forest
from venuelens.sources.listings import ListingSource
from venuelens.sources.tables import read_listings, read_table


@pytest.fixture(scope="module")
def model(spark, odd_dir, tmp_path_factory) -> VotesModel:
    model_dir = str(tmp_path_factory.mktemp("model"))
    jobs.run_forest_training(
        spark, ListingSource.in_folder(odd_dir), model_dir, Forest(5, depth=8)
    )
    return VotesModel.load(spark, model_dir)


def test_batched_locality_scoring_matches_cross_join(
    spark, odd_dir, model, monkeypatch
):
    monkeypatch.setattr(expansion, "LOCALITIES_PER_SWEEP", 4)
    plans_df = scoring.plan_features(read_table(spark, odd_dir, "venue_plans"))
    unseen_df = spark.range(5).selectExpr("concat('Unseen ', id) AS location")
    localities_df = expansion.distinct_localities(read_listings(spark, odd_dir)).union(
        unseen_df
    )
    candidates_df = (
        plans_df.filter(scoring.is_scorable())
        .drop("location")
        .distinct()
        .crossJoin(localities_df)
    )
    position = expr(
        "row_number() OVER (PARTITION BY plan_id ORDER BY prediction DESC, location)"
    )
    ranked_df = (
        model.predict(candidates_df)
        .withColumn("position", position)
        .filter("position <= 3")
    )
    expected = ranked_df.select(
        "plan_id", "position", "location", "prediction"
    ).collect()
    actual_df = expansion.best_localities(plans_df, localities_df, model)
    assert expected
    assert_same_rows([row[:4] for row in actual_df.collect()], expected)


def test_returns_no_recommendations_without_localities(spark, odd_dir, model):
    plans_df = scoring.plan_features(read_table(spark, odd_dir, "venue_plans"))
    assert expansion.best_localities(
        plans_df, plans_df.select("location").limit(0), model
    ).isEmpty()
