"""Predict votes for planned outlets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expm1, greatest, lit, when

from venuelens.functions.arithmetic import finite_or_null
from venuelens.functions.features import cost_per_cuisine
from venuelens.operators.reshaping import all_present, with_columns_evaluated_once
from venuelens.plans.modelling.frames import CATEGORIES, NUMERIC_FEATURES
from venuelens.plans.modelling.model import VotesModel


def plan_features(plans: DataFrame) -> DataFrame:
    """Return `plan_id` and features for each submission. Resubmitted plans yield duplicate rows."""
    return plans.withColumns(
        {
            "clean_cost": col("cost_for_two").cast("double"),
            "clean_rate": finite_or_null("rating"),
            "cost_per_cuisine": cost_per_cuisine("cost_for_two", "cuisine_count"),
        }
    ).select("plan_id", *CATEGORIES, *NUMERIC_FEATURES)


def is_scorable() -> Column:
    """Return true for plans with no missing features and a non-negative cuisine count."""
    return all_present([*CATEGORIES, *NUMERIC_FEATURES]) & (col("cuisine_count") >= 0)


def whole_votes(log_votes_col: str) -> Column:
    """Convert a predicted ln(1 + votes) to a vote count, clamped at 0 and truncated to an integer."""
    return greatest(expm1(log_votes_col), lit(0.0)).cast("bigint")


def estimates(features: DataFrame, model: VotesModel) -> DataFrame:
    """Predict `log_votes` and integer `estimated_votes` for each row from `plan_features`.

    Plans with a missing feature or a negative cuisine count get status 'invalid' and null estimates.
    """
    # Score invalid plans with placeholder values to avoid a second scan for them.
    flagged = features.withColumn("is_valid", is_scorable())
    flagged = flagged.fillna(0, NUMERIC_FEATURES).fillna("", CATEGORIES)
    scored = with_columns_evaluated_once(
        model.predict(flagged), log_votes=when(col("is_valid"), col("prediction"))
    )
    return scored.select(
        "plan_id",
        when(col("is_valid"), "scored").otherwise("invalid").alias("status"),
        "log_votes",
        when(col("is_valid"), whole_votes("log_votes")).alias("estimated_votes"),
    )
