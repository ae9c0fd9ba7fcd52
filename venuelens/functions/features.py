"""Tiers, segments and ratios derived from a cleaned listing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

from venuelens.functions.text import ColumnOrName, as_column

# Inclusive upper bounds on cost for two in the budget and mid-range tiers.
BUDGET_LIMIT = 400
MID_RANGE_LIMIT = 800

# Price tier labels for each consumer, cheapest first.
DASHBOARD_TIERS = ("Budget Friendly", "Mid-Range", "Premium")
SEGMENT_TIERS = (
    "Budget (Under Rs 400)",
    "Mid-Range (Rs 401 to 800)",
    "Premium (Above Rs 800)",
)
REPORT_TIERS = ("Budget Tier (< 400)", "Mid Tier (400-800)", "Premium Tier (> 800)")


def price_tier(cost: ColumnOrName, labels: Sequence[str]) -> Column:
    """Bucket a cost into a price tier, with inclusive upper bounds."""
    cost = as_column(cost)
    budget, mid_range, premium = labels
    return (
        when(cost <= BUDGET_LIMIT, budget)
        .when(cost <= MID_RANGE_LIMIT, mid_range)
        .otherwise(premium)
    )


def report_price_tier(cost: ColumnOrName) -> Column:
    """Return the price tier for business reports, where a cost of exactly 400 is mid-tier."""
    is_boundary = as_column(cost) == BUDGET_LIMIT
    return when(is_boundary, REPORT_TIERS[1]).otherwise(price_tier(cost, REPORT_TIERS))


def rating_tier(rating: ColumnOrName) -> Column:
    """Bucket a rating as high (>= 4.0), average (>= 3.5) or low."""
    rating = as_column(rating)
    return (
        when(rating >= 4.0, "High Rated (4.0 to 5.0)")
        .when(rating >= 3.5, "Average (3.5 to 3.9)")
        .otherwise("Low Rated (Below 3.5)")
    )


def menu_complexity(cuisine_count: ColumnOrName) -> Column:
    """Classify a menu by its number of cuisines."""
    cuisine_count = as_column(cuisine_count)
    return (
        when(cuisine_count <= 2, "Focused (1-2)")
        .when(cuisine_count <= 4, "Standard (3-4)")
        .otherwise("Extensive (5+)")
    )


def business_model(has_delivery: Column, has_booking: Column) -> Column:
    """Derive the operating model from the delivery and table booking flags."""
    return (
        when(has_delivery & has_booking, "Hybrid Full-Service")
        .when(has_delivery, "Delivery-First")
        .when(has_booking, "Premium Dine-in")
        .otherwise("Traditional Offline")
    )


def presence_flag(value: ColumnOrName) -> Column:
    """Return 1 if the value is not null, otherwise 0."""
    return as_column(value).isNotNull().cast("int")


def cost_per_cuisine(cost: ColumnOrName, cuisine_count: ColumnOrName) -> Column:
    """Return `cost / (cuisine_count + 1)`; adding one avoids division by zero."""
    return try_divide(cost, as_column(cuisine_count) + 1.0)


def weighted_score(
    rating: ColumnOrName, votes: ColumnOrName, prior_rating: float, prior_votes: float
) -> Column:
    """Return the Bayesian average rating, shrunk towards `prior_rating` with weight `prior_votes`.

    An outlet needs many votes before its own rating dominates. Falls back to the prior rating if
    the rating is null or the total weight is zero.
    """
    votes = as_column(votes).cast("double")
    weighted_sum = votes * as_column(rating) + prior_votes * prior_rating
    return coalesce(try_divide(weighted_sum, votes + prior_votes), lit(prior_rating))
