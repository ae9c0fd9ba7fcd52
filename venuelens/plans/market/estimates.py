"""Single-pass estimates over raw listings, for quickly profiling very large tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from venuelens.functions.readings import COST, RATE, lenient_cost, lenient_rating
from venuelens.operators.quantiles import nearest_rank_quantiles
from venuelens.operators.reshaping import stack_columns
from venuelens.operators.sketches import frequent_values
from venuelens.operators.tallies import value_counts_per_column

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p60": 0.6, "p75": 0.75}


def locality_quantiles(listings_df: DataFrame) -> DataFrame:
    """Compute nearest-rank percentiles of rating, cost and votes by locality.

    These measures have low cardinality, so their value counts are no larger than quantile sketches.
    Unlike sketches, counts are merged in generated code, can spill to disk and have no rank error.
    """
    filtered_df = listings_df.filter(col("location").isNotNull())
    raw_counts_df = value_counts_per_column(
        filtered_df, [RATE, COST, "votes"], within=["location"]
    )
    votes = col("votes").cast("double")
    measures = {"rating": lenient_rating(), "cost": lenient_cost(), "votes": votes}
    counts_df = raw_counts_df.select(
        "location", stack_columns(measures, "measure", "value"), "frequency"
    ).dropna()
    return nearest_rank_quantiles(counts_df, ["location", "measure"], PERCENTILES)


def frequent_brands(listings_df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find brands with at least `min_share` of the non-null names, without shuffling the names."""
    return frequent_values(listings_df, "name", min_share).toDF(
        "brand", "estimated_listings"
    )
