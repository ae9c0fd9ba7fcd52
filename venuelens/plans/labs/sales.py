"""Sales revenue by region and by product category. Records are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from venuelens.functions.arithmetic import finite_or_null, total
from venuelens.operators.reshaping import all_present

HIGH_REVENUE_THRESHOLD = 3500


def with_revenue(sales_df: DataFrame) -> DataFrame:
    """Add `total_revenue`, negative for returns. NaN and infinite prices are treated as null."""
    cleaned_df = sales_df.withColumn("unit_price", finite_or_null("unit_price"))
    return cleaned_df.withColumn("total_revenue", col("units_sold") * col("unit_price"))


def regional_summary(sales_df: DataFrame) -> DataFrame:
    """Compute units sold, unweighted mean price and total revenue by region."""
    return (
        with_revenue(sales_df.filter(col("region").isNotNull()))
        .groupBy("region")
        .agg(
            total("units_sold").alias("total_units"),
            avg("unit_price").alias("average_price"),
            total("total_revenue").alias("total_revenue"),
        )
    )


def high_revenue_records(
    sales_df: DataFrame, threshold: float = HIGH_REVENUE_THRESHOLD
) -> DataFrame:
    """Return the records whose revenue exceeds `threshold`."""
    return (
        with_revenue(sales_df)
        .filter(col("total_revenue") > threshold)
        .select("record_id", "region", "product_category", "total_revenue")
    )


def category_revenue(sales_df: DataFrame) -> DataFrame:
    """Compute total revenue by product category."""
    return (
        with_revenue(sales_df.filter(col("product_category").isNotNull()))
        .groupBy("product_category")
        .agg(total("total_revenue").alias("total_revenue"))
    )


def units_revenue_points(sales_df: DataFrame) -> DataFrame:
    """Return distinct revenue vs. units sold scatter plot points, each with its record count."""
    keys = ["product_category", "units_sold", "total_revenue"]
    complete_df = with_revenue(sales_df).filter(all_present(keys))
    return complete_df.groupBy(*keys).agg(count("*").alias("records"))
