"""Jobs that publish the sales and assessment analyses."""

from pyspark.sql import DataFrame, SparkSession

from venuelens.plans.labs import assessments, sales
from venuelens.sources.publishing import publish_tables


def run_sales_analysis(
    spark: SparkSession, records: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Publish revenue by region and by category, high-revenue records and scatter plot data."""
    outputs = {
        "regional_summary": lambda: sales.regional_summary(records),
        "high_revenue_records": lambda: sales.high_revenue_records(records),
        "category_revenue": lambda: sales.category_revenue(records),
        "units_revenue_points": lambda: sales.units_revenue_points(records),
    }
    return publish_tables(spark, output, outputs)


def run_assessment_review(
    spark: SparkSession, candidates: DataFrame, students: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Publish imputed candidate records, student grades and score statistics."""
    outputs = {
        "candidates": lambda: assessments.impute_candidates(candidates),
        "grades": lambda: assessments.curve_and_grade(students),
        "score_statistics": lambda: assessments.score_statistics(students),
    }
    return publish_tables(spark, output, outputs)
