"""Queries over the candidate, student and sales tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from venuelens.plans.labs import assessments, jobs, sales
from venuelens.sources.tables import read_table
from venuelens.sources.workspace import new_scratch_path


def impute_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing candidate ages with the median and missing scores with the mean."""
    return assessments.impute_candidates(read_table(spark, sf_dir, "candidates"))


def curve_and_grade_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every student score with its grade and its value after the 5% curve."""
    return assessments.curve_and_grade(read_table(spark, sf_dir, "student_profiles"))


def score_summary_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return summary statistics of scores per student and overall."""
    return assessments.score_statistics(read_table(spark, sf_dir, "student_profiles"))


def regional_sales_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the sales analysis job and return units sold, mean price and revenue by region."""
    tables = jobs.run_sales_analysis(
        spark, _read_sales(spark, sf_dir), new_scratch_path(spark, "sales")
    )
    return tables["regional_summary"]


def high_revenue_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sales records with revenue above 3,500."""
    return sales.high_revenue_records(_read_sales(spark, sf_dir))


def category_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return total revenue by product category."""
    return sales.category_revenue(_read_sales(spark, sf_dir))


def sales_units_revenue_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return revenue vs. units sold scatter plot points by product category."""
    return sales.units_revenue_points(_read_sales(spark, sf_dir))


def _read_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "sales_records")
