"""Missing value imputation for candidates, and grades and statistics for student scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_size,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    get,
    lit,
    posexplode,
    sort_array,
    sqrt,
    when,
)

from venuelens.functions.arithmetic import finite_or_null
from venuelens.operators.joins import with_summary
from venuelens.operators.quantiles import QUARTILES, compute_distributions, quantiles
from venuelens.operators.statistics import moments
from venuelens.operators.tallies import value_counts_by_group

CURVE_PERCENT = 105


def impute_candidates(candidates_df: DataFrame) -> DataFrame:
    """Impute null, NaN or infinite values, using the median for age and the mean for score."""
    age = finite_or_null("age")
    score = finite_or_null("assessment_score")
    distributions = compute_distributions(candidates_df, {"age": age, "score": score})
    return candidates_df.withColumns(
        {
            "age": coalesce(age, lit(distributions["age"].quantile(0.5))),
            "assessment_score": coalesce(score, lit(distributions["score"].mean())),
        }
    )


def curve_and_grade(students_df: DataFrame) -> DataFrame:
    """Return one row per score, with its curved value and a grade based on the raw score."""
    score = col("score")
    grade = (
        when(score >= 90, "Grade A")
        .when(score >= 75, "Grade B")
        .when(score >= 60, "Grade C")
        .when(score.isNotNull(), "Needs Improvement")
    )
    return students_df.select(
        "student_id", posexplode("scores").alias("index", "score")
    ).select(
        "student_id",
        (col("index") + 1).alias("position"),
        score,
        # Multiply as integers before dividing by 100, so no rounding is needed.
        (score.cast("bigint") * CURVE_PERCENT / 100).alias("curved_score"),
        grade.alias("grade"),
    )


def score_statistics(students_df: DataFrame) -> DataFrame:
    """Compute population summary statistics of scores per student and overall (null student_id)."""
    return (
        _per_student_statistics(students_df)
        .unionByName(_overall_statistics(students_df), allowMissingColumns=True)
        .select(
            "student_id",
            "n",
            "mean",
            "variance",
            sqrt("variance").alias("std_dev"),
            *QUARTILES,
            (col("q3") - col("q1")).alias("iqr"),
        )
    )


def _per_student_statistics(students_df: DataFrame) -> DataFrame:
    # Each student's scores are already in a single array, so no shuffle is needed.
    n = col("n")

    def array_mean(transform) -> Column:
        return (
            aggregate("marks", lit(0.0), lambda acc, score: acc + transform(score)) / n
        )

    def array_quantile(probability: float) -> Column:
        index = (n - 1) * probability
        low, high = (
            get("marks", round_fn(index).cast("int")) for round_fn in (floor, ceil)
        )
        return low + (high - low) * (index % 1)

    sorted_scores = sort_array(array_compact("scores")).cast("array<double>")
    return (
        students_df.filter(array_max("scores").isNotNull())
        .select("student_id", sorted_scores.alias("marks"))
        .withColumn("n", array_size("marks").cast("bigint"))
        .withColumn("mean", array_mean(lambda score: score))
        .withColumn("variance", array_mean(lambda score: F.pow(score - col("mean"), 2)))
        .withColumns(
            {
                name: array_quantile(probability)
                for name, probability in QUARTILES.items()
            }
        )
    )


def _overall_statistics(students_df: DataFrame) -> DataFrame:
    counts_df = value_counts_by_group(
        students_df.select(explode("scores").alias("mark")), [], "mark"
    )
    moments_df = moments(counts_df, []).select("n", "mean", "variance")
    return with_summary(moments_df, quantiles(counts_df, [], QUARTILES), [])
