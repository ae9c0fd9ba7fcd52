"""Compare how each parser handles raw rating and cost strings, to explain why reports disagree."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, col, count

from venuelens.functions import readings


def rating_parse_audit(listings: DataFrame) -> DataFrame:
    """Return each distinct raw rating with its count, four parsed values and whether they agree."""
    parsers = {
        "lenient": readings.lenient_rating(),
        "strict": readings.strict_rating(),
        "suffix_decimal": readings.suffix_decimal_rating(),
        "prefix_decimal": readings.prefix_decimal_rating(),
    }
    return _audit_parsers(listings, "rate", parsers)


def cost_parse_audit(listings: DataFrame) -> DataFrame:
    """Return each distinct raw cost with its count, four parsed values and whether they agree."""
    parsers = {
        "lenient": readings.lenient_cost(),
        "strict": readings.strict_cost(),
        "fixed_point": readings.fixed_point_cost(),
        "commas_kept": readings.cost_without_comma_removal(),
    }
    return _audit_parsers(listings, "approx_cost_for_two", parsers)


def _audit_parsers(
    listings: DataFrame, column: str, parsers: Mapping[str, Column]
) -> DataFrame:
    return (
        listings.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("listing_count"))
        .withColumns({name: parsed.cast("double") for name, parsed in parsers.items()})
        .withColumn("agree", _all_equal([col(name) for name in parsers]))
    )


def _all_equal(values: list[Column]) -> Column:
    return array_min(array(*(values[0].eqNullSafe(other) for other in values[1:])))
