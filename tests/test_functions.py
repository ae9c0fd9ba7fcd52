"""Test column expressions on edge cases and boundary values."""

import math
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from venuelens.functions import arithmetic, features, readings, text
from venuelens.functions.student_t import two_sided_p_value


def evaluate(spark, values, *expressions, kind="string"):
    """Evaluate expressions over a column `x` and return one result, or tuple of results, per value."""
    rows = (
        spark.createDataFrame(zip(values), f"x {kind}").select(*expressions).collect()
    )
    return [row[0] if len(expressions) == 1 else tuple(row) for row in rows]


def generate_random_texts(alphabet: str, count: int = 3000) -> list[str]:
    """Generate short random strings for fuzzing a pattern's edge cases."""
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(count)]


def test_number_parses_only_decimals_with_optional_padding(spark):
    texts = generate_random_texts("0119..+- \t\n\xa0\x1fed\u0664") + [
        "NaN",
        "Infinity",
        "0x10",
        "1_0",
    ]
    stripped = [value.strip(text.WHITE_SPACE) for value in texts]
    expected = [
        float(s) if re.fullmatch(r"[+-]?[0-9]+([.][0-9]*)?", s) else None
        for s in stripped
    ]
    assert evaluate(spark, texts, text.number("x")) == expected


def test_strip_removes_only_unicode_whitespace(spark):
    texts = generate_random_texts("a~!\xe9 \t\xa0\u3000\u200b\x1f\x85\U0001f35c")
    assert evaluate(spark, texts, text.strip("x")) == [
        t.strip(text.WHITE_SPACE) for t in texts
    ]


def test_list_entries_are_counted_with_and_without_blanks(spark):
    texts = generate_random_texts("ab,,, \xa0\n")
    actual = evaluate(
        spark,
        texts,
        text.entry_count("x"),
        text.non_blank_entry_count("x"),
        text.split_entries("x", ","),
    )
    for value, (count, non_blank_count, entries) in zip(texts, actual):
        parts = [part.strip(text.WHITE_SPACE) for part in value.split(",")]
        assert entries == [part for part in parts if part]
        assert (count, non_blank_count) == (len(parts), len(entries))
    assert evaluate(
        spark, [None], text.entry_count("x"), text.non_blank_entry_count("x")
    ) == [(1, 0)]


def test_integer_parsers_return_null_on_overflow_or_invalid_input(spark):
    cases = {
        " +7\xa0": (7, 7),
        "-7.9": (None, -7),
        "-2147483648": (-(2**31), -(2**31)),
        "2147483648": (None, 2**31),
        "9223372036854775807.9": (None, 2**63 - 1),
        "9223372036854775808": (None, None),
        "0" * 40 + "5": (5, 5),
        "1,204": (None, None),
    }
    actual = evaluate(
        spark, cases, text.parse_integer("x"), text.parse_truncated_number("x")
    )
    assert dict(zip(cases, actual)) == cases


def test_is_yes_ignores_only_case_and_padding(spark):
    cases = {
        "Yes": True,
        " yEs\t": True,
        "Y": False,
        "No": False,
        "yes!": False,
        None: False,
    }
    assert dict(zip(cases, evaluate(spark, cases, text.is_yes("x")))) == cases


def test_rating_parsers_differ_as_expected_on_edge_cases(spark):
    cases = {
        "3.85/5": (3.85, 3.85, 3.85, 3.8),
        "4/5": (4, 4, 4, None),
        "3.855 /5": (3.855, 3.855, 3.86, 3.8),
        " 4.1/5": (4.1, 4.1, 4.1, 4),
        "-1/5": (-1, None, -1, None),
        "9.996/5": (9.996, 9.996, None, 9.9),
        "4.6/10": (4.6, None, None, 4.6),
        "NEW": (None, None, None, None),
    }
    parsers = [
        readings.lenient_rating,
        readings.strict_rating,
        readings.suffix_decimal_rating,
        readings.prefix_decimal_rating,
    ]
    actual = evaluate(spark, cases, *(parser("x").cast("double") for parser in parsers))
    assert dict(zip(cases, actual)) == cases


def test_cost_of_400_is_budget_tier_except_in_business_reports(spark):
    tiers = evaluate(
        spark,
        [399.99, 400.0, 800.0, 800.01],
        features.price_tier("x", features.DASHBOARD_TIERS),
        features.report_price_tier("x"),
        kind="double",
    )
    assert tiers == [
        ("Budget Friendly", "Budget Tier (< 400)"),
        ("Budget Friendly", "Mid Tier (400-800)"),
        ("Mid-Range", "Mid Tier (400-800)"),
        ("Premium", "Premium Tier (> 800)"),
    ]


def test_weighted_score_falls_back_to_prior(spark):
    rated = features.weighted_score(lit(5.0), "x", prior_rating=3.0, prior_votes=1.0)
    unrated = features.weighted_score(lit(None), "x", prior_rating=3.0, prior_votes=1.0)
    scores = evaluate(spark, [3, 0, -1], rated, unrated, kind="int")
    assert scores == [(4.5, 3.0), (3.0, 3.0), (3.0, 3.0)]


def test_exact_mean_avoids_double_rounding(spark):
    rows = [(Decimal("1.00"), 10**11 + 1), (Decimal("1.01"), 10**11)]
    counts_df = spark.createDataFrame(rows, "cost decimal(10,2), frequency bigint")
    mean = arithmetic.round_half_up(arithmetic.exact_mean("cost", "frequency"), 2)
    assert counts_df.agg(mean).first()[0] == 1.0


@pytest.mark.parametrize(
    ("low", "high", "mean"), [(3.7, 3.75, 3.72), (3.8, 3.75, 3.78)]
)
def test_half_even_mean_rounds_ties_to_even(spark, low, high, mean):
    counts_df = spark.createDataFrame(
        [(low, 3), (high, 3)], "rating double, frequency bigint"
    )
    assert (
        counts_df.agg(arithmetic.half_even_mean("rating", "frequency", 2)).first()[0]
        == mean
    )


@pytest.mark.parametrize("t", [0.0, 1e-4, -0.7, 2.0, 15.0, 1e4, 1e9])
def test_p_value_matches_closed_forms_for_one_and_two_degrees_of_freedom(t):
    root = math.sqrt(2 + t * t)
    cauchy = 2 / math.pi * math.atan2(1, abs(t))
    assert two_sided_p_value(t, 1) == pytest.approx(cauchy, rel=1e-9, abs=0)
    assert two_sided_p_value(t, 2) == pytest.approx(
        2 / (root * (root + abs(t))), rel=1e-9, abs=0
    )


@pytest.mark.parametrize(
    ("t", "freedom", "p"), [(2.228139, 10, 0.05), (2.749996, 30, 0.01)]
)
def test_p_value_matches_tabulated_critical_values(t, freedom, p):
    assert two_sided_p_value(t, freedom) == pytest.approx(p, rel=1e-5)


def test_p_value_converges_to_normal_for_large_samples_and_underflows_to_zero():
    for t in (1.0, 8.0, 35.0):
        normal = math.erfc(t / math.sqrt(2))
        assert two_sided_p_value(t, 1e14) == pytest.approx(normal, rel=1e-7, abs=0)
    assert two_sided_p_value(38.0, 1e14) == two_sided_p_value(1e6, 1e11) == 0.0
