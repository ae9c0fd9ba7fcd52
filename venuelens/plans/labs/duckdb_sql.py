"""DuckDB reference queries used to test the candidate, student score and sales analyses."""

_SALES_CTE = """
WITH sales AS (
    SELECT *, if(isfinite(unit_price), unit_price, NULL) AS price, units_sold * price AS revenue
    FROM sales_records
)
"""

IMPUTE_CANDIDATES = """
SELECT candidate_id,
       if(isfinite(age), age, median(age) FILTER (isfinite(age)) OVER ()) AS age,
       if(isfinite(score), score, avg(score) FILTER (isfinite(score)) OVER ()) AS assessment_score,
       category
FROM (SELECT *, assessment_score AS score FROM candidates)
"""

CURVE_AND_GRADE_SCORES = """
SELECT *, (score * 1.05)::DOUBLE AS curved_score,
       CASE WHEN score >= 90 THEN 'Grade A' WHEN score >= 75 THEN 'Grade B'
            WHEN score >= 60 THEN 'Grade C' WHEN score < 60 THEN 'Needs Improvement' END AS grade
FROM (
    SELECT student_id, generate_subscripts(scores, 1)::INT AS position, unnest(scores) AS score
    FROM student_profiles
)
"""

SCORE_SUMMARY_STATISTICS = """
SELECT student_id, count(*) AS n, avg(mark) AS mean, var_pop(mark) AS variance,
       stddev_pop(mark) AS std_dev, quantile_cont(mark, 0.25) AS q1, median(mark) AS median,
       quantile_cont(mark, 0.75) AS q3, q3 - q1 AS iqr
FROM (SELECT student_id, unnest(scores)::DOUBLE AS mark FROM student_profiles)
WHERE mark IS NOT NULL GROUP BY ROLLUP (student_id) HAVING n > 0
"""

REGIONAL_SALES_SUMMARY = f"""{_SALES_CTE}
SELECT region, coalesce(sum(units_sold), 0)::BIGINT AS total_units, avg(price) AS average_price,
       coalesce(sum(revenue), 0) AS total_revenue
FROM sales WHERE region IS NOT NULL GROUP BY ALL
"""

HIGH_REVENUE_SALES = f"""{_SALES_CTE}
SELECT record_id, region, product_category, revenue AS total_revenue FROM sales WHERE revenue > 3500
"""

CATEGORY_REVENUE = f"""{_SALES_CTE}
SELECT product_category, coalesce(sum(revenue), 0) AS total_revenue
FROM sales WHERE product_category IS NOT NULL GROUP BY ALL
"""

SALES_UNITS_REVENUE_POINTS = f"""{_SALES_CTE}
SELECT product_category, units_sold, revenue AS total_revenue, count(*) AS records
FROM sales WHERE product_category IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL
"""
