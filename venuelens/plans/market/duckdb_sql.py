"""DuckDB reference queries used to test the exact market statistics."""

from venuelens.functions.duckdb_sql import LENIENT_COST, LENIENT_RATING, histogram
from venuelens.plans.quality.duckdb_sql import STRICT_CLEAN_CTE

DESCRIBE_CLEAN_LISTINGS = STRICT_CLEAN_CTE + " UNION ALL ".join(f"""
    SELECT '{name}' AS measure, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std,
           min(x) AS minimum, quantile_cont(x, 0.25) AS q1, median(x) AS median,
           quantile_cont(x, 0.75) AS q3, max(x) AS maximum,
           CASE WHEN n < 3 THEN NULL WHEN minimum = maximum THEN 0 ELSE skewness(x) END AS skewness
    FROM (SELECT {name}::DOUBLE AS x FROM clean)
    """ for name in ("clean_rate", "clean_cost", "votes"))

COST_HISTOGRAM_WITH_DENSITY = f"""{STRICT_CLEAN_CTE},
bins AS (
    SELECT *, (SELECT stddev_samp(clean_cost) * pow(count(*), -0.2) FROM clean) AS h
    FROM ({histogram("SELECT 0 AS series, clean_cost AS value FROM clean", 40)})
    WHERE bin_low < bin_high
),
curve AS (
    SELECT *, (bin_high - bin_low) / (h * sqrt(2 * pi())) * (
        SELECT sum(exp(-pow(((bin_low + bin_high) / 2 - clean_cost) / h, 2) / 2)) FROM clean
    ) AS expected
    FROM bins
)
SELECT bin, bin_low, bin_high, size AS listing_count, if(expected < 1e-9, 0, expected) AS smoothed
FROM curve
"""

TOP_VOTE_MARKETS = f"""{STRICT_CLEAN_CTE}
SELECT (row_number() OVER (ORDER BY sum(votes) DESC, location))::INT AS position, location,
       sum(votes)::BIGINT AS total_votes
FROM clean WHERE location IS NOT NULL GROUP BY location QUALIFY position <= 10
"""

APPROX_LOCALITY_QUANTILES = f"""
SELECT location, measure, count(*) AS n, quantile_disc(x, 0.25) AS p25,
       quantile_disc(x, 0.5) AS p50, quantile_disc(x, 0.6) AS p60, quantile_disc(x, 0.75) AS p75
FROM (
    SELECT location, unnest(['rating', 'cost', 'votes']) AS measure,
           unnest([{LENIENT_RATING}, {LENIENT_COST}, votes]) AS x
    FROM listings WHERE location IS NOT NULL
)
WHERE x IS NOT NULL GROUP BY ALL
"""
