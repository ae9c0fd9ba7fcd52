"""DuckDB SQL fragments shared by the reference queries of several packages.

No job runs this SQL. It reimplements the rules as simple single-node queries on a second engine,
giving the tests an independent reference to compare the Spark results against.
"""

_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip_whitespace(text: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def number(text: str, data_type: str = "DOUBLE") -> str:
    """Build SQL that parses a trimmed string as a decimal number, returning null if invalid."""
    return f"TRY_CAST(regexp_extract({strip_whitespace(text)}, '^[+-]?[0-9]+([.][0-9]*)?$') AS {data_type})"


def is_yes(text: str) -> str:
    """Build SQL that checks for 'yes', ignoring case and surrounding whitespace."""
    return f"coalesce(lower({strip_whitespace(text)}) = 'yes', false)"


def rounded_ratio(
    numerator: str, denominator: str, digits: int, to_even: bool = False
) -> str:
    """Build SQL for the ratio of two integers, rounded using integer arithmetic."""
    scaled = f"(abs({numerator})::HUGEINT * {10**digits})"
    tie_breaker = f"({scaled} // ({denominator})) % 2" if to_even else "1"
    increment = (
        f"(2 * ({scaled} % ({denominator})) + {tie_breaker} > {denominator})::INT"
    )
    return f"(sign({numerator}) * ({scaled} // ({denominator}) + {increment}))::DOUBLE / {10**digits}"


def box_plot(query: str, group_keys: str) -> str:
    """Build SQL for per-group box plot statistics of a query with the group keys and `value`."""
    within_fences = "value BETWEEN round(q1 - 1.5 * (q3 - q1), 9) AND round(q3 + 1.5 * (q3 - q1), 9)"
    return f"""
    SELECT {group_keys}, count(*) AS n, q1, median, q3,
           min(value) FILTER ({within_fences}) AS whisker_low,
           max(value) FILTER ({within_fences}) AS whisker_high,
           count(*) FILTER (NOT {within_fences}) AS outliers
    FROM (
        SELECT *, quantile_cont(value, 0.25) OVER box AS q1,
               quantile_cont(value, 0.5) OVER box AS median,
               quantile_cont(value, 0.75) OVER box AS q3
        FROM ({query}) WHERE value IS NOT NULL WINDOW box AS (PARTITION BY {group_keys})
    )
    GROUP BY ALL
    """


def histogram(query: str, bins: int) -> str:
    """Build SQL for an equal-width histogram of `value` per `series`, with bin counts in `size`."""
    return f"""
    WITH scaled AS (SELECT series, round(value * 1e6)::HUGEINT AS x FROM ({query})),
    spans AS (SELECT series, min(x) AS low, max(x) - min(x) AS span FROM scaled GROUP BY ALL),
    sizes AS (
        SELECT series, least((x - low) * {bins} // greatest(span, 1), {bins - 1}) AS bin,
               count(*) AS size
        FROM scaled JOIN spans USING (series) GROUP BY ALL
    )
    SELECT series, bin::INT AS bin, coalesce(size, 0) AS size,
           (low + span * bin / {bins}) / 1e6 AS bin_low,
           (low + span * (bin + 1) / {bins}) / 1e6 AS bin_high
    FROM (SELECT *, unnest(range(if(span > 0, {bins}, 1))) AS bin FROM spans)
    LEFT JOIN sizes USING (series, bin)
    """


def correlations(table: str, columns: list[str]) -> str:
    """Build SQL for the Pearson `correlation` of each ordered column pair; null if one is constant."""
    return " UNION ALL ".join(f"""
        SELECT '{a}' AS feature_a, '{b}' AS feature_b,
               if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
        FROM {table} WHERE {a} IS NOT NULL AND {b} IS NOT NULL
        """ for a in columns for b in columns)


RATE_WITHOUT_SUFFIX = "replace(rate, '/5', '')"
COST_WITHOUT_COMMAS = "replace(approx_cost_for_two, ',', '')"
LENIENT_RATING = number("split_part(rate, '/', 1)")
LENIENT_COST = number(COST_WITHOUT_COMMAS)
STRICT_RATING = f"if(rate LIKE '%-%', NULL, {number(RATE_WITHOUT_SUFFIX)})"
STRICT_COST = f"if(approx_cost_for_two LIKE '%-%', NULL, {LENIENT_COST})"
SUFFIX_RATING = number(RATE_WITHOUT_SUFFIX, "DECIMAL(3,2)")
PREFIX_RATING = number("substring(rate, 1, 3)", "DECIMAL(3,2)")
FIXED_POINT_COST = number(COST_WITHOUT_COMMAS, "DECIMAL(10,2)")
CUISINE_COUNT = "len(string_split(coalesce(cuisines, ''), ','))::INT"
