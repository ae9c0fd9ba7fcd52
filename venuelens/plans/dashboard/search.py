"""Search, sort and paginate the explorer's listings."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    col,
    count_if,
    desc,
    lit,
    lower,
    when,
)

from venuelens.errors import SetupError
from venuelens.operators.joins import broadcast_if_small
from venuelens.operators.ranking import number_rows, top_k_per_group
from venuelens.operators.reshaping import union_all
from venuelens.plans.dashboard.explorer import GRID_COLUMNS, PAGE_SIZE, grid_columns
from venuelens.sources.workspace import checkpoint_df

# Up to this many rows, Spark applies the top-k limit within each task before the shuffle.
SHALLOW_ROWS = 1000


@dataclass(frozen=True)
class Search:
    """Filter conditions on the explorer's columns, combined with AND, and a sort order.

    `contains` is a case-insensitive literal substring match, and the bounds are inclusive.
    Prefix a column in `order` with '-' to sort descending. Ties are broken by load order.
    """

    order: Sequence[str] = ()
    contains: Mapping[str, str] = field(default_factory=dict)
    at_least: Mapping[str, float | str] = field(default_factory=dict)
    at_most: Mapping[str, float | str] = field(default_factory=dict)

    def __post_init__(self):
        sort_cols = (name.removeprefix("-") for name in self.order)
        unknown_cols = {
            *sort_cols,
            *self.contains,
            *self.at_least,
            *self.at_most,
        } - set(GRID_COLUMNS)
        if unknown_cols:
            raise SetupError(
                f"The explorer has no column {', '.join(sorted(unknown_cols))}."
            )

    def matches(self) -> Column:
        """Return a predicate that is true for rows meeting every condition."""
        conditions = [
            lower(col(name).cast("string")).contains(lower(lit(substring)))
            for name, substring in self.contains.items()
        ]
        conditions += [col(name) >= bound for name, bound in self.at_least.items()]
        conditions += [col(name) <= bound for name, bound in self.at_most.items()]
        return reduce(operator.and_, conditions, lit(True))

    def sort_keys(self) -> list[Column]:
        """Return sort expressions, with `row_id` as a deterministic tiebreaker within a filter."""
        sort_exprs = [
            desc(name[1:]) if name.startswith("-") else asc(name) for name in self.order
        ]
        return [*sort_exprs, asc("row_id")]


def search_pages(
    filtered_df: DataFrame, searches: Mapping[str, Search], page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return page `page_no` per filter and search `request`, with `position` and `total_matches`.

    All matches are counted in one pass so that out-of-range pages can be skipped. Shallow pages
    use a per-task top-k; only filters that request a deep page need a full sort.
    """
    grid_df = filtered_df.select("filter_id", "page_no", "row_id", *grid_columns())
    page_end = col("page_no").cast("bigint") * page_size
    is_shallow = page_end <= SHALLOW_ROWS
    match_counts = array(*(count_if(search.matches()) for search in searches.values()))
    totals = checkpoint_df(
        grid_df.groupBy("filter_id", "page_no").agg(match_counts.alias("totals"))
    )

    pages = []
    for index, (name, search) in enumerate(searches.items()):
        page_requests = totals.withColumn("total_matches", col("totals")[index]).drop(
            "totals"
        )
        page_requests = page_requests.filter(
            col("total_matches") > page_end - page_size
        )
        depth_exprs = F.max(when(is_shallow, page_end)), bool_or(~is_shallow)
        shallow_limit, has_deep_pages = page_requests.agg(*depth_exprs).first()
        matched_df = grid_df.filter(search.matches())
        matched_df = matched_df.join(
            broadcast_if_small(page_requests), ["filter_id", "page_no"]
        )
        order = search.sort_keys()
        ranked_dfs = [
            top_k_per_group(
                matched_df.filter(is_shallow), ["filter_id"], order, shallow_limit or 0
            )
        ]
        if has_deep_pages:
            ranked_dfs.append(
                number_rows(matched_df.filter(~is_shallow), ["filter_id"], order)
            )
        pages.append(union_all(ranked_dfs).withColumn("request", lit(name)))

    position = col("position").cast("bigint")
    page_df = union_all(pages).filter(
        (position > page_end - page_size) & (position <= page_end)
    )
    return page_df.select(
        "filter_id", "request", position, "total_matches", "row_id", *GRID_COLUMNS
    )
