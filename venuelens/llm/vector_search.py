"""Exact top-k search by integer inner product, over vectors sharded by L2 norm.

Vectors are ranked by norm and split into equal-sized shards, so duplicate vectors cannot cause task
skew. All queries first search the shard with the largest norms. The k-th score found there is a
lower bound, and a query is then routed only to shards whose maximum norm could reach it. Each task
processes one query block and one shard, prunes with `norm_buckets`, and returns at most k rows per
query.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    transform,
    when,
)

from venuelens.llm import norm_buckets
from venuelens.llm.lookups import with_lookup
from venuelens.operators.ranking import number_rows
from venuelens.shipping import ship_library
from venuelens.sources.workspace import materialize_to_parquet

SHARD_SIZE = 8192
QUERY_BLOCK_SIZE = 2048
# Inner products of vectors below this norm cannot overflow a long.
MAX_NORM = 3.0e9


def quantise_embeddings(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return each `vec_id` with an integer `vector`, the element-wise floor of `scale * embedding`.

    A row is dropped if its id or embedding is null, if a component is null or not finite, or if
    the norm is too large for its scores to fit in 64 bits. Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & (_l2_norm(scaled) < MAX_NORM)
    )
    vector = transform(scaled, lambda x: floor(x))
    return valid_df.select(col("vec_id").cast("bigint"), vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_size: int = SHARD_SIZE,
    query_block_size: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Return up to k top matches per query as `query_id`, one-based `rank`, `vec_id` and `score`.

    Both inputs must be in the format returned by `quantise_embeddings`. A query never matches its
    own id, and ties go to the smaller id. Rows are deduplicated by id, keeping the greatest vector.
    Vectors with fewer dimensions are zero-padded. The result is empty if either input is empty.
    """
    ship_library(vectors.sparkSession)
    queries = _deduplicate_vectors(queries)
    vectors = _deduplicate_vectors(vectors)
    ranked_df = number_rows(vectors.drop("vector"), [], [desc("length"), "vec_id"])
    shard = floor((col("position") - 1) / shard_size).alias("shard")
    shard_assignments = materialize_to_parquet(
        ranked_df.select("vec_id", "length", shard), "vector-shards"
    )
    vectors = vectors.drop("length").join(shard_assignments, "vec_id")
    n_shards = -(-shard_assignments.count() // shard_size)
    n_blocks = max(-(-queries.count() // query_block_size), 1)

    initial_probes = queries.withColumns({"shard": lit(0), "floor": lit(None)})
    initial_hits = _search_shards(
        initial_probes, vectors.filter(col("shard") == 0), n_blocks, k
    )
    if n_shards <= 1:
        return _rank_top_k(initial_hits, k)
    initial_hits = materialize_to_parquet(initial_hits, "first-hits")
    lower_bounds = initial_hits.groupBy(col("query_id").alias("vec_id")).agg(
        when(count("*") >= k, F.min("score")).alias("floor")
    )
    max_norms = shard_assignments.groupBy(col("shard").alias("key")).agg(
        F.max("length").alias("length")
    )
    remaining_shards = explode(sequence(lit(1), lit(n_shards - 1).cast("bigint")))
    probes = queries.join(lower_bounds, "vec_id", "left").withColumn(
        "shard", remaining_shards
    )
    probes = with_lookup(probes, "longest", col("shard"), max_norms, spread_by="vec_id")
    upper_bound = col("length") * col("longest.length") * (1 + norm_buckets.SLACK)
    candidate_probes = probes.filter(
        col("floor").isNull() | (upper_bound >= col("floor"))
    )
    return _rank_top_k(
        initial_hits.union(
            _search_shards(
                candidate_probes, vectors.filter(col("shard") > 0), n_blocks, k
            )
        ),
        k,
    )


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    deduplicated_df = vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return materialize_to_parquet(
        deduplicated_df.withColumn("length", _l2_norm(col("vector"))), "vectors"
    )


def _search_shards(
    probes: DataFrame, vectors: DataFrame, n_blocks: int, k: int
) -> DataFrame:
    """Return the top k matches per query and probed `shard` that score at least `floor`."""

    def search_tile(query_table: pa.Table, shard_table: pa.Table) -> pa.Table:
        query_vectors, shard_vectors = _as_matrices(query_table, shard_table)
        lower_bounds = query_table["floor"].fill_null(norm_buckets.NO_SCORE).to_numpy()
        hits = norm_buckets.search(query_vectors, lower_bounds, shard_vectors, k)
        return pa.table(list(hits), names=["query_id", "vec_id", "score"])

    queries_df = probes.select(
        col("shard").cast("bigint"),
        pmod(F.hash("vec_id"), lit(n_blocks)).alias("block"),
        col("vec_id").alias("id"),
        col("vector").alias("values"),
        col("floor").cast("bigint"),
    )
    shards_df = vectors.select(
        col("shard").alias("shard"),
        explode(sequence(lit(0), lit(n_blocks - 1))).alias("block"),
        col("vec_id").alias("id"),
        col("vector").alias("values"),
    )
    tiles = queries_df.groupBy("shard", "block").cogroup(
        shards_df.groupBy("shard", "block")
    )
    return tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )


def _as_matrices(*tables: pa.Table) -> list[norm_buckets.Vectors]:
    list_arrays = [table["values"].combine_chunks() for table in tables]
    dims_by_table = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
    max_dim = max(dims.max(initial=0) for dims in dims_by_table)
    matrices = []
    for table, vectors, dims in zip(tables, list_arrays, dims_by_table):
        values = np.zeros((len(dims), max_dim), np.int64)
        values[np.arange(max_dim) < dims[:, None]] = vectors.flatten().to_numpy()
        matrices.append(norm_buckets.Vectors.of(table["id"].to_numpy(), values))
    return matrices


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
