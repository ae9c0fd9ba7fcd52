"""Test that lookups choose a join strategy by measured size and return the same rows with each."""

import re

import pytest
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from tests.comparing import configured
from tests.llm.corpus import assert_same_multiset, documents, prose, with_edge_case_rows
from venuelens.llm import lookups

JOIN_PATTERN = "BroadcastHashJoin|ShuffledHashJoin|SortMergeJoin"


@pytest.fixture(autouse=True)
def plans_as_written(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, settings):
        yield


def get_final_join_strategy(df) -> str:
    return re.search(JOIN_PATTERN, df._jdf.queryExecution().executedPlan().toString())[
        0
    ]


@pytest.mark.parametrize(
    "exceeded, spread_by, join",
    [
        ([], None, "BroadcastHashJoin"),
        (["BROADCAST_BYTES"], None, "ShuffledHashJoin"),
        (["BROADCAST_BYTES", "HASHED_BYTES_PER_TASK"], None, "SortMergeJoin"),
        (["BROADCAST_BYTES"], "text", "ShuffledHashJoin"),
        (["BROADCAST_BYTES", "HASHED_BYTES_PER_TASK"], "text", "SortMergeJoin"),
    ],
)
def test_each_join_strategy_preserves_all_rows(
    spark, monkeypatch, exceeded, spread_by, join
):
    for limit in exceeded:
        monkeypatch.setattr(lookups, limit, -1)
    rows = with_edge_case_rows(prose(n, 5) for n in range(20))
    docs = documents(spark, rows)
    squares_df = spark.range(0, 100, 2).selectExpr("id AS key", "id * id AS square")
    joined_df = lookups.with_lookup(docs, "even", col("doc_id"), squares_df, spread_by)
    assert get_final_join_strategy(joined_df) == join
    assert joined_df.columns == [*docs.columns, "even"]
    expected = [(n, text, None if n is None or n % 2 else n * n) for n, text in rows]
    assert_same_multiset(
        joined_df.select("doc_id", "text", "even.square").collect(), expected
    )


def test_table_with_large_uncompressed_size_is_not_broadcast(spark):
    padded_df = spark.range(1000).selectExpr(
        "id AS key", "repeat('x', 10000) AS padding"
    )
    joined_df = lookups.with_lookup(spark.range(5), "padded", col("id"), padded_df)
    assert get_final_join_strategy(joined_df) == "ShuffledHashJoin"


def test_hot_key_is_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    df = spark.range(8000).withColumn("host", (col("id") == 0).cast("bigint"))
    joined_df = lookups.with_lookup(
        df, "known", col("host"), spark.range(2).toDF("key"), "id"
    )
    partitions = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("known").alias("rows"))
        .collect()
    )
    assert sum(partition.rows for partition in partitions) == 8000
    assert max(partition.rows for partition in partitions) < 1500


def count_rows_per_partition(df) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("crowd", ["NULL", "-1", "0"], ids=["null", "unknown", "known"])
def test_hot_key_is_distributed_with_narrower_join_key_type(spark, monkeypatch, crowd):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    df = spark.range(8000).selectExpr("id", f"int(if(id < 4000, {crowd}, id)) AS host")
    joined_df = lookups.with_lookup(
        df, "known", col("host"), spark.range(8000).toDF("key"), "id"
    )
    expected = df.selectExpr("id", "nullif(host, -1)").collect()
    assert_same_multiset(joined_df.select("id", "known.key").collect(), expected)
    assert max(count_rows_per_partition(joined_df)) < 1500


@pytest.mark.parametrize("counts", [None, "count"])
def test_only_hot_keys_are_salted(spark, monkeypatch, counts):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    df = spark.range(8000).selectExpr("id", "if(id < 4000, 0, id div 4) AS line")
    lookup = lookups.Lookup(df.groupBy(col("line").alias("key")).count(), counts)
    joined_df = lookup.attach(df, "seen", col("line"), "id")
    joined_df = joined_df.withColumn("task", spark_partition_id())
    key_stats = (
        joined_df.groupBy("seen.key").agg(count("*"), count_distinct("task")).collect()
    )
    assert_same_multiset(
        key_stats, [(0, 4000, 8), *((line, 4, 1) for line in range(1000, 2000))]
    )
