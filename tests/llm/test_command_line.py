"""Test that the corpus CLI writes the output of the selected operator."""

from tests.llm.corpus import assert_same_multiset
from venuelens.llm import queries
from venuelens.llm.__main__ import parse_args


def test_command_writes_full_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "verdicts")
    args = parse_args(["judge-hosts", small_dir, "--output", output_path])
    args.run(spark, args)
    expected_df = queries.host_quality_verdicts(spark, small_dir)
    assert_same_multiset(
        spark.read.parquet(output_path).collect(), expected_df.collect()
    )
