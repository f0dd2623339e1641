"""Tests for the DataFrame helpers shared by the corpus operators."""

from pyspark.sql.functions import desc

from milepost.llm.frames import collect_top_n


def test_collect_top_n_returns_sorted_rows_across_partitions(spark):
    df = spark.range(5_000, numPartitions=40).selectExpr("id % 7 as n", "id")
    expected = sorted(range(5_000), key=lambda row_id: (-(row_id % 7), row_id))
    assert collect_top_n(df, 900, desc("n"), "id")["id"].to_pylist() == expected[:900]
    assert collect_top_n(df.filter("id < 0"), 900).to_pydict() == {"n": [], "id": []}
