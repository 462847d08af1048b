"""Joins of fact rows to their parents when one key holds most rows."""

import pytest
from pyspark.sql import functions as F

from bookflow.operators.joins import spread_join


@pytest.fixture()
def shuffled_joins(spark):
    # Sizes at which adaptive execution acts, scaled down to the rows of the test.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100b",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "300b"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_frequent_key_is_spread_and_rows_match_a_plain_join(spark, shuffled_joins, how):
    # Book 0 has 90% of the ratings; book 7 and NULL have no parent.
    book = F.when(F.col("id") % 10 != 0, 0).when(F.col("id") % 100 == 0, None).otherwise(F.col("id") % 8)
    fact = spark.range(8000).select(F.col("id").alias("reader"), book.alias("book"))
    parent = spark.range(70).groupBy((F.col("id") % 7).alias("book")).agg(F.max("id").alias("top"))
    joined = spread_join(fact, parent, "book", how)
    plain = fact.join(parent, "book", how)
    assert joined.columns == plain.columns
    assert joined.exceptAll(plain).count() == 0 and plain.exceptAll(joined).count() == 0
    largest = joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < 4000


def test_rows_of_a_frequent_key_are_not_sorted(spark, shuffled_joins):
    fact = spark.range(100).select((F.col("id") % 3).alias("book"), F.col("id").alias("reader"))
    parent = spark.range(3).select(F.col("id").alias("book"), F.lit("title").alias("title"))
    plan = spread_join(fact, parent, "book")._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
