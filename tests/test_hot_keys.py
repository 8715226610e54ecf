"""No task gets much more than its share of the rows, whatever the number of partitions."""

import pytest
from pyspark.sql import functions as F

from tidewater.operators.sequence import CHUNK, SplitOptions, running_aggregates, with_chunks

ROWS = 400_000


@pytest.mark.parametrize("partitions", [16, 2000])
def test_ranges_of_keys_fit_partitions(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    # Rows made up for the test: key 0 has a third of them, and the keys after it have ever fewer.
    rows = spark.range(ROWS, numPartitions=8).select(F.col("id").alias("at"), F.when(F.col("id") % 3 == 0, 0).otherwise(F.floor(F.exp(8 * F.rand(3)))).alias("key"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        cut = with_chunks(rows, ["key"], "at", SplitOptions(sample_fraction=0.2))
        largest = cut.groupBy("key", CHUNK).count().agg(F.max("count")).first()[0]
        assert largest <= 3 * ROWS / partitions
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_split_keys_count_right(spark):
    rows = spark.range(20_000).select(F.col("id").alias("at"), F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 7).alias("key"))
    got = running_aggregates(rows, ["key"], ["at"], {"n": ("count", F.lit(1))}, opts=SplitOptions(sample_fraction=0.5))
    assert got.groupBy("key").agg((F.max("n") - F.count("*")).alias("off"), F.count_distinct("n").alias("all"), F.max("n").alias("n")).where("off <> 0 or `all` <> n").count() == 0
