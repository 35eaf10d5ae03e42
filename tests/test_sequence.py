"""Running totals and previous rows over sliced tables equal a plain window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from rowgate.operators.sequence import previous_in_groups, running_totals


def _different(found, wanted):
    return found.exceptAll(wanted).count() + wanted.exceptAll(found).count()


def test_totals_of_many_ties_and_nulls_match_plain_window(spark):
    df = spark.range(20_000).select(
        F.when(F.col("id") % 9 > 0, F.col("id") * 7919 % 50).alias("k"), (F.col("id") * 31 % 20_000).alias("id"), F.lit("x").alias("note")
    )
    order = [F.col("k").asc_nulls_last(), F.col("id").desc()]
    found = running_totals(df, order, {"n": F.lit(1), "total": F.col("id")})
    window = Window.partitionBy(F.lit(0)).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    wanted = df.withColumn("n", F.row_number().over(window).cast("bigint")).withColumn("total", F.sum("id").over(window))
    assert _different(found, wanted) == 0


def test_equal_rows_get_different_numbers(spark):
    df = spark.range(500).select(F.lit(1).alias("k"))
    assert sorted(r.n for r in running_totals(df, [F.col("k")], {"n": F.lit(1)}).collect()) == list(range(1, 501))


def test_no_rows_give_no_rows(spark):
    df = spark.createDataFrame([], "g string, k double")
    assert running_totals(df, [F.col("k")], {"n": F.lit(1)}).count() == 0
    assert previous_in_groups(df, "g", "k", ["k"]).count() == 0


def test_previous_rows_of_one_large_group_match_plain_lag(spark):
    large = spark.range(1_100_000).select(F.lit("large").alias("g"), (F.col("id") * 3 + 1).cast("double").alias("k"))
    small = spark.range(900).select(
        F.when(F.col("id") % 3 > 0, F.concat(F.lit("g"), F.col("id") % 3)).alias("g"), (F.col("id") * 9_999).cast("double").alias("k")
    )
    df = large.unionByName(small).withColumn("v", F.when(F.hash("k") % 5 != 0, F.hash("k"))).withColumn("note", F.lit("x"))
    window = Window.partitionBy("g").orderBy("k")
    wanted = df.withColumn("prev_k", F.lag("k").over(window)).withColumn("prev_v", F.lag("v").over(window))
    assert _different(previous_in_groups(df, "g", "k", ["k", "v"]), wanted) == 0
