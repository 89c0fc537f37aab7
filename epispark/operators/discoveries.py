"""Which of many stored analyses stay significant once their number counts.

The Benjamini-Hochberg procedure needs every p-value's rank among all of them and
a minimum over all greater ones.  Both are put together from ranges of p-values:
ranks and minima within a range come from a window over that range alone, and a
table with one row per range carries them over to the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epispark.functions.stats import relative_risk_columns, tail_probability
from epispark.session import new_run_dir

COUNTS = ("cancer_patient_deaths", "cancer_patient_cases", "general_population_deaths", "general_population_cases")
# Smaller p-values count as 0.
LEAST_P = 1e-100


def exact_p_values(analyses: DataFrame) -> DataFrame:
    """Each analysis's id and p-value, precise for the smallest too; null
    where its counts allow none."""
    complete = reduce(lambda x, y: x & y, (F.col(c).isNotNull() for c in COUNTS))
    z = F.when(complete, relative_risk_columns(*map(F.col, COUNTS))["z_score"])
    p = tail_probability(F.col("z"))
    return analyses.select("id", z.alias("z")).select("id", F.when(p < LEAST_P, 0.0).otherwise(p).alias("p_value"))


def adjusted_p_values(tests: DataFrame) -> DataFrame:
    """Per different p_value its Benjamini-Hochberg adjustment over all rows:
    p_value, adjusted_p_value.  Null p-values are not tests."""
    spark = tests.sparkSession
    path = f"{new_run_dir(spark, 'p-value-ranges')}/ranges"
    counts = tests.filter(F.col("p_value").isNotNull()).groupBy("p_value").agg(F.count(F.lit(1)).alias("n"))
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once, as the bounds of the ranges may differ when they are sampled again.
    counts.repartitionByRange(slots, "p_value").withColumn("part", F.spark_partition_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    # One row per range, so these windows are small.
    in_order = Window.partitionBy().orderBy("part")
    parts = stored.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part",
        F.coalesce(F.sum("n").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy()).alias("tests"),
    )
    by_value = Window.partitionBy("part").orderBy("p_value")
    rank = F.col("before") + F.sum("n").over(by_value)
    ranked = stored.join(F.broadcast(parts), "part").select("part", "p_value", (F.col("tests") * F.col("p_value") / rank).alias("q"))
    later = ranked.groupBy("part").agg(F.min("q").alias("q")).select(
        "part", F.min("q").over(in_order.rowsBetween(1, Window.unboundedFollowing)).alias("later")
    )
    least = F.min("q").over(by_value.rowsBetween(0, Window.unboundedFollowing))
    return ranked.withColumn("least", least).join(F.broadcast(later), "part").select(
        "p_value", F.least("least", "later").alias("adjusted_p_value")
    )


def control_false_discoveries(analyses: DataFrame, rate: float = 0.05) -> DataFrame:
    """Every analysis with its p-value, the adjusted one, and whether it is a
    discovery when a share of `rate` of all discoveries may be false."""
    tests = exact_p_values(analyses)
    nothing = tests.filter(F.col("p_value").isNull()).withColumn("adjusted_p_value", F.lit(None).cast("double"))
    adjusted = tests.join(adjusted_p_values(tests), "p_value").select("id", "p_value", "adjusted_p_value")
    return adjusted.union(nothing).withColumn("discovery", F.col("adjusted_p_value") <= rate)
