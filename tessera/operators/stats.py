"""Statistics over DataFrames: correlations, chi-square tests, column summaries."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import ChiSquareTest, Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import global_row_number


def correlations(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pairs, Pearson correlation and Spearman rank correlation (ties share their mean rank) of two columns.

    Spearman ranks come from MLlib's distributed sort; only the 2 x 2 result reaches the driver.
    """
    spark = df.sparkSession
    both = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(F.col(x).cast("double").alias("x"),
                                                                        F.col(y).cast("double").alias("y"))
    agg = both.agg(F.count(F.lit(1)).alias("pairs"), F.corr("x", "y").alias("pearson")).first()
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="v").transform(both).select("v")
    spearman = float(Correlation.corr(vec, "v", "spearman").first()[0].toArray()[0, 1]) if agg["pairs"] > 1 else None
    return spark.createDataFrame([(agg["pairs"], agg["pearson"], spearman)],
                                 "pairs bigint, pearson double, spearman double")


def chi2_goodness_of_fit(df: DataFrame, col: str) -> DataFrame:
    """Chi-square test of the category counts of ``col`` (non-null) against a uniform distribution.

    Counts are aggregated in Spark; the test itself runs on the (bounded) vector of category counts.
    """
    from pyspark.mllib.linalg import Vectors as MVectors
    from pyspark.mllib.stat import Statistics

    spark = df.sparkSession
    counts = [float(r["c"]) for r in df.filter(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count(F.lit(1)).alias("c")).orderBy(col).collect()]
    res = Statistics.chiSqTest(MVectors.dense(counts))
    return spark.createDataFrame([(float(res.statistic), int(res.degreesOfFreedom), float(res.pValue))],
                                 "statistic double, dof int, p_value double")


def chi2_independence(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson chi-square test of independence of two categorical columns (no continuity correction)."""
    spark = df.sparkSession
    base = df.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    # one row per category of ``a``: the numbering window and the broadcast are bounded by the categories
    codes = base.select(a).distinct().withColumn("_ai", F.dense_rank().over(Window.orderBy(a)) - 1)
    coded = base.join(F.broadcast(codes), a).select(F.col("_ai").cast("double").alias("_a"),
                                                   F.col(b).cast("double").alias("_b"))
    vec = VectorAssembler(inputCols=["_a"], outputCol="features").transform(coded)
    r = ChiSquareTest.test(vec, "features", "_b").first()
    return spark.createDataFrame([(float(r.statistics[0]), int(r.degreesOfFreedom[0]), float(r.pValues[0]))],
                                 "statistic double, dof int, p_value double")


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: non-null count, mean, sample standard deviation, min and max (one pass, then unpivot)."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__stddev"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__count").alias("count"),
                                       F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
                                       F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
                              for c in cols]))
    return wide.select(rows)


def exact_percentiles(df: DataFrame, keys: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """For each group the percentiles named in ``shares`` (0 to 1), linearly interpolated, over its non-null values.

    All rows are numbered in order of group and value over range partitions, and a group's percentiles are read off
    the few numbers where they lie. So no task holds a group, even if most rows belong to one. NULL keys form groups.
    """
    # the last column parts equal values, whose order doesn't matter
    rows = df.select(*keys, F.col(value).alias("_v")).filter("_v is not null").withColumn(
        "_spread", F.monotonically_increasing_id())
    ranked = global_row_number(rows, [*keys, "_v", "_spread"], "_rank")
    groups = ranked.groupBy(*keys).agg(F.min("_rank").alias("_first"), (F.count("*") - 1).alias("_last"))
    picks = []
    for name, share in shares.items():
        place = F.col("_last") * F.lit(share)
        part = place - F.floor(place)
        picks += [F.struct(F.lit(name).alias("name"), (F.col("_first") + F.floor(place)).alias("_rank"), (1 - part).alias("weight")),
                  F.struct(F.lit(name).alias("name"), (F.col("_first") + F.ceil(place)).alias("_rank"), part.alias("weight"))]
    wanted = groups.select(*keys, F.inline(F.array(*picks)))
    return (wanted.join(ranked.select("_rank", "_v"), "_rank").groupBy(*keys)
            .agg(*[F.sum(F.when(F.col("name") == n, F.col("weight") * F.col("_v"))).alias(n) for n in shares]))
