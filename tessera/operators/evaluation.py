"""Model evaluation over any table of predictions: threshold curves, areas, confusion and error metrics.

Curves need running sums in score order. They are computed without a single-task window: the distinct scores
are range-partitioned, each partition takes its local running sums in one pass, and a per-partition offset
(one row per partition) is added.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def prefix_sums(df: DataFrame, order: str, values: list[str], descending: bool = False) -> DataFrame:
    """Running sums of ``values`` in ``order`` (unique per row), plus the row position ``_pos`` (1-based)."""
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.desc(order) if descending else F.asc(order)
    ranged = df.repartitionByRange(n_parts, key).sortWithinPartitions(key)
    out_schema = T.StructType(list(ranged.schema.fields) + [T.StructField("_part", T.IntegerType())]
                              + [T.StructField(f"_cum_{v}", T.DoubleType()) for v in values]
                              + [T.StructField("_cum_rows", T.LongType())])

    def local(batches):
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        carry = {v: 0.0 for v in values}
        rows = 0
        for pdf in batches:
            pdf = pdf.copy()
            pdf["_part"] = part
            for v in values:
                c = pdf[v].astype("float64").cumsum() + carry[v]
                pdf[f"_cum_{v}"] = c
                if len(c):
                    carry[v] = float(c.iloc[-1])
            pdf["_cum_rows"] = pd.Series(range(rows + 1, rows + len(pdf) + 1), index=pdf.index, dtype="int64")
            rows += len(pdf)
            yield pdf

    loc = ranged.mapInPandas(local, out_schema)
    totals = loc.groupBy("_part").agg(*[F.max(f"_cum_{v}").alias(f"_t_{v}") for v in values],
                                      F.max("_cum_rows").alias("_t_rows"))
    # one row per partition: bounded window and broadcast
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_t_{v}").over(w), F.lit(0.0)).alias(f"_o_{v}") for v in values],
                            F.coalesce(F.sum("_t_rows").over(w), F.lit(0)).alias("_o_rows"))
    res = loc.join(F.broadcast(offsets), "_part")
    return res.select(*df.columns, *[(F.col(f"_cum_{v}") + F.col(f"_o_{v}")).alias(f"cum_{v}") for v in values],
                      (F.col("_cum_rows") + F.col("_o_rows")).alias("_pos"))


def binary_curves(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Per distinct score t (predict positive when score >= t): tp, fp, precision, recall, f1, fpr."""
    per = df.groupBy(F.col(score).alias("threshold")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("neg"))
    totals = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) != 1).alias("n")).first()
    p, n = totals["p"], totals["n"]
    cum = prefix_sums(per, "threshold", ["pos", "neg"], descending=True)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    precision = tp / (tp + fp)
    recall = tp / F.lit(p) if p else F.lit(None).cast("double")
    f1 = F.when((precision + recall) == 0, F.lit(0.0)).otherwise(2 * precision * recall / (precision + recall))
    fpr = fp / F.lit(n) if n else F.lit(None).cast("double")
    return cum.select("threshold", tp.cast("long").alias("tp"), fp.cast("long").alias("fp"),
                      precision.alias("precision"), recall.alias("recall"), f1.alias("f1"), fpr.alias("fpr"), "_pos")


def binary_auc(curves: DataFrame) -> DataFrame:
    """Trapezoid areas under the ROC curve ((0,0), points by falling threshold, (1,1)) and the PR curve
    ((0, first precision), points by falling threshold). Consecutive points are paired by an equi-join on
    their position, so no global window is needed."""
    cur = curves.select("_pos", "recall", "precision", "fpr")
    prev = cur.select((F.col("_pos") + 1).alias("_pos"), F.col("recall").alias("r0"),
                      F.col("precision").alias("p0"), F.col("fpr").alias("f0"))
    j = cur.join(prev, "_pos", "left")
    r0 = F.coalesce("r0", F.lit(0.0))
    f0 = F.coalesce("f0", F.lit(0.0))
    roc_part = (F.col("fpr") - f0) * (F.col("recall") + r0) / 2
    pr_start = F.when(F.col("_pos") == 1, F.col("precision")).otherwise(F.col("p0"))
    pr_part = (F.col("recall") - r0) * (F.col("precision") + pr_start) / 2
    agg = j.agg(F.sum(roc_part).alias("_roc"), F.sum(pr_part).alias("_pr"),
                F.max_by(F.struct("fpr", "recall"), "_pos").alias("_last"))
    tail = (F.lit(1.0) - F.col("_last.fpr")) * (F.lit(1.0) + F.col("_last.recall")) / 2
    return agg.select((F.col("_roc") + tail).alias("roc_auc"), F.col("_pr").alias("pr_auc"))


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (actual, predicted) pair that occurs."""
    return df.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("rows"))


def multiclass_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per class (seen as label or prediction): precision, recall, f1, fpr; plus a 'weighted' row (weights =
    actual class sizes) that also carries the overall accuracy."""
    cm = confusion_counts(df, label, prediction)
    actual = cm.groupBy(F.col(label).alias("class")).agg(F.sum("rows").alias("actual"))
    predicted = cm.groupBy(F.col(prediction).alias("class")).agg(F.sum("rows").alias("predicted"))
    tp = cm.filter(F.col(label) == F.col(prediction)).select(F.col(label).alias("class"), F.col("rows").alias("tp"))
    n = df.count()
    classes = actual.join(predicted, "class", "full").join(tp, "class", "left").fillna(0, ["actual", "predicted", "tp"])
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    recall = F.when(F.col("actual") > 0, F.col("tp") / F.col("actual")).otherwise(0.0)
    f1 = F.when((precision + recall) == 0, 0.0).otherwise(2 * precision * recall / (precision + recall))
    fp = F.col("predicted") - F.col("tp")
    fpr = F.when(F.lit(n) - F.col("actual") > 0, fp / (F.lit(n) - F.col("actual"))).otherwise(0.0)
    per = classes.select("class", "actual", precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
                         fpr.alias("fpr"), "tp")
    weighted = per.agg(*[(F.sum(F.col(m) * F.col("actual")) / F.lit(n)).alias(m) for m in ("precision", "recall", "f1", "fpr")],
                       (F.sum("tp") / F.lit(n)).alias("accuracy")).select(F.lit("weighted").alias("class"), "*")
    return (per.select(F.col("class").cast("string"), "precision", "recall", "f1", "fpr",
                       F.lit(None).cast("double").alias("accuracy"))
            .unionByName(weighted))


def regression_metrics(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """mse, rmse, mae, r2, explained variance (mean of (prediction - mean label)^2), msle and rmsle."""
    stats = df.agg(F.avg(label).alias("_m")).first()["_m"]
    d = F.col(prediction) - F.col(label)
    msle_term = F.pow(F.log1p(F.col(prediction)) - F.log1p(F.col(label)), 2)
    agg = df.agg(F.avg(d * d).alias("mse"), F.avg(F.abs(d)).alias("mae"),
                 F.sum(d * d).alias("_ssr"), F.sum(F.pow(F.col(label) - F.lit(stats), 2)).alias("_sst"),
                 F.avg(F.pow(F.col(prediction) - F.lit(stats), 2)).alias("explained_variance"),
                 F.avg(msle_term).alias("msle"))
    return agg.select("mse", F.sqrt("mse").alias("rmse"), "mae", (F.lit(1.0) - F.col("_ssr") / F.col("_sst")).alias("r2"),
                      "explained_variance", "msle", F.sqrt("msle").alias("rmsle"))


def chance_accuracy(train: DataFrame, valid: DataFrame, label: str = "label") -> DataFrame:
    """Sum over label values of (share in train) x (share in validation), shares paired by label value."""
    def shares(df: DataFrame, name: str) -> DataFrame:
        return (df.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
                .select(label, (F.col("_c") / F.sum("_c").over(Window.partitionBy())).alias(name)))
    # one row per label value: the windows see only the label histogram
    j = shares(train, "_a").join(shares(valid, "_b"), label)
    return j.agg(F.coalesce(F.sum(F.col("_a") * F.col("_b")), F.lit(0.0)).alias("chance_accuracy"))


def label_entropy(df: DataFrame, cluster: str, label: str) -> DataFrame:
    """Per (cluster, label) counts; per cluster (label NULL) size and entropy -sum p ln p; and an overall row
    (cluster and label NULL) with the size-weighted mean entropy."""
    cl = df.groupBy(cluster, label).agg(F.count(F.lit(1)).alias("rows"))
    sizes = cl.groupBy(cluster).agg(F.sum("rows").alias("_n"))
    ent = (cl.join(sizes, cluster).withColumn("_p", F.col("rows") / F.col("_n"))
           .groupBy(cluster).agg(F.first("_n").alias("rows"), (-F.sum(F.col("_p") * F.log("_p"))).alias("entropy")))
    overall = ent.agg(F.sum("rows").alias("rows"), (F.sum(F.col("entropy") * F.col("rows")) / F.sum("rows")).alias("entropy"))
    return (cl.select(F.col(cluster).cast("string").alias("cluster"), F.col(label).cast("string").alias("label"),
                      F.col("rows").cast("long"), F.lit(None).cast("double").alias("entropy"))
            .unionByName(ent.select(F.col(cluster).cast("string").alias("cluster"), F.lit(None).cast("string").alias("label"),
                                    F.col("rows").cast("long"), "entropy"))
            .unionByName(overall.select(F.lit(None).cast("string").alias("cluster"), F.lit(None).cast("string").alias("label"),
                                        F.col("rows").cast("long"), "entropy")))
