"""Jobs over network connection records (``connections``): summaries, encodings, clustering, anomaly
detection and attack classifiers."""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier,
                                       RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import evaluation as EV
from tessera.operators.iterative import materialize
from tessera.operators.relational import global_row_number
from tessera.operators.trees import tree_rules
from tessera.session import job_dir
from tessera.sources.tables import read_table
from tessera.sources.vectors import read_vectors, restore_columns, write_vectors

NUMERIC = ["duration", "src_bytes", "dst_bytes", "land", "wrong_fragment", "urgent", "hot", "num_failed_logins",
           "logged_in", "count", "srv_count", "serror_rate", "rerror_rate", "same_srv_rate", "diff_srv_rate"]
CATEGORICAL = ["protocol_type", "service", "flag"]
SEED = 42


def _conn(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "connections")


def numeric_columns(df: DataFrame) -> list[str]:
    """The numeric columns in table order."""
    return [f.name for f in df.schema.fields if f.dataType.typeName() in ("long", "integer", "double")]


# ---------------------------------------------------------------- counts and rule-based predictions

def connection_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (protocol, label)."""
    return _conn(spark, data_dir).groupBy("protocol_type", "label").agg(F.count(F.lit(1)).alias("rows"))


CONNECTION_LABEL_COUNTS_SQL = "SELECT protocol_type, label, count(*) AS rows FROM connections GROUP BY ALL"


def rule_predictions(df: DataFrame) -> DataFrame:
    """A fixed rule: icmp -> smurf., SYN without reply (S0) -> neptune., else normal."""
    pred = (F.when(F.col("protocol_type") == "icmp", "smurf.").when(F.col("flag") == "S0", "neptune.")
            .otherwise("normal."))
    return df.select("label", pred.alias("prediction"))


def attack_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (actual label, rule prediction)."""
    return EV.confusion_counts(rule_predictions(_conn(spark, data_dir)))


RULE_SQL = ("CASE WHEN protocol_type = 'icmp' THEN 'smurf.' WHEN flag = 'S0' THEN 'neptune.' ELSE 'normal.' END")
ATTACK_CONFUSION_MATRIX_SQL = f"SELECT label, {RULE_SQL} AS prediction, count(*) AS rows FROM connections GROUP BY ALL"


def attack_multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and weighted precision, recall, F1 and false-positive rate of the rule, and its accuracy."""
    return EV.multiclass_metrics(rule_predictions(_conn(spark, data_dir)))


ATTACK_MULTICLASS_METRICS_SQL = f"""
WITH p AS (SELECT label, {RULE_SQL} AS prediction FROM connections), n AS (SELECT count(*) AS n FROM p),
c AS (SELECT label AS class FROM p UNION SELECT prediction FROM p),
s AS (SELECT c.class, (SELECT count(*) FROM p WHERE label = c.class) AS actual,
             (SELECT count(*) FROM p WHERE prediction = c.class) AS predicted,
             (SELECT count(*) FROM p WHERE label = c.class AND prediction = c.class) AS tp FROM c),
m AS (SELECT class, actual, tp, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
             CASE WHEN actual > 0 THEN tp / actual ELSE 0.0 END AS recall,
             CASE WHEN n - actual > 0 THEN (predicted - tp) / (n - actual) ELSE 0.0 END AS fpr FROM s, n),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m)
SELECT class, precision, recall, f1, fpr, CAST(NULL AS DOUBLE) AS accuracy FROM f
UNION ALL
SELECT 'weighted', sum(precision * actual) / n, sum(recall * actual) / n, sum(f1 * actual) / n, sum(fpr * actual) / n, sum(tp) / n
FROM f, n GROUP BY n
"""


def cluster_label_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label entropy of the clustering protocol/flag: per (cluster, label), per cluster, and size-weighted overall."""
    df = _conn(spark, data_dir).withColumn("cluster", F.concat_ws("/", "protocol_type", "flag"))
    return EV.label_entropy(df, "cluster", "label")


CLUSTER_LABEL_ENTROPY_SQL = """
WITH c AS (SELECT protocol_type || '/' || flag AS cluster, label, count(*) AS rows FROM connections GROUP BY ALL),
z AS (SELECT cluster, sum(rows) AS n FROM c GROUP BY cluster),
e AS (SELECT c.cluster, z.n AS rows, -sum(c.rows / z.n * ln(c.rows / z.n)) AS entropy FROM c JOIN z USING (cluster) GROUP BY c.cluster, z.n)
SELECT cluster, label, rows, CAST(NULL AS DOUBLE) AS entropy FROM c
UNION ALL SELECT cluster, NULL, rows, entropy FROM e
UNION ALL SELECT NULL, NULL, sum(rows), sum(entropy * rows) / sum(rows) FROM e
"""


# ---------------------------------------------------------------- column statistics and matrices

def connection_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column: count, min, max, mean, sample variance, non-zeros, L1 and L2 norms (one pass)."""
    df = _conn(spark, data_dir)
    cols = numeric_columns(df)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
                 F.avg(x).alias(f"{c}__mean"), F.var_samp(x).alias(f"{c}__var"), F.count_if(x != 0).alias(f"{c}__nz"),
                 F.sum(F.abs(x)).alias(f"{c}__l1"), F.sqrt(F.sum(x * x)).alias(f"{c}__l2")]
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column"), F.col(f"{c}__n").alias("count"), F.col(f"{c}__min").alias("min"),
        F.col(f"{c}__max").alias("max"), F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__var").alias("variance"),
        F.col(f"{c}__nz").alias("nonzeros"), F.col(f"{c}__l1").alias("l1"), F.col(f"{c}__l2").alias("l2")) for c in cols])))


def _summary_sql(cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", count({c}) AS count, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max, "
        f"avg({c}) AS mean, var_samp({c}) AS variance, count(*) FILTER (WHERE {c} <> 0) AS nonzeros, "
        f"CAST(sum(abs({c})) AS DOUBLE) AS l1, sqrt(sum(CAST({c} AS DOUBLE) * {c})) AS l2 FROM connections" for c in cols)


CONNECTION_COLUMN_SUMMARY_SQL = _summary_sql(["duration", "src_bytes", "dst_bytes", "land", "wrong_fragment", "urgent",
                                              "hot", "num_failed_logins", "logged_in", "count", "srv_count",
                                              "serror_rate", "rerror_rate", "same_srv_rate", "diff_srv_rate"])


def connection_dictionary_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based ids of every (column, value) of the categorical columns, in (column, value) order."""
    df = _conn(spark, data_dir)
    pairs = (df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                          for c in CATEGORICAL])))
             .filter(F.col("value").isNotNull()).distinct())
    return global_row_number(pairs, ["column", "value"], "id").select("column", "value", (F.col("id") - 1).alias("id"))


CONNECTION_DICTIONARY_IDS_SQL = """
WITH p AS (SELECT DISTINCT 'protocol_type' AS "column", protocol_type AS value FROM connections
           UNION SELECT 'service', service FROM connections UNION SELECT 'flag', flag FROM connections)
SELECT "column", value, row_number() OVER (ORDER BY "column", value) - 1 AS id FROM p WHERE value IS NOT NULL
"""


def connection_category_slots(spark: SparkSession, data_dir: str, max_categories: int = 4) -> DataFrame:
    """Numeric slots with at most ``max_categories`` distinct values, each value re-indexed 0.. ascending."""
    df = _conn(spark, data_dir)
    cols = numeric_columns(df)
    long = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("slot"), F.col(c).cast("double").alias("value"))
                                        for i, c in enumerate(cols)]))).distinct()
    small = long.groupBy("slot").agg(F.count(F.lit(1)).alias("_k")).filter(F.col("_k") <= max_categories)
    kept = long.join(small, "slot", "left_semi")
    # at most max_categories rows per slot reach the numbering window
    return kept.select(F.col("slot").cast("int"), "value",
                       (F.row_number().over(Window.partitionBy("slot").orderBy("value")) - 1).cast("int").alias("category"))


def connection_gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """AᵀA for A = [duration, src_bytes, dst_bytes, count] over all rows, as (i, j, value)."""
    cols = ["duration", "src_bytes", "dst_bytes", "count"]
    df = _conn(spark, data_dir)
    wide = df.agg(*[F.sum(F.col(a).cast("double") * F.col(b).cast("double")).alias(f"g{i}_{j}")
                    for i, a in enumerate(cols) for j, b in enumerate(cols)])
    return wide.select(F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(f"g{i}_{j}").alias("value"))
                                          for i in range(4) for j in range(4)])))


CONNECTION_GRAM_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT {i} AS i, {j} AS j, sum(CAST({a} AS DOUBLE) * CAST({b} AS DOUBLE)) AS value FROM connections"
    for i, a in enumerate(["duration", "src_bytes", "dst_bytes", "count"])
    for j, b in enumerate(["duration", "src_bytes", "dst_bytes", "count"]))


def connection_pca(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Leading principal components of the numeric columns: eigenvalues of the sample covariance and unit
    loadings (largest-magnitude coordinate positive).

    Means, then centred cross-products, are two distributed aggregates; only the p x p covariance (p = 16)
    is decomposed on the driver.
    """
    df = _conn(spark, data_dir)
    cols = numeric_columns(df)
    p = len(cols)
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols], F.count(F.lit(1)).alias("_n")).first()
    cen = [F.col(c).cast("double") - F.lit(means[c]) for c in cols]
    cross = df.agg(*[F.sum(cen[i] * cen[j]).alias(f"c{i}_{j}") for i in range(p) for j in range(i, p)]).first()
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = cross[f"c{i}_{j}"] / (means["_n"] - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    rows = []
    for idx, o in enumerate(order):
        v = vecs[:, o]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        rows.append((idx, float(vals[o]), [float(x) for x in v]))
    return spark.createDataFrame(rows, "index int, variance double, loadings array<double>")


def connection_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """x = [duration, src_bytes, dst_bytes, count] per row with standard (÷ sample sd), population z-score
    and min-max versions; the statistics are one aggregate whose few numbers are applied as literals."""
    cols = ["duration", "src_bytes", "dst_bytes", "count"]
    df = _conn(spark, data_dir)
    x = [F.col(c).cast("double") for c in cols]
    s = df.agg(*[F.stddev_samp(v).alias(f"sd{i}") for i, v in enumerate(x)],
               *[F.stddev_pop(v).alias(f"pd{i}") for i, v in enumerate(x)],
               *[F.avg(v).alias(f"m{i}") for i, v in enumerate(x)],
               *[F.min(v).alias(f"lo{i}") for i, v in enumerate(x)],
               *[F.max(v).alias(f"hi{i}") for i, v in enumerate(x)]).first()
    std, zpop, mm = [], [], []
    for i, v in enumerate(x):
        sd, pd_, m, lo, hi = s[f"sd{i}"], s[f"pd{i}"], s[f"m{i}"], s[f"lo{i}"], s[f"hi{i}"]
        std.append(v / F.lit(sd) if sd else F.lit(0.0))
        zpop.append((v - F.lit(m)) / F.lit(pd_) if pd_ else v - F.lit(m))
        mm.append((v - F.lit(lo)) / F.lit(hi - lo) if hi != lo else F.lit(0.5))
    return df.select(F.array(*x).alias("x"), F.array(*std).alias("standard"), F.array(*zpop).alias("zpop"),
                     F.array(*mm).alias("minmax"))


def connection_stratified_sample(spark: SparkSession, data_dir: str, fractions: dict | None = None,
                                 default_fraction: float = 0.1, seed: int = SEED) -> DataFrame:
    """Repeatable per-label Bernoulli sample: each label keeps its given fraction (others the default).

    The draw is a hash of the row's columns, its label and the seed, so the same table always gives the same
    sample regardless of partitioning; identical rows are told apart by their rank among copies.
    """
    fractions = fractions or {"normal.": 0.05, "smurf.": 0.02, "neptune.": 0.05}
    df = _conn(spark, data_dir)
    frac = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in fractions.items() for x in kv]), F.col("label")),
                      F.lit(default_fraction)) if fractions else F.lit(default_fraction)
    copies = Window.partitionBy(*df.columns).orderBy(F.lit(1))
    draw = F.pmod(F.xxhash64(*df.columns, "_copy", F.lit(seed)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return (df.withColumn("_copy", F.row_number().over(copies)).filter(draw < frac).drop("_copy"))


# ---------------------------------------------------------------- clustering and anomalies

def _scaled_numeric(df: DataFrame) -> tuple[DataFrame, list[str]]:
    cols = numeric_columns(df)
    asm = VectorAssembler(inputCols=cols, outputCol="raw")
    sc = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    model = Pipeline(stages=[asm, sc]).fit(df)
    return model.transform(df), cols


def connection_kmeans(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """k-means of the standardised numeric columns: per cluster its size, centre and squared error."""
    x, _ = _scaled_numeric(_conn(spark, data_dir))
    model = KMeans(k=k, seed=SEED, maxIter=20).fit(x)
    centres = model.clusterCenters()
    pred = model.transform(x)
    sq = F.aggregate(F.zip_with(vector_to_array("features"), F.element_at(
        F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres]), F.col("prediction") + 1),
        lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)
    per = pred.groupBy(F.col("prediction").alias("cluster")).agg(F.count(F.lit(1)).alias("size"),
                                                                 F.sum(sq).alias("squared_error"))
    cdf = spark.createDataFrame([(i, [float(v) for v in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>")
    return per.join(cdf, "cluster").select("cluster", "size", "centre", "squared_error")


def _nearest_distance(pred: DataFrame, centres) -> DataFrame:
    """Euclidean distance of each row to its assigned centre (centres are k small literal vectors)."""
    table = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    d2 = F.aggregate(F.zip_with(vector_to_array("features"), F.element_at(table, F.col("prediction") + 1),
                                lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)
    return pred.withColumn("distance", F.sqrt(d2))


def connection_kmeans_sweep(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (5, 10, 15, 20, 25, 30, 35, 40)) -> DataFrame:
    """For each k: mean distance to the nearest centre and size-weighted label entropy of the clusters."""
    x, _ = _scaled_numeric(_conn(spark, data_dir))
    x = x.select("features", "label").persist()
    rows = []
    for k in ks:
        model = KMeans(k=k, seed=SEED, maxIter=20, tol=1e-6).fit(x)
        pred = _nearest_distance(model.transform(x), model.clusterCenters())
        mean_d = pred.agg(F.avg("distance")).first()[0]
        ent = EV.label_entropy(pred, "prediction", "label").filter(F.col("cluster").isNull()).first()["entropy"]
        rows.append((k, float(mean_d), float(ent)))
    x.unpersist()
    return spark.createDataFrame(rows, "k int, mean_distance double, entropy double")


def connection_anomalies(spark: SparkSession, data_dir: str, k: int = 150, rank: int = 100) -> DataFrame:
    """Encode categories one-hot, standardise, cluster with k-means, and flag rows strictly farther from their
    centre than the ``rank``-th largest distance (so at most rank - 1 rows)."""
    df = _conn(spark, data_dir)
    cols = numeric_columns(df)
    idx = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                        dropLast=False, handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + cols, outputCol="raw")
    sc = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    # vectors take many times the space of the columns they come from, so the columns are spread before they are cached
    spread = df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    x = Pipeline(stages=[idx, ohe, asm, sc]).fit(df).transform(spread).select(*df.columns, "features").persist()
    model = KMeans(k=k, seed=SEED, maxIter=20).fit(x)
    pred = _nearest_distance(model.transform(x), model.clusterCenters())
    threshold = pred.select("distance").orderBy(F.desc("distance")).limit(rank).agg(F.min("distance")).first()[0]
    out = pred.filter(F.col("distance") > F.lit(threshold)).select(*df.columns, F.col("prediction").alias("cluster"),
                                                                   "distance")
    return out


# ---------------------------------------------------------------- classifiers

def connection_attack_forest(spark: SparkSession, data_dir: str, trees: int = 10) -> DataFrame:
    """Random forest of the label; grid over impurity x depth x bins ranked by validation accuracy, best refitted
    on train + validation and scored on test (80/10/10 split)."""
    df = _conn(spark, data_dir)
    cols = numeric_columns(df)
    li = StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep")
    ci = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"{c}_i" for c in CATEGORICAL] + cols, outputCol="features")
    x = Pipeline(stages=[li, ci, asm]).fit(df).transform(df).select("features", "y")
    n_cats = max(df.agg(*[F.count_distinct(c) for c in CATEGORICAL]).first())
    train, valid, test = x.randomSplit([0.8, 0.1, 0.1], seed=SEED)
    train, valid = train.persist(), valid.persist()
    ev = MulticlassClassificationEvaluator(labelCol="y", predictionCol="prediction", metricName="accuracy")
    best = None
    for impurity in ("gini", "entropy"):
        for depth in (4, 10, 20):
            for bins in (32, 100):
                rf = RandomForestClassifier(labelCol="y", numTrees=trees, impurity=impurity, maxDepth=depth,
                                            maxBins=max(bins, n_cats + 1), seed=SEED)
                acc = ev.evaluate(rf.fit(train).transform(valid))
                if best is None or acc > best[0]:
                    best = (acc, impurity, depth, bins)
    _, impurity, depth, bins = best
    rf = RandomForestClassifier(labelCol="y", numTrees=trees, impurity=impurity, maxDepth=depth,
                                maxBins=max(bins, n_cats + 1), seed=SEED)
    model = rf.fit(train.unionByName(valid))
    acc = ev.evaluate(model.transform(test))
    n_test = test.count()
    train.unpersist()
    valid.unpersist()
    return spark.createDataFrame([(impurity, depth, bins, n_test, float(acc))],
                                 "impurity string, depth int, bins int, test_rows bigint, accuracy double")


def connection_attack_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic regression and a small neural network (inputs-5-4-classes) on standardised numbers."""
    df = _conn(spark, data_dir)
    x, cols = _scaled_numeric(df)
    x = StringIndexer(inputCol="label", outputCol="y").fit(x).transform(x).select("features", "y")
    n_classes = int(x.agg(F.max("y")).first()[0]) + 1
    train, test = x.randomSplit([0.8, 0.2], seed=SEED)
    train = train.persist()
    acc = MulticlassClassificationEvaluator(labelCol="y", metricName="accuracy")
    f1 = MulticlassClassificationEvaluator(labelCol="y", metricName="weightedFMeasure")
    models = {
        "logistic": LogisticRegression(labelCol="y", family="multinomial", maxIter=100),
        "mlp": MultilayerPerceptronClassifier(labelCol="y", layers=[len(cols), 5, 4, n_classes], maxIter=100, seed=SEED),
    }
    rows = []
    n_test = test.count()
    for name, est in models.items():
        p = est.fit(train).transform(test)
        rows.append((name, n_test, float(acc.evaluate(p)), float(f1.evaluate(p))))
    train.unpersist()
    return spark.createDataFrame(rows, "model string, test_rows bigint, accuracy double, weighted_f1 double")


def normal_traffic_boosted(spark: SparkSession, data_dir: str, rounds: int = 100, depth: int = 5) -> DataFrame:
    """Boosted trees for normal vs attack: categories coded by a training-set dictionary (unseen values get their
    own id), negative numbers clamped to 0; AUC and accuracy on a random 20% test part."""
    df = _conn(spark, data_dir)
    cols = numeric_columns(df)
    df = df.select(*[F.greatest(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols], *CATEGORICAL,
                   F.when(F.col("label") == "normal.", 1.0).otherwise(0.0).alias("y"))
    train, test = df.randomSplit([0.8, 0.2], seed=SEED)
    ci = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"{c}_i" for c in CATEGORICAL] + cols, outputCol="features")
    most = max(df.agg(*[F.count_distinct(c) for c in CATEGORICAL]).first())
    gbt = GBTClassifier(labelCol="y", maxIter=rounds, maxDepth=depth, seed=SEED, maxBins=max(128, most + 1))
    model = Pipeline(stages=[ci, asm, gbt]).fit(train)
    p = model.transform(test).persist()
    auc = BinaryClassificationEvaluator(labelCol="y", rawPredictionCol="rawPrediction", metricName="areaUnderROC").evaluate(p)
    stats = p.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("prediction") == F.col("y")).cast("double")).alias("a")).first()
    p.unpersist()
    return spark.createDataFrame([(stats["n"], float(auc), float(stats["a"]))], "test_rows bigint, auc double, accuracy double")


def service_index_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered service index (ties by value) and its one-hot code with the last category dropped."""
    df = _conn(spark, data_dir)
    model = StringIndexer(inputCol="service", outputCol="index", stringOrderType="frequencyDesc").fit(df)
    counts = df.groupBy("service").agg(F.count(F.lit(1)).alias("rows"))
    idx = model.transform(counts)
    ohe = OneHotEncoder(inputCol="index", outputCol="_v", dropLast=True).fit(idx)
    return (ohe.transform(idx).select("service", "rows", F.col("index").cast("int"),
                                      vector_to_array("_v").alias("one_hot")))


SERVICE_INDEX_ONE_HOT_SQL = """
WITH c AS (SELECT service, count(*) AS rows FROM connections GROUP BY service),
i AS (SELECT service, rows, CAST(row_number() OVER (ORDER BY rows DESC, service) - 1 AS INTEGER) AS index,
             count(*) OVER () AS k FROM c)
SELECT service, rows, index, list_transform(range(k - 1), lambda x: CASE WHEN x = index THEN 1.0 ELSE 0.0 END) AS one_hot FROM i
"""


def connection_tree_rules(spark: SparkSession, data_dir: str, depth: int = 4) -> DataFrame:
    """One decision tree of the label, trained from labelled-vector files, as rules with their hit rates.

    A random 70% of the rows train the tree; ``test_rows`` and ``test_correct`` count among the others.
    """
    path = os.path.join(job_dir(spark, "connection_tree_rules"), "vectors")
    layout = write_vectors(_conn(spark, data_dir), "label", path)
    # written, since the split has to be the same for training and counting
    rows = materialize(read_vectors(spark, path, layout).withColumn("_test", F.rand(SEED) < 0.3))
    train = rows.filter("not _test").withMetadata("features", layout.metadata())
    most = max(len(known) for _, _, known in layout.columns if known is not None)
    model = DecisionTreeClassifier(impurity="gini", maxDepth=depth, maxBins=max(100, most), seed=SEED).fit(train)
    rules = tree_rules(model, layout)
    leaf = F.coalesce(*[F.when(r.holds, i) for i, r in enumerate(rules)])
    known = F.array(*[F.struct(F.lit(r.text).alias("rule"), F.lit(r.prediction).alias("prediction")) for r in rules])
    table = restore_columns(rows, layout).select(leaf.alias("leaf"), "label", "_test")
    table = table.select("leaf", "_test", known[F.col("leaf")].alias("r"), (known[F.col("leaf")]["prediction"] == F.col("label")).alias("hit"))
    return table.groupBy("leaf", "r.rule", "r.prediction").agg(
        F.count("*").alias("rows"), F.count_if("hit").alias("correct"), F.count_if("_test").alias("test_rows"),
        F.count_if(F.col("_test") & F.col("hit")).alias("test_correct"))
