"""Jobs over the passenger manifest (``passengers``): derived features, survival statistics and models."""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import (Bucketizer, OneHotEncoder, QuantileDiscretizer, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import honorific
from tessera.operators import evaluation as EV
from tessera.operators import stats as ST
from tessera.session import job_dir
from tessera.sources.tables import table_path

PASSENGER_SCHEMA = T.StructType([
    T.StructField("passenger_id", T.LongType()), T.StructField("pclass", T.IntegerType()),
    T.StructField("full_name", T.StringType()), T.StructField("sex", T.StringType()),
    T.StructField("age", T.DoubleType()), T.StructField("sibsp", T.IntegerType()),
    T.StructField("parch", T.IntegerType()), T.StructField("ticket", T.StringType()),
    T.StructField("fare", T.DoubleType()), T.StructField("cabin", T.StringType()),
    T.StructField("embarked", T.StringType()), T.StructField("survived", T.IntegerType()),
])
SEED = 42


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest read with its declared schema (no inference)."""
    return spark.read.schema(PASSENGER_SCHEMA).parquet(table_path(data_dir, "passengers"))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest(spark, data_dir).filter(F.col("survived").isNotNull())


# ---------------------------------------------------------------- derived columns

def passenger_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised honorific title of every passenger (NULL when the name has none)."""
    return manifest(spark, data_dir).select("passenger_id", honorific("full_name").alias("title"))


TITLES_SQL = """
SELECT passenger_id, CASE WHEN NOT regexp_matches(full_name, '^[^,]*,[^.]*\\.') THEN NULL
  WHEN t IN ('Lady', 'the Countess', 'Capt', 'Col', 'Don', 'Dr', 'Major', 'Rev', 'Sir', 'Jonkheer', 'Dona') THEN 'Rare'
  WHEN t IN ('Ms', 'Mlle') THEN 'Miss' WHEN t = 'Mme' THEN 'Mrs' ELSE t END AS title
FROM (SELECT *, trim(regexp_extract(full_name, '^[^,]*,([^.]*)\\.', 1)) AS t FROM passengers)
"""
PASSENGER_TITLES_SQL = TITLES_SQL


def with_imputed_age(df: DataFrame) -> DataFrame:
    """Add ``title``, and fill missing ``age`` with the exact median age of the passenger's title group."""
    t = df.withColumn("title", honorific("full_name"))
    med = t.filter(F.col("age").isNotNull() & F.col("title").isNotNull()).groupBy("title") \
        .agg(F.percentile("age", 0.5).alias("_median"))
    return (t.join(med, "title", "left")
            .withColumn("imputed", F.col("age").isNull() & F.col("_median").isNotNull())
            .withColumn("age", F.coalesce("age", "_median")).drop("_median"))


def impute_age_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ages filled with the interpolated median age of the passenger's title."""
    return with_imputed_age(manifest(spark, data_dir)).select("passenger_id", "title", "age", "imputed")


IMPUTE_AGE_BY_TITLE_SQL = f"""
WITH t AS ({TITLES_SQL}), p AS (SELECT p.*, t.title FROM passengers p JOIN t USING (passenger_id)),
m AS (SELECT title, quantile_cont(age, 0.5) AS med FROM p WHERE age IS NOT NULL AND title IS NOT NULL GROUP BY title)
SELECT passenger_id, p.title, coalesce(age, med) AS age, age IS NULL AND med IS NOT NULL AS imputed
FROM p LEFT JOIN m ON p.title = m.title
"""


def fare_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare interval index over splits -inf, 10, 30, 100, +inf, and an adult flag (age strictly above 18)."""
    df = manifest(spark, data_dir)
    b = Bucketizer(splits=[float("-inf"), 10.0, 30.0, 100.0, float("inf")], inputCol="fare", outputCol="_b",
                   handleInvalid="keep")
    out = b.transform(df.filter(F.col("fare").isNotNull())).select("passenger_id", F.col("_b").cast("int").alias("fare_bucket"))
    adult = F.when(F.col("age").isNull(), F.lit(None).cast("double")).when(F.col("age") > 18, 1.0).otherwise(0.0)
    return (df.select("passenger_id", adult.alias("adult")).join(out, "passenger_id", "left")
            .select("passenger_id", "fare_bucket", "adult"))


FARE_BUCKETS_SQL = """
SELECT passenger_id, CAST(CASE WHEN fare IS NULL THEN NULL WHEN fare < 10 THEN 0 WHEN fare < 30 THEN 1
  WHEN fare < 100 THEN 2 ELSE 3 END AS INTEGER) AS fare_bucket,
  CASE WHEN age IS NULL THEN NULL WHEN age > 18 THEN 1.0 ELSE 0.0 END AS adult FROM passengers
"""


def fare_quantile_bins(spark: SparkSession, data_dir: str, bins: int = 3) -> DataFrame:
    """Equal-frequency fare bins from approximate quantiles (relative error 0.001)."""
    df = manifest(spark, data_dir)
    qd = QuantileDiscretizer(numBuckets=bins, inputCol="fare", outputCol="_b", relativeError=0.001,
                             handleInvalid="keep")
    fares = df.filter(F.col("fare").isNotNull())
    binned = qd.fit(fares).transform(fares).select("passenger_id", F.col("_b").cast("int").alias("fare_bin"))
    return df.select("passenger_id").join(binned, "passenger_id", "left")


# ---------------------------------------------------------------- survival statistics

def survival_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate over every subset of (class, sex, port), with grouping ids."""
    return (_labelled(spark, data_dir).cube("pclass", "sex", "embarked")
            .agg(F.grouping_id().cast("int").alias("grouping_id"), F.avg("survived").alias("survival_rate"),
                 F.count(F.lit(1)).alias("passengers")))


SURVIVAL_RATE_CUBE_SQL = """
SELECT pclass, sex, embarked, CAST(grouping(pclass, sex, embarked) AS INTEGER) AS grouping_id,
       avg(survived) AS survival_rate, count(*) AS passengers
FROM passengers WHERE survived IS NOT NULL GROUP BY CUBE (pclass, sex, embarked)
"""


def survival_rates_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate per value of each of pclass, sex, sibsp, parch, embarked and title."""
    df = _labelled(spark, data_dir).withColumn("title", honorific("full_name"))
    feats = ["pclass", "sex", "sibsp", "parch", "embarked", "title"]
    long = df.select("survived", F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
                                                      for f in feats])))
    return long.groupBy("feature", "value").agg(F.avg("survived").alias("survival_rate"),
                                                F.count(F.lit(1)).alias("passengers"))


SURVIVAL_RATES_BY_FEATURE_SQL = f"""
WITH p AS (SELECT p.*, t.title FROM passengers p JOIN ({TITLES_SQL}) t USING (passenger_id) WHERE survived IS NOT NULL),
l AS (SELECT 'pclass' AS feature, CAST(pclass AS VARCHAR) AS value, survived FROM p
      UNION ALL SELECT 'sex', sex, survived FROM p UNION ALL SELECT 'sibsp', CAST(sibsp AS VARCHAR), survived FROM p
      UNION ALL SELECT 'parch', CAST(parch AS VARCHAR), survived FROM p UNION ALL SELECT 'embarked', embarked, survived FROM p
      UNION ALL SELECT 'title', title, survived FROM p)
SELECT feature, value, avg(survived) AS survival_rate, count(*) AS passengers FROM l GROUP BY feature, value
"""


def passenger_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of age, fare, sibsp and parch."""
    return ST.describe_columns(manifest(spark, data_dir), ["age", "fare", "sibsp", "parch"])


PASSENGER_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM passengers"
    for c in ["age", "fare", "sibsp", "parch"])


def fare_median_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated median fare per class."""
    return manifest(spark, data_dir).groupBy("pclass").agg(F.percentile("fare", 0.5).alias("median_fare"))


FARE_MEDIAN_BY_CLASS_SQL = "SELECT pclass, quantile_cont(fare, 0.5) AS median_fare FROM passengers GROUP BY pclass"


def age_fare_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman correlation of age and fare over passengers with both."""
    return ST.correlations(manifest(spark, data_dir), "age", "fare")


AGE_FARE_CORRELATION_SQL = """
WITH b AS (SELECT age, fare FROM passengers WHERE age IS NOT NULL AND fare IS NOT NULL),
r AS (SELECT rank() OVER (ORDER BY age) + (count(*) OVER (PARTITION BY age) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY fare) + (count(*) OVER (PARTITION BY fare) - 1) / 2.0 AS rf, age, fare FROM b)
SELECT count(*) AS pairs, corr(age, fare) AS pearson, corr(ra, rf) AS spearman FROM r
"""


def port_goodness_of_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of the embarkation-port counts against a uniform distribution."""
    return ST.chi2_goodness_of_fit(manifest(spark, data_dir), "embarked")


def sex_survival_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson chi-square test of independence between sex and survival."""
    return ST.chi2_independence(_labelled(spark, data_dir), "sex", "survived")


def survival_scores(df: DataFrame) -> DataFrame:
    """A fixed rule score: 0.6 for women, +0.25 first class, +0.1 second class, +0.05 under 12 years."""
    score = (F.when(F.col("sex") == "female", 0.6).otherwise(0.0)
             + F.when(F.col("pclass") == 1, 0.25).when(F.col("pclass") == 2, 0.1).otherwise(0.0)
             + F.when(F.col("age") < 12, 0.05).otherwise(0.0))
    return df.select(F.round(score, 10).alias("score"), F.col("survived").alias("label"))


def survival_score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and false-positive rate of the rule score at every distinct threshold."""
    c = EV.binary_curves(survival_scores(_labelled(spark, data_dir)))
    return c.select("threshold", "precision", "recall", "f1", "fpr")


SURVIVAL_SCORE_CURVES_SQL = """
WITH s AS (SELECT round(CAST((CASE WHEN sex = 'female' THEN 0.6 ELSE 0.0 END) + (CASE WHEN pclass = 1 THEN 0.25 WHEN pclass = 2 THEN 0.1 ELSE 0.0 END)
                  + (CASE WHEN age < 12 THEN 0.05 ELSE 0.0 END) AS DOUBLE), 10) AS score, survived AS label FROM passengers WHERE survived IS NOT NULL),
g AS (SELECT score, sum(label) AS pos, sum(1 - label) AS neg FROM s GROUP BY score),
c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM g),
t AS (SELECT sum(label) AS p, sum(1 - label) AS n FROM s)
SELECT score AS threshold, tp / (tp + fp) AS precision, tp / p AS recall,
       CASE WHEN tp = 0 THEN 0.0 ELSE 2 * (tp / (tp + fp)) * (tp / p) / ((tp / (tp + fp)) + (tp / p)) END AS f1,
       CASE WHEN n = 0 THEN NULL ELSE fp / n END AS fpr
FROM c, t
"""


def survival_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas under the ROC and precision-recall curves of the rule score."""
    return EV.binary_auc(EV.binary_curves(survival_scores(_labelled(spark, data_dir))))


def fare_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and fit statistics of the class-based fare prediction 10 * (4 - pclass)."""
    df = manifest(spark, data_dir).filter(F.col("fare").isNotNull()).select(
        (F.lit(10.0) * (F.lit(4) - F.col("pclass"))).alias("prediction"), F.col("fare").alias("label"))
    return EV.regression_metrics(df)


FARE_REGRESSION_METRICS_SQL = """
WITH d AS (SELECT 10.0 * (4 - pclass) AS p, fare AS y FROM passengers WHERE fare IS NOT NULL), m AS (SELECT avg(y) AS my FROM d)
SELECT avg((p - y) * (p - y)) AS mse, sqrt(avg((p - y) * (p - y))) AS rmse, avg(abs(p - y)) AS mae,
       1 - sum((p - y) * (p - y)) / sum((y - my) * (y - my)) AS r2, avg((p - my) * (p - my)) AS explained_variance,
       avg(pow(ln(1 + p) - ln(1 + y), 2)) AS msle, sqrt(avg(pow(ln(1 + p) - ln(1 + y), 2))) AS rmsle
FROM d, m
"""


def survival_chance_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of guessing by the training label shares, measured on the validation part."""
    df = _labelled(spark, data_dir)
    return EV.chance_accuracy(df.filter(F.col("passenger_id") % 5 != 0), df.filter(F.col("passenger_id") % 5 == 0),
                              "survived")


SURVIVAL_CHANCE_ACCURACY_SQL = """
WITH a AS (SELECT survived, count(*) / sum(count(*)) OVER () AS s FROM passengers WHERE survived IS NOT NULL AND passenger_id % 5 <> 0 GROUP BY survived),
b AS (SELECT survived, count(*) / sum(count(*)) OVER () AS s FROM passengers WHERE survived IS NOT NULL AND passenger_id % 5 = 0 GROUP BY survived)
SELECT coalesce(sum(a.s * b.s), 0.0) AS chance_accuracy FROM a JOIN b USING (survived)
"""


# ---------------------------------------------------------------- models

def survival_frame(df: DataFrame) -> DataFrame:
    """Model inputs: title, imputed age, fare (NULL as 0), port (NULL as its own category), sex as text."""
    return (with_imputed_age(df)
            .withColumn("fare", F.coalesce("fare", F.lit(0.0)))
            .withColumn("embarked", F.coalesce("embarked", F.lit("missing")))
            .withColumn("title", F.coalesce("title", F.lit("none")))
            .withColumn("label", F.col("survived").cast("double")))


def survival_pipeline() -> Pipeline:
    """Unfitted pipeline: index and one-hot the categories, standardise, logistic regression."""
    cats = ["pclass", "sex", "title", "embarked"]
    idx = StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["age", "sibsp", "parch", "fare"], outputCol="raw",
                          handleInvalid="keep")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    return Pipeline(stages=[idx, ohe, asm, scale, lr])


def _score(model: PipelineModel, df: DataFrame) -> DataFrame:
    p = model.transform(df)
    prob = vector_to_array("probability")[1]
    return p.select("passenger_id", prob.alias("probability"),
                    F.when(prob > 0.5, 1).otherwise(0).cast("int").alias("prediction"), "survived")


def passenger_survival_predict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole survival job: derive features, fit on labelled passengers, save the model, write predictions."""
    out_dir = out_dir or job_dir(spark, "survival")
    frame = survival_frame(manifest(spark, data_dir))
    model = survival_pipeline().fit(frame.filter(F.col("survived").isNotNull()))
    model.write().overwrite().save(os.path.join(out_dir, "model"))
    preds = _score(model, frame.filter(F.col("survived").isNull())).drop("survived")
    path = os.path.join(out_dir, "predictions")
    preds.write.parquet(path)
    return spark.read.parquet(path)


def survival_holdout_accuracy(spark: SparkSession, data_dir: str) -> float:
    """Accuracy of the survival pipeline fitted on labelled rows with id % 5 != 0, scored on the rest."""
    frame = survival_frame(manifest(spark, data_dir)).filter(F.col("survived").isNotNull())
    model = survival_pipeline().fit(frame.filter(F.col("passenger_id") % 5 != 0))
    s = _score(model, frame.filter(F.col("passenger_id") % 5 == 0))
    return s.agg(F.avg((F.col("prediction") == F.col("survived")).cast("double"))).first()[0]


def model_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save and reload the unfitted survival pipeline, fit it, save and reload the model, and score everyone with it."""
    out_dir = out_dir or job_dir(spark, "round_trip")
    frame = survival_frame(manifest(spark, data_dir))
    train = frame.filter(F.col("survived").isNotNull())
    survival_pipeline().write().overwrite().save(os.path.join(out_dir, "pipeline"))
    model = Pipeline.load(os.path.join(out_dir, "pipeline")).fit(train)
    model.write().overwrite().save(os.path.join(out_dir, "model"))
    reloaded = PipelineModel.load(os.path.join(out_dir, "model"))
    return _score(reloaded, frame).drop("survived")


def passenger_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear hinge-loss classifier of survival on numeric features; margins of the held-out fifth."""
    df = _labelled(spark, data_dir)
    mean_age = df.filter(F.col("passenger_id") % 5 != 0).agg(F.avg("age")).first()[0]
    x = df.select("passenger_id", F.col("survived").alias("label"), F.col("pclass").cast("double"),
                  F.when(F.col("sex") == "female", 1.0).otherwise(0.0).alias("sex01"),
                  F.coalesce("age", F.lit(mean_age)).alias("age"), F.col("sibsp").cast("double"),
                  F.col("parch").cast("double"), F.coalesce("fare", F.lit(0.0)).alias("fare"))
    x = VectorAssembler(inputCols=["pclass", "sex01", "age", "sibsp", "parch", "fare"], outputCol="features").transform(x)
    model = LinearSVC(maxIter=1000, regParam=0.01, labelCol="label").fit(x.filter(F.col("passenger_id") % 5 != 0))
    raw = vector_to_array("rawPrediction")[1]
    return (model.transform(x.filter(F.col("passenger_id") % 5 == 0))
            .select("passenger_id", F.col("label").cast("int"), raw.alias("raw"),
                    F.when(raw > 0, 1).otherwise(0).cast("int").alias("prediction")))


def fare_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised linear regression of fare chosen by an 80/20 hold-out over 12 settings, refitted on all rows."""
    df = manifest(spark, data_dir).filter(F.col("fare").isNotNull())
    mean_age = df.agg(F.avg("age")).first()[0]
    df = df.select(F.col("fare").alias("label"), F.col("pclass").cast("string").alias("pclass"),
                   F.coalesce("embarked", F.lit("missing")).alias("embarked"),
                   F.when(F.col("sex") == "female", 1.0).otherwise(0.0).alias("sex01"),
                   F.coalesce("age", F.lit(mean_age)).alias("age"), F.col("sibsp").cast("double"),
                   F.col("parch").cast("double"))
    idx = StringIndexer(inputCols=["pclass", "embarked"], outputCols=["pc_i", "em_i"], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=["pc_i", "em_i"], outputCols=["pc_v", "em_v"])
    asm = VectorAssembler(inputCols=["pc_v", "em_v", "sex01", "age", "sibsp", "parch"], outputCol="features")
    prep = Pipeline(stages=[idx, ohe, asm]).fit(df)
    x = prep.transform(df).select("label", "features").persist()
    lr = LinearRegression(maxIter=100)
    grid = (ParamGridBuilder().addGrid(lr.regParam, [0.01, 0.3, 1.0]).addGrid(lr.fitIntercept, [True, False])
            .addGrid(lr.elasticNetParam, [0.0, 0.8]).build())
    tvs = TrainValidationSplit(estimator=lr, estimatorParamMaps=grid, evaluator=RegressionEvaluator(metricName="rmse"),
                               trainRatio=0.8, seed=SEED)
    best = tvs.fit(x).bestModel
    m = EV.regression_metrics(best.transform(x)).first()
    x.unpersist()
    return spark.createDataFrame(
        [(float(best.getRegParam()), bool(best.getFitIntercept()), float(best.getElasticNetParam()),
          [float(c) for c in best.coefficients], float(m["rmse"]), float(m["r2"]))],
        "reg_param double, fit_intercept boolean, l1_ratio double, coefficients array<double>, rmse double, r2 double")
