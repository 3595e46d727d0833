"""Tables as labelled vectors in LIBSVM text files, and back: one line for each row, ``label index:value ...``, zeros left out."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class VectorLayout:
    """What the places of a vector and the numbers of labels and categories stand for.

    ``columns`` holds ``(name, type, categories)`` for each place; ``categories`` is None for a number.
    """
    label: str
    labels: list[str]
    columns: list[tuple[str, str, list[str] | None]]

    def metadata(self) -> dict:
        """Column metadata by which a learner tells categories from numbers."""
        nominal = [{"idx": i, "name": c, "vals": v} for i, (c, _, v) in enumerate(self.columns) if v is not None]
        numeric = [{"idx": i, "name": c} for i, (c, _, v) in enumerate(self.columns) if v is None]
        return {"ml_attr": {"attrs": {"nominal": nominal, "numeric": numeric}, "num_attrs": len(self.columns)}}


def write_vectors(df: DataFrame, label: str, path: str) -> VectorLayout:
    """Write all columns of a table without NULLs; text columns become category numbers, the most frequent first."""
    texts = [f.name for f in df.schema if f.dataType.typeName() == "string"]
    if label not in texts:
        raise ValueError(f"the label {label} must be a text column")
    codes = {c: f"_code_{i}" for i, c in enumerate(texts)}
    index = StringIndexer(inputCols=texts, outputCols=list(codes.values())).fit(df)
    known = dict(zip(texts, map(list, index.labelsArray)))
    columns = [(f.name, f.dataType.simpleString(), known.get(f.name)) for f in df.schema if f.name != label]
    vectors = VectorAssembler(inputCols=[codes.get(c, c) for c, _, _ in columns], outputCol="_features").transform(
        index.transform(df))
    (vectors.select(F.col(codes[label]).alias("label"), F.col("_features").alias("features"))
     .write.format("libsvm").save(path))
    return VectorLayout(label, known[label], columns)


def read_vectors(spark: SparkSession, path: str, layout: VectorLayout) -> DataFrame:
    """``(label double, features vector)``; the features carry the layout's metadata."""
    rows = spark.read.format("libsvm").option("numFeatures", str(len(layout.columns))).load(path)
    return rows.select("label", F.col("features").alias("features", metadata=layout.metadata()))


def restore_columns(vectors: DataFrame, layout: VectorLayout) -> DataFrame:
    """The table's own columns and values beside the other columns of ``vectors``."""
    values = vector_to_array("features")
    text = lambda number, known: F.get(F.lit(known), number.cast("int"))
    return vectors.withColumns({layout.label: text(F.col("label"), layout.labels)} | {
        name: text(values[i], known) if known is not None else values[i].cast(kind)
        for i, (name, kind, known) in enumerate(layout.columns)})


def write_sparse_rows(rows: DataFrame, path: str) -> None:
    """Write ``(label, entries array<struct<index bigint,value>>)`` as LIBSVM lines. Indices count from 1, so vectors may
    have more places than a 32-bit size allows, and nothing ever becomes dense."""
    pairs = F.transform(F.array_sort("entries"), lambda e: F.concat(e["index"].cast("string"), F.lit(":"), e["value"].cast("string")))
    rows.select(F.array_join(F.concat(F.array(F.col("label").cast("string")), pairs), " ").alias("value")).write.text(path)


def read_sparse_rows(spark: SparkSession, path: str) -> DataFrame:
    """``(label double, entries array<struct<index bigint,value double>>)`` of LIBSVM lines."""
    parts = F.split("value", " ")
    entry = lambda p: F.struct(F.split_part(p, F.lit(":"), F.lit(1)).cast("bigint").alias("index"),
                               F.split_part(p, F.lit(":"), F.lit(2)).cast("double").alias("value"))
    return spark.read.text(path).select(parts[0].cast("double").alias("label"),
                                        F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), entry).alias("entries"))
