"""Readers and writers of delivered text files: edge lists and typed rows as tab-separated text, CSV or JSON lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: How a backslash sequence in tab-separated text stands for a character.
ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}
NULL_TEXT = "\\N"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
RAW = "_raw"
#: Stands for empty quoted text while a CSV file is read, which Spark would otherwise turn into NULL.
EMPTY_TEXT = "\u0001empty\u0001"
#: Quotes are doubled, backslashes and outer blanks are text, and line breaks may stand inside quotes.
CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "lineSep": "\n"}
TIME_OPTIONS = {"timestampNTZFormat": TIME_FORMAT, "timestampFormat": TIME_FORMAT}


def write_edge_list(edges: DataFrame, path: str, src: str = "src", dst: str = "dst") -> None:
    """One line for each row: both ids with a tab between them. Every file starts with a comment line."""
    # the header is the comment; it is quoted unless the writer takes another sign for comments
    (edges.select(F.col(src).alias(f"# {src}"), F.col(dst)).write.mode("errorifexists").option("comment", "!")
     .csv(path, sep="\t", header=True, nullValue="-"))


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """``(src, dst)`` of lines of two ids with white space between them. Blank lines and those from ``#`` on are skipped;
    an id that is no 64-bit integer is NULL."""
    line = F.trim(F.regexp_replace("value", r"\s+", " "))
    ids = F.split(line, " ")
    return (spark.read.text(path).filter((line != "") & ~line.startswith("#"))
            .select(F.get(ids, F.lit(0)).try_cast("long").alias("src"), F.get(ids, F.lit(1)).try_cast("long").alias("dst")))


def _escaped(text: Column) -> Column:
    for plain, sign in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(sign))
    return text


def _unescaped(text: Column) -> Column:
    # a doubled backslash is set aside first, so that what follows it is not taken for a sequence
    parts = F.split(text, r"\\\\", -1)

    def restored(part: Column) -> Column:
        for plain, sign in list(ESCAPES.items())[1:]:
            part = F.replace(part, F.lit(sign), F.lit(plain))
        return part

    return F.array_join(F.transform(parts, restored), "\\")


def write_rows(rows: DataFrame, path: str, kind: str) -> None:
    """Write typed rows as ``tsv``, ``csv`` or ``json`` lines, so that ``read_rows`` gives the same rows again."""
    out = rows.write.mode("errorifexists").options(**TIME_OPTIONS)
    if kind == "json":
        out.json(path, ignoreNullFields=True)
    elif kind == "csv":
        out.options(**CSV_OPTIONS).csv(path)
    else:
        texts = [F.date_format(f.name, TIME_FORMAT) if f.dataType.typeName().startswith("timestamp")
                 else F.col(f.name).cast("string") for f in rows.schema]
        (rows.select(F.concat_ws("\t", *[F.coalesce(_escaped(t), F.lit(NULL_TEXT)) for t in texts]))
         .write.mode("errorifexists").text(path))


def read_rows(spark: SparkSession, path: str, kind: str, schema: StructType) -> DataFrame:
    """Rows of a declared schema, with the raw text in ``_raw`` where a line does not fit the schema, else NULL."""
    if kind == "tsv":
        fields = F.split("value", "\t", -1)
        texts = [F.when(F.get(fields, F.lit(i)) != NULL_TEXT, _unescaped(F.get(fields, F.lit(i))))
                 for i in range(len(schema))]
        values = [t.try_cast(f.dataType) for t, f in zip(texts, schema)]
        bad = F.size(fields) != len(schema)
        for text, value in zip(texts, values):
            bad = bad | (text.isNotNull() & value.isNull())
        return spark.read.text(path).select(*[v.alias(f.name) for v, f in zip(values, schema)],
                                            F.when(bad, F.col("value")).alias(RAW))
    declared = StructType(list(schema.fields)).add(RAW, "string")
    reader = spark.read.schema(declared).options(**TIME_OPTIONS, columnNameOfCorruptRecord=RAW)
    if kind == "json":
        return reader.json(path)
    rows = reader.options(**CSV_OPTIONS, multiLine="true", emptyValue=EMPTY_TEXT).csv(path)
    texts = [f.name for f in schema if f.dataType.typeName() == "string"]
    return rows.withColumns({c: F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)) for c in texts})


def split_rejects(rows: DataFrame, rejects: str, kind: str) -> DataFrame:
    """Append the raw text of damaged lines to the table ``rejects`` and return the other rows."""
    rows.select(F.lit(kind).alias("format"), F.col(RAW).alias("raw")).filter("raw is not null").write.mode(
        "append").parquet(rejects)
    return rows.filter(F.col(RAW).isNull()).drop(RAW)
