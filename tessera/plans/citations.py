"""Networks of topics from XML citations.

A citation is an element ``MedlineCitation`` with a list of ``DescriptorName`` elements, each a topic that is marked as a
major one or not. Topics are linked when more citations hold both than chance would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.operators.iterative import connected_components, materialize
from tessera.operators.relational import global_row_number
from tessera.operators.skew import significant_pairs

ROW = "MedlineCitation"
SCHEMA = "PMID bigint, DescriptorName array<struct<_MajorTopicYN string, _VALUE string>>"
OPTIONS = {"rowTag": ROW, "ignoreSurroundingSpaces": "false"}


def write_citations(citations: DataFrame, path: str) -> None:
    """Write rows ``(id, topics array<struct<major,name>>)`` as XML; ``major`` is Y or N."""
    names = F.transform("topics", lambda t: F.struct(t["major"].alias("_MajorTopicYN"), t["name"].alias("_VALUE")))
    (citations.select(F.col("id").alias("PMID"), names.alias("DescriptorName"))
     .write.options(**OPTIONS, rootTag="MedlineCitationSet").xml(path))


def read_citations(spark: SparkSession, path: str) -> DataFrame:
    """``(id, topics array<struct<major,name>>)`` of XML citations; those without topics have none."""
    names = F.transform("DescriptorName", lambda t: F.struct(t["_MajorTopicYN"].alias("major"), t["_VALUE"].alias("name")))
    none = F.array().cast("array<struct<major:string,name:string>>")
    return spark.read.schema(SCHEMA).options(**OPTIONS).xml(path).select(
        F.col("PMID").alias("id"), F.coalesce(names, none).alias("topics"))


def major_topics(citations: DataFrame) -> DataFrame:
    """``(id, topic)``: the different topics that each citation marks as major."""
    major = F.filter("topics", lambda t: t["major"] == "Y")
    return citations.select("id", F.explode(F.array_distinct(major["name"])).alias("topic")).filter("topic is not null").distinct()


def topic_network(spark: SparkSession, path: str, threshold: float = 19.5) -> DataFrame:
    """Describe each major topic of the XML citations in a folder by its citations and its place in the network.

    ``same_count`` is the number of topics with as many citations, ``coefficient`` the share of pairs of linked topics that
    are themselves linked, and ``component`` the smallest topic, by bytes, that links lead to.
    """
    citations = read_citations(spark, path)
    found = materialize(major_topics(citations))
    counts = found.groupBy("topic").agg(F.count("*").alias("citations"))
    # numbered in order, so that the smallest number of a component names its smallest topic
    topics = materialize(global_row_number(counts, ["topic"], "vid"))
    numbered = found.join(topics.select("topic", "vid"), "topic").select("id", "vid")
    links = materialize(significant_pairs(numbered, citations.count(), "id", "vid", "a", "b", threshold).select("a", "b"))
    degrees = graph.symmetric(links).groupBy(F.col("v").alias("vid")).agg(F.count("*").alias("degree"))
    described = (topics.join(topics.groupBy("citations").agg(F.count("*").alias("same_count")), "citations")
                 .join(degrees, "vid", "left").join(graph.triangle_counts(links), "vid", "left")
                 .join(connected_components(links, "a", "b"), "vid", "left"))
    names = topics.select(F.col("vid").alias("component"), F.col("topic").alias("name"))
    possible = F.col("degree") * (F.col("degree") - 1) / 2
    return (described.withColumn("component", F.coalesce("component", "vid")).join(names, "component")
            .select("topic", "citations", "same_count", F.coalesce("degree", F.lit(0)).alias("degree"),
                    F.when(F.col("degree") > 1, F.col("triangles") / possible).otherwise(0.0).alias("coefficient"),
                    F.col("name").alias("component")))
