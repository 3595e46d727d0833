"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and is written before the next one reads it. Documents
without an id are never taken for duplicates, nor cut. Rows that repeat an id are copies of one document, of which the one
with the smallest text goes on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import decontamination, packing, simhash, suffixes, toxicity
from tessera.operators.iterative import materialize
from tessera.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity lies below the threshold of their language."""
    model = toxicity.learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).filter("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs.filter("doc_id is not null"), shingle_words=4, max_bits=4)
    kept = docs.join(groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("text")).alias("place")
    kept = kept.select(F.struct(*docs.columns).alias("row"), first).filter("place = 1").select("row.*")
    return kept.unionByName(docs.filter("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-byte strings that an earlier document holds; a document of which nothing is left goes.

    A cut may fall within a character; its remaining bytes go too.
    """
    named = docs.filter("doc_id is not null")
    found = suffixes.remove_repeats(named, length=50).filter("n_bytes = 0 or length(kept) > 0")
    new = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    rest = named.select("doc_id", F.struct(*named.drop("text").columns).alias("row"))
    cut = rest.join(found.select("doc_id", new.alias("text")), "doc_id").select("row.*", "text")
    return cut.select(docs.columns).unionByName(docs.filter("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    found = decontamination.find_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and give every piece its place in a sequence of at most 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    return packing.assign_sequences(materialize(packing.token_pieces(docs, path)))


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates), ("repeats", cut_repeats),
          ("decontamination", drop_contaminated), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
