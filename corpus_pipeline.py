"""Prepares a folder's documents as training data, stage by stage.

Each stage takes the session, the documents that the stage before it left, and
the folder of tables, and returns documents with the same columns; the last
returns token ids.  ``run`` applies all of them and keeps each stage's result as
Parquet in the session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecs.llm.bpe import encode_texts
from adrecs.llm.mixing import mix_sources
from adrecs.llm.near_duplicates import near_duplicates
from adrecs.llm.quality import quality_rules
from adrecs.llm.queries import training_labels, vocabulary_file
from adrecs.llm.staging import staged
from adrecs.llm.toxicity import learn_lexicon, toxicity


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id is not rejected; one without a doc_id stays."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def _passing(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that are not rejected, each judged by itself, whatever its doc_id."""
    rows = staged(docs.withColumn("row_key", F.monotonically_increasing_id()), "corpus-rows")
    keys = rejected(rows.withColumn("doc_id", F.col("row_key"))).select(F.col("doc_id").alias("row_key"))
    return rows.join(keys, "row_key", "left_anti").select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _passing(docs, lambda rows: quality_rules(rows).where("NOT kept"))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, by a lexicon learned from the labelled ones among them."""
    lexicon = learn_lexicon(docs, training_labels(spark, sf_dir))
    return _passing(docs, lambda rows: toxicity(rows, lexicon).where("toxic"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; rows that repeat both doc_id and text count as copies too."""
    return _without(docs, near_duplicates(docs).where("NOT kept")).dropDuplicates(["doc_id", "text"])


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixture of sources: every document once, those of small sources up to twice."""
    return mix_sources(docs, marks=False)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document of the mixture, with digests of the ids and of the decoded text."""
    return encode_texts(docs, vocabulary_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", good_quality),
    ("toxicity", not_toxic),
    ("near-duplicates", one_of_each),
    ("mixture", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
