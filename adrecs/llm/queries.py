"""Jobs over a folder of tables: each applies one operator to its whole table.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic) and ``pages`` (page_id, url, html), one Parquet file or
folder each.  Vocabulary files come from the folder that the environment
variable TOKENIZER_DIR names, unless a job is given another path.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecs.llm.bpe import encode_texts
from adrecs.llm.divergence import source_divergence as divergence
from adrecs.llm.fingerprints import half_edits
from adrecs.llm.html_text import extract_text
from adrecs.llm.language_model import class_language_model
from adrecs.llm.mixing import mix_sources
from adrecs.llm.near_duplicates import near_duplicates
from adrecs.llm.quality import quality_rules
from adrecs.llm.simhash import similar_fingerprints
from adrecs.llm.token_counts import token_counts, unigram_vocabulary
from adrecs.llm.toxicity import learn_lexicon, toxicity
from adrecs.llm.url_filter import Rule, judge_urls

URL_RULES = [
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]
#: Words of host names that are blocked: advertising, spam, gambling, pills and adult content.
BLOCKED_HOST_WORDS = ("ad", "ads", "adult", "bet", "bets", "casino", "pills", "porn", "sex", "spam", "track", "tracker", "xxx")


def vocabulary_file(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _in_fold(fold: int, folds: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels that may be learned from: two thirds of them."""
    return spark.read.parquet(f"{tables_dir}/labels.parquet").where(~_in_fold(1, 3))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled two thirds that are not held out."""
    documents = _documents(spark, tables_dir)
    return toxicity(documents, learn_lexicon(documents, training_labels(spark, tables_dir))).select(
        "doc_id", _in_fold(1, 3).alias("held_out"), "score", F.col("toxic").cast("int").alias("predicted"), "n_hits"
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flattest mixture of sources that uses every document once or twice: one row per use."""
    return mix_sources(_documents(spark, tables_dir)).select("doc_id", "source", "pass", "place")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The number of unigram pieces of every document."""
    return token_counts(_documents(spark, tables_dir), unigram_vocabulary(vocabulary or vocabulary_file("piece_bpe_32k.model")))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-based language-model scores of every document, learned from nine tenths of them."""
    scores = class_language_model(_documents(spark, tables_dir), ~_in_fold(0, 10))
    return scores.select("doc_id", _in_fold(0, 10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a half-edited copy, with their likeness."""
    return half_edits(_documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return quality_rules(_documents(spark, tables_dir))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules and by the list of blocked hosts."""
    listed = F.arrays_overlap(F.split("key", "[.-]"), F.array(*map(F.lit, BLOCKED_HOST_WORDS)))
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), URL_RULES, listed)


def encoded_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document, as digests, with that of the decoded text."""
    encoded = encode_texts(_documents(spark, tables_dir), vocabulary or vocabulary_file("byte_bpe_50k.json"))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near-duplicates that each document belongs to, and the one that is kept."""
    return near_duplicates(_documents(spark, tables_dir))


def similar_document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the component of close fingerprints that it belongs to."""
    return similar_fingerprints(_documents(spark, tables_dir))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words that set each apart."""
    return divergence(_documents(spark, tables_dir))
