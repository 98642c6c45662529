"""Corpus operators over the stored tables: functions of the session and the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import decontamination, languages, mixing, phrases, quality, sharding, simhash, substrings, suffixes, urls
from meterflow.sources.tables import read_table

# Example rules: a host with its subdomains, the start of the path, and the verdict.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, radius=4)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    return sharding.shard(read_table(spark, data_dir, "documents"), shards=24)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training schedule with small sources repeated at most twice as often as the largest."""
    return mixing.mix_schedule(read_table(spark, data_dir, "documents"), max_repeats=2.0)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the example rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(read_table(spark, data_dir, "pages"), rules)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document as repeats of 20 words or more, and a digest of the rest."""
    kept = substrings.without_repeats(read_table(spark, data_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that also occur in an earlier document."""
    return suffixes.repeated_passages(read_table(spark, data_dir, "documents"), min_words=50)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with up to a fifth of their words edited."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), similarity=0.8)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether to keep it."""
    return quality.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of each language that occur 100 times or more."""
    return phrases.collocations(read_table(spark, data_dir, "documents"), min_count=100, longest=5, top=2000)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name theirs."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = languages.train(docs.where("not held_out"))
    return languages.identify(docs, model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
