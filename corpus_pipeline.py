"""Preparation of a training corpus, from raw documents to shards.

``STAGES`` names the steps in order.  Each is a function of the session, the
documents that the step before it kept, and the folder with the other tables.
``run`` applies them all; every step's result is written before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm import decontamination, mixing, quality, sharding, simhash
from meterflow.session import configure
from meterflow.sources.store import discard, stage
from meterflow.sources.tables import read_table


def drop_bad_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    configure(spark)
    return quality.good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are at most 4 bits apart."""
    configure(spark)
    return simhash.keep_one_of_each(docs, shingle=4, radius=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark item in them."""
    configure(spark)
    return decontamination.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, those of small sources up to twice."""
    return mixing.mix_documents(docs, max_repeats=2.0)


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The shard of each document, with 24 shards of near equal bytes."""
    return sharding.shard(docs, shards=24)


STAGES = [
    ("quality", drop_bad_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES:
        last, docs = docs, stage(step(spark, docs, data_dir), name.replace(" ", "-"))
        discard(last)
    return docs
