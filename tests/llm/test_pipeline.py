"""The corpus pipeline from end to end."""

from __future__ import annotations

import corpus_pipeline as cp


def test_every_step_takes_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, step in cp.STAGES[:-1]:
        docs = step(spark, docs, sf0001)
        assert docs.columns == columns, name
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] <= counts[4]
    shards = cp.run(spark, sf0001)
    assert shards.count() == counts[-1]
    assert shards.select("shard").distinct().count() <= 24
