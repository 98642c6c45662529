"""Arrays packed into few rows, so that billions of small records shuffle without a row each.

Documents are dealt into groups by hash, and records of a group that go to the
same place share a row.  There are as many groups as the session has shuffle
partitions, and a task holds one group at a time: set
``spark.sql.shuffle.partitions`` so that a partition has some ten megabytes of text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Orders documents without an id after all others.
NO_ID = 2**63 - 1


def group_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def grouped_texts(docs: DataFrame, groups: int) -> DataFrame:
    """``home`` (the document's group), ``id`` (never null), ``has_id`` and ``text`` as bytes."""
    return docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int").alias("home"),
        F.coalesce("doc_id", F.lit(NO_ID)).alias("id"),
        F.col("doc_id").isNotNull().alias("has_id"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )


def in_order(texts: pd.DataFrame) -> pd.DataFrame:
    """A group's documents by id; a document's place in this order names it within the group."""
    return texts.sort_values(["id", "text"], ignore_index=True)


def pack(keys: np.ndarray, key: str, **columns: np.ndarray) -> pd.DataFrame:
    """A row for each distinct key, with its records of every column as bytes."""
    order = np.argsort(keys, kind="stable")
    distinct, starts = np.unique(keys[order], return_index=True)
    ends = [*starts[1:], len(keys)]
    packed = {name: values[order] for name, values in columns.items()}
    return pd.DataFrame({key: distinct} | {n: [v[a:b].tobytes() for a, b in zip(starts, ends)] for n, v in packed.items()})


def unpack(rows: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in rows if x is not None), kind)
