"""Runs of consecutive high-power readings and warnings with a cooldown.

Both need a reading's rank within its meter's whole series.  Ranks come
from ``with_series_position`` (windows bounded to one day of a meter), and
sequential rules are turned into joins on those ranks, so no task holds a
whole meter however hot it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.readings import running_total, with_previous, with_series_position

METER = ("meter_id",)


def high_power_episodes(power: DataFrame) -> DataFrame:
    """Maximal runs of consecutive power readings flagged ``high``, per meter.

    ``power`` holds one row per (meter_id, created_at) with ``seq``, ``kw``
    and a boolean ``high``.  In a run, the reading's position among all
    readings minus its position among high readings is constant, which
    labels the run (gaps and islands) without a window over the whole meter.
    """
    d = with_series_position(power, "pos", METER)
    d = running_total(d, F.col("high").cast("long"), "hpos", METER)
    runs = d.filter(F.col("high")).withColumn("run", F.col("pos") - F.col("hpos"))
    return runs.groupBy("meter_id", "run").agg(
        F.min("created_at").alias("start_at"),
        F.max("created_at").alias("end_at"),
        F.count(F.lit(1)).alias("readings"),
        F.max("kw").alias("max_kw"),
    ).drop("run")


def _next_candidate(cands: DataFrame, cooldown_us: int) -> DataFrame:
    """For every candidate, the index of the first candidate at least ``cooldown`` later.

    The index is one plus the number of candidates before ``created_at +
    cooldown``: the candidates of earlier days come from a per-day roll-up,
    those of the probe's own day from a running count inside a window over
    that (meter, day), with probes ordered before candidates at equal times.
    """
    probe_t = F.timestamp_micros(F.unix_micros("created_at") + F.lit(cooldown_us))
    probes = cands.select("meter_id", "idx", probe_t.alias("t"), F.lit(0).alias("is_cand"))
    points = cands.select("meter_id", F.lit(None).cast("long").alias("idx"), F.col("created_at").alias("t"), F.lit(1).alias("is_cand"))
    both = probes.unionByName(points).withColumn("d", F.to_date("t"))
    in_day = (
        Window.partitionBy("meter_id", "d")
        .orderBy("t", "is_cand")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    both = both.withColumn("before_in_day", F.sum("is_cand").over(in_day))
    per_day = both.groupBy("meter_id", "d").agg(F.sum("is_cand").alias("n"))
    earlier = Window.partitionBy("meter_id").orderBy("d").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("before_day", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    totals = cands.groupBy("meter_id").agg(F.max("idx").alias("total"))
    nxt = (
        both.filter(F.col("is_cand") == 0)
        .join(per_day, ["meter_id", "d"])
        .join(totals, "meter_id")
        .withColumn("nxt", (F.col("before_day") + F.col("before_in_day") + 1).cast("long"))
    )
    return nxt.select("meter_id", "idx", F.when(F.col("nxt") <= F.col("total"), F.col("nxt")).alias("nxt"))


def warning_cooldown(candidates: DataFrame, cooldown_minutes: int = 15, stage=None, discard=None) -> DataFrame:
    """Candidates that are sent under a per-meter cooldown.

    The first candidate of a meter is sent; a later one is sent when it is
    at least ``cooldown`` after the last one sent.  The sent set is the
    closure of "next sendable candidate" from every candidate that follows
    a silence of at least ``cooldown`` (those are always sent).  The closure
    is computed by pointer doubling: each round adds the nodes 2^k steps
    ahead and squares the jump table, so the number of rounds grows with the
    logarithm of the longest chain of warnings, and every round is a pair of
    equi-joins on (meter, index).  ``stage`` materializes each round's
    tables to cut the lineage (default: ``DataFrame.checkpoint``) and
    ``discard`` releases a round's tables once the next round is staged.
    """
    stage = stage or (lambda df: df.checkpoint(eager=True))
    discard = discard or (lambda df: None)
    cooldown_us = cooldown_minutes * 60 * 1_000_000
    cands = with_series_position(candidates, "idx", METER)
    cands = stage(cands)
    seeds = with_previous(cands.withColumnRenamed("idx", "pos"), ["created_at"], partition=METER)
    gap = F.unix_micros("created_at") - F.unix_micros("prev_created_at")
    reached = stage(
        seeds.filter(F.col("prev_created_at").isNull() | (gap >= cooldown_us)).select(
            "meter_id", F.col("pos").alias("idx")
        )
    )
    jumps = stage(_next_candidate(cands, cooldown_us).filter(F.col("nxt").isNotNull()))
    size = reached.count()
    while True:
        step = reached.join(jumps, ["meter_id", "idx"]).select("meter_id", F.col("nxt").alias("idx"))
        grown = stage(reached.unionByName(step).distinct())
        new_size = grown.count()
        if new_size == size:
            discard(grown)
            break
        discard(reached)
        reached, size = grown, new_size
        a, b = jumps.alias("a"), jumps.alias("b")
        squared = stage(
            a.join(b, (F.col("a.meter_id") == F.col("b.meter_id")) & (F.col("a.nxt") == F.col("b.idx"))).select(
                F.col("a.meter_id").alias("meter_id"), F.col("a.idx").alias("idx"), F.col("b.nxt").alias("nxt")
            )
        )
        discard(jumps)
        jumps = squared
    discard(jumps)
    return cands.join(reached, ["meter_id", "idx"], "left_semi").drop("idx")
