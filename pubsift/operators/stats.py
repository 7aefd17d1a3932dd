"""Statistics of a scoring run, and work lists in arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsift.operators.ordering import running_totals_in_arrival_order


def _hit() -> Column:
    return F.col("classification") == F.lit(1)


def hit_aggregates() -> list[Column]:
    """Rows tested, hits, hit rate in percent and mean probability of the hits."""
    tested = F.count(F.lit(1))
    hits = F.count_if(_hit())
    return [
        tested.alias("tested"),
        hits.alias("hits"),
        F.try_divide(F.lit(100.0) * hits, tested).alias("hit_rate_pct"),
        F.avg(F.when(_hit(), F.col("probability"))).alias("mean_hit_probability"),
    ]


def hit_stats(scored: DataFrame) -> DataFrame:
    """One row of hit statistics over scored rows."""
    return scored.agg(*hit_aggregates())


def hit_stats_by_file(scored: DataFrame) -> DataFrame:
    """Hit statistics per landed archive."""
    return hit_stats_by(scored, F.col("source_file"))


def hit_stats_by(scored: DataFrame, *keys: Column) -> DataFrame:
    """Hit statistics per group.  The counts and sums are partial
    aggregates, so a group holding a large share of the rows is reduced on
    the map side before the shuffle."""
    return scored.groupBy(*keys).agg(*hit_aggregates())


def running_hit_stats(scored: DataFrame) -> DataFrame:
    """At each hit, in arrival order: hits and rows tested so far, the rate
    and the running mean probability of the hits."""
    totals = running_totals_in_arrival_order(
        scored,
        {
            "tested_so_far": F.lit(1).cast("bigint"),
            "hits_so_far": F.when(_hit(), 1).otherwise(0).cast("bigint"),
            "_hit_probability": F.when(_hit(), F.col("probability")).otherwise(F.lit(0.0)),
        },
    )
    return totals.where(_hit()).select(
        "source_file",
        "record_pos",
        "pmid",
        "probability",
        "hits_so_far",
        "tested_so_far",
        (F.lit(100.0) * F.col("hits_so_far") / F.col("tested_so_far")).alias("rate_pct"),
        (F.col("_hit_probability") / F.col("hits_so_far")).alias("running_mean"),
    )


def check_batch_size(size: int) -> int:
    if not isinstance(size, int) or isinstance(size, bool) or size <= 0:
        raise ValueError(f"batch size must be a positive integer: {size!r}")
    return size


def fixed_batches(records: DataFrame, size: int, value: str = "pmid") -> DataFrame:
    """Consecutive work lists of ``size`` rows in arrival order; the last may be short.

    Rows are numbered 1..n in arrival order, and batch ``b`` (0-based)
    holds rows ``b*size+1`` to ``(b+1)*size``.  A batch never holds more
    than ``size`` rows, so collecting it is bounded by the parameter.
    """
    size = check_batch_size(size)
    numbered = running_totals_in_arrival_order(records, {"_ordinal": F.lit(1).cast("bigint")})
    batched = numbered.withColumn("batch", F.floor((F.col("_ordinal") - F.lit(1)) / F.lit(size)).cast("bigint"))
    grouped = batched.groupBy("batch").agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.array_sort(F.collect_list(F.struct(F.col("_ordinal"), F.col(value).alias("v")))).alias("_items"),
    )
    return grouped.select("batch", "n_rows", F.col("_items.v").alias(f"{value}s"))


def reject_counts_by_file(records: DataFrame) -> DataFrame:
    """Per archive: records read, records that could not be parsed, and the rest."""
    flagged = records.groupBy("source_file", "record_pos").agg(
        F.max(F.col("corrupt_record").isNotNull().cast("int")).alias("_bad")
    )
    counts = flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"), F.sum("_bad").cast("bigint").alias("rejects")
    )
    return counts.withColumn("readable", F.col("records") - F.col("rejects"))
