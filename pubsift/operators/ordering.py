"""Global order positions without a single-partition window.

A window with no ``partitionBy`` moves every row into one task.  These
helpers instead cut the order into bounded pieces, number rows inside each
piece in parallel, and add each piece's offset from a small table with one
row per piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pubsift.session import checkpoint_root

# Rows per arrival chunk: positions inside one archive are cut into ranges
# of this many, so one large archive still spreads over many tasks.
ARRIVAL_CHUNK = 50_000


def running_totals_in_arrival_order(
    df: DataFrame,
    measures: dict[str, Column],
    file_col: str = "source_file",
    pos_col: str = "record_pos",
    chunk_rows: int = ARRIVAL_CHUNK,
) -> DataFrame:
    """Add, for each measure, its running sum in arrival order (file, then position).

    The running sum includes the current row.  Rows must be unique in
    ``(file_col, pos_col)``.  Chunks are ranges of ``chunk_rows`` positions
    of one file, so no chunk holds more than ``chunk_rows`` rows however
    the rows are spread over files.  The per-chunk totals table has one row
    per chunk; its running offsets come from a window over that small table.
    """
    chunk = F.floor(F.col(pos_col) / F.lit(chunk_rows)).cast("bigint")
    values = df.withColumns({"_chunk": chunk, **{f"_m_{k}": v for k, v in measures.items()}})
    totals = values.groupBy(file_col, "_chunk").agg(*[F.sum(f"_m_{k}").alias(f"_t_{k}") for k in measures])
    before = Window.orderBy(file_col, "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        file_col,
        "_chunk",
        *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in measures],
    )
    inside = Window.partitionBy(file_col, "_chunk").orderBy(pos_col).rowsBetween(Window.unboundedPreceding, 0)
    running = values.join(offsets, [file_col, "_chunk"], "inner").withColumns(
        {k: F.col(f"_o_{k}") + F.sum(f"_m_{k}").over(inside) for k in measures}
    )
    helper = ["_chunk", *[f"_m_{k}" for k in measures], *[f"_o_{k}" for k in measures]]
    return running.drop(*helper)


def running_totals_in_order(df: DataFrame, order: list[Column], measures: list[str]) -> DataFrame:
    """Turn each measure into its running sum in the given total order, and add
    its sum over all rows as ``total_<measure>``.

    The sort is range partitioned, so each sorted partition is summed by
    itself; what comes before it is read from a table with one row per
    partition.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = df.sort(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    sums = sorted_rows.groupBy("_part").agg(*[F.sum(m).alias(f"_s_{m}") for m in measures])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = before.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sums.select(
        "_part",
        *[F.coalesce(F.sum(f"_s_{m}").over(before), F.lit(0)).alias(f"_o_{m}") for m in measures],
        *[F.sum(f"_s_{m}").over(everything).alias(f"total_{m}") for m in measures],
    )
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = {m: F.col(f"_o_{m}") + F.sum(m).over(inside) for m in measures}
    return sorted_rows.join(F.broadcast(offsets), "_part").withColumns(running).drop("_part", *[f"_o_{m}" for m in measures])


def position_in_order(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position of each row in the given total order.

    The sort is range partitioned on the full order key, so ties on a
    leading column are still split across tasks.  Each sorted partition is
    numbered locally; its offset comes from a table with one row per
    partition.  The numbered rows are checkpointed first, because range
    bounds and row ids must not change between the two uses.
    """
    checkpoint_root(df.sparkSession)
    numbered = (
        df.sort(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = numbered.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + (F.col("_row") - F.col("_first")) + F.lit(1)).cast("bigint")
    )
    return ranked.drop("_part", "_row", "_first", "_offset")
