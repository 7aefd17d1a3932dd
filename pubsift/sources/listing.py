"""A listing of a landing folder in the shape of ``file_listing``.

The files are listed by Spark's ``binaryFile`` source with only their path,
length and modification time selected, so no file content is read.  Each
entry gets the facts a directory listing carries: ``size``, ``modify``
(``yyyyMMddHHmmss`` in UTC) and ``type``.  Several listings appended over
time form the table the update job and the listing stream read.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsift.functions.dates import utc_literal

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def list_landing_area(spark: SparkSession, folder: str, listed_at: _dt.datetime | None = None) -> DataFrame:
    """One row per file directly in ``folder``: ``listed_at``, ``name`` and ``facts``.

    ``listed_at`` defaults to the time of the call (UTC); every row of one
    listing carries the same value.
    """
    stamp = listed_at or _dt.datetime.now(_dt.timezone.utc)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(folder)
    return files.select(
        utc_literal(stamp).alias("listed_at"),
        F.element_at(F.split(F.col("path"), "/"), -1).alias("name"),
        F.create_map(
            F.lit("size"), F.col("length").cast("string"),
            F.lit("modify"), _utc_digits(F.col("modificationTime")),
            F.lit("type"), F.lit("file"),
        ).alias("facts"),
    )


def _utc_digits(ts: Column) -> Column:
    """``yyyyMMddHHmmss`` of a timestamp in UTC, by day and second arithmetic,
    so the session zone never enters."""
    seconds = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_SECOND)).cast("bigint")
    days = F.floor(seconds / F.lit(_SECONDS_PER_DAY)).cast("int")
    of_day = seconds - days.cast("bigint") * F.lit(_SECONDS_PER_DAY)

    def two(value: Column) -> Column:
        return F.lpad(value.cast("string"), 2, "0")

    return F.concat(
        F.date_format(F.date_from_unix_date(days), "yyyyMMdd"),
        two(F.floor(of_day / F.lit(3600))),
        two(F.floor((of_day % F.lit(3600)) / F.lit(60))),
        two(of_day % F.lit(60)),
    )
