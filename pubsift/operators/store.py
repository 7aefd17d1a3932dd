"""The keyed article store: reading, upserting and versioned writes.

Parquet has no in-place update, and a job must not overwrite the folder it
reads.  A store is therefore a root folder of complete versions plus a small
``_versions`` table naming them.  A write lands in a new folder and becomes
visible only when its row is appended to ``_versions``; a failed run leaves
the previous version current.  One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSIONS = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("tag", T.StringType()),
    ]
)


def _missing_path(error: AnalysisException) -> bool:
    condition = getattr(error, "getCondition", None) or getattr(error, "getErrorClass")
    return condition() == "PATH_NOT_FOUND"


def table_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` typed by ``schema``; an absent table reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if _missing_path(error):
            return spark.createDataFrame([], schema)
        raise


@dataclass
class VersionedTable:
    """A table kept as a series of complete Parquet versions under ``root``.

    ``seed`` is read while no version has been written, which lets a job
    start from an existing table without copying it.
    """

    spark: SparkSession
    root: str
    schema: T.StructType
    seed: str | None = None
    # Columns each written partition is sorted by, so that Parquet row-group
    # statistics let range filters on them skip data.
    sort_within: tuple[str, ...] = ()

    @property
    def _log(self) -> str:
        return f"{self.root}/_versions"

    def versions(self) -> DataFrame:
        # Creating the empty log first keeps reads of a new table free of errors.
        self.spark.createDataFrame([], _VERSIONS).write.mode("ignore").parquet(self._log)
        return self.spark.read.schema(_VERSIONS).parquet(self._log)

    def current(self) -> tuple[int, str | None]:
        """The newest committed version number and its path (0 and the seed if none)."""
        row = self.versions().orderBy(F.col("version").desc()).limit(1).collect()
        if row:
            return int(row[0]["version"]), row[0]["path"]
        return 0, self.seed

    def read(self) -> DataFrame:
        _, path = self.current()
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return table_scan(self.spark, path, self.schema)

    def tagged_version(self, tag: str) -> int | None:
        row = self.versions().where(F.col("tag") == F.lit(tag)).select("version").limit(1).collect()
        return int(row[0]["version"]) if row else None

    def commit(self, df: DataFrame, tag: str | None = None) -> int:
        """Write ``df`` as a new complete version and make it current.

        With a ``tag`` the call is idempotent: if a version with that tag is
        already committed, nothing is written, so a replayed write (a
        repeated stream micro-batch, say) changes nothing.
        """
        if tag is not None:
            done = self.tagged_version(tag)
            if done is not None:
                return done
        version = self.current()[0] + 1
        # A fresh folder per attempt: a failed attempt's files are never reused or removed.
        path = f"{self.root}/v{version:010d}-{uuid.uuid4().hex[:8]}"
        ordered = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        if self.sort_within:
            ordered = ordered.sortWithinPartitions(*self.sort_within)
        ordered.write.mode("errorifexists").parquet(path)
        stamp = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        entry = self.spark.createDataFrame([(version, path, stamp, tag)], _VERSIONS)
        entry.coalesce(1).write.mode("append").parquet(self._log)
        return version


def upsert(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """The store after writing ``new``: old rows whose key is not new, plus
    every new row, which replaces the whole old row.

    ``new`` must hold one row per key; rows with a NULL key are not written.
    Writing the same rows twice gives the same table.
    """
    new = new.where(F.col(key).isNotNull())
    kept = old.join(new.select(key), key, "left_anti")
    return kept.unionByName(new, allowMissingColumns=True).select(*old.columns)


def upsert_stats(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Counts for one store write: inserted, replaced, unchanged, deleted,
    skipped and errors (new rows with a NULL key).

    Rows are compared in every column, NULL equal to NULL.
    """
    columns = [c for c in old.columns]
    # Only stored rows with a new key matter; the few new keys are the side
    # that can be broadcast, so the store is not shuffled.
    met = old.join(new.select(key), key, "left_semi")
    old_row = met.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in columns]).alias("_old"))
    new_row = new.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in columns]).alias("_new"))
    paired = new_row.join(old_row, "_k", "left")
    has_key = F.col("_k").isNotNull()
    found = F.col("_old").isNotNull()
    same = F.col("_new").eqNullSafe(F.col("_old"))
    return paired.agg(
        F.count_if(has_key & ~found).alias("inserted"),
        F.count_if(has_key & found & ~same).alias("replaced"),
        F.count_if(has_key & found & same).alias("unchanged"),
        F.lit(0).cast("bigint").alias("deleted"),
        F.lit(0).cast("bigint").alias("skipped"),
        F.count_if(~has_key).alias("errors"),
    )


def differing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that one of two tables with the same columns holds more often, and
    the ``surplus`` of the left one (negative if the right one has more).

    Each table is read and shuffled once: a row counts up for the left and down
    for the right, so equal rows cancel out.  NULL equals NULL.
    """
    both = left.withColumn("surplus", F.lit(1)).union(right.withColumn("surplus", F.lit(-1)))
    return both.groupBy(*left.columns).agg(F.sum("surplus").alias("surplus")).where(F.col("surplus") != 0)
