"""Headered CSV input and the JSON Lines and CSV exports.

Exports are written by the executors, one file per partition, in partition
order; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Read marker for a quoted empty field, so that it stays distinct from an
# empty field, which reads as NULL.
_EMPTY_MARK = "\u0000"

JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ssxxx"


def _written_order() -> list[Column]:
    """Sort columns that bring a written folder's rows back in order: part number, place of the split, row."""
    part = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("long")
    return [part.alias("_part"), F.col("_metadata.file_block_start").alias("_split"), F.monotonically_increasing_id().alias("_row")]


def read_headered_csv(spark: SparkSession, path: str, multi_line: bool = False, ordered: bool = False) -> DataFrame:
    """A headered CSV as all-string rows named by the header.

    No type inference; blanks inside fields are kept; an empty field reads
    as NULL and a quoted empty field as the empty string; blank lines give
    no row.  With ``ordered`` the rows of a folder that Spark wrote come in
    the order they were written.
    """
    raw = spark.read.csv(
        path,
        header=True,
        inferSchema=False,
        escape='"',
        multiLine=multi_line,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue=_EMPTY_MARK,
    )
    fields = [F.when(F.col(c) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(c)).alias(c) for c in raw.columns]
    if not ordered:
        return raw.select(*fields)
    return raw.select(*fields, *_written_order()).orderBy("_part", "_split", "_row").drop("_part", "_split", "_row")


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per row: every column present, NULL as null, nesting
    kept, timestamps as ISO-8601 with their UTC offset."""
    df.write.mode("errorifexists").option("timeZone", "UTC").json(
        path, ignoreNullFields=False, timestampFormat=JSON_TIMESTAMP_FORMAT
    )


def read_json_lines(spark: SparkSession, path: str, key: str = "id") -> DataFrame:
    """Lines of a JSON Lines folder, in written order, with the value of ``key`` beside each."""
    lines = spark.read.text(path).select("value", *_written_order()).orderBy("_part", "_split", "_row")
    return lines.select(F.get_json_object("value", f"$.{key}").alias(key), F.col("value").alias("json"))


def csv_ready(df: DataFrame) -> DataFrame:
    """Arrays, structs and maps as JSON text with nulls kept; other columns as they are."""
    nested = (T.ArrayType, T.StructType, T.MapType)
    return df.select(
        *[
            F.to_json(F.col(f.name), {"ignoreNullFields": "false"}).alias(f.name)
            if isinstance(f.dataType, nested)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """A CSV folder with a header line in every file, even with no rows.

    Fields are quoted when needed with quotes doubled; nothing is trimmed;
    NULL is an empty field and the empty string a quoted empty field.
    """
    csv_ready(df).write.mode("errorifexists").option("timeZone", "UTC").csv(
        path,
        header=True,
        escape='"',
        quote='"',
        nullValue="",
        emptyValue='""',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat=CSV_TIMESTAMP_FORMAT,
    )
