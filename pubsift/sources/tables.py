"""The tables a deployment keeps in one folder, one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CITATION_RECORDS = "citation_records"
PMC_SUPPLEMENTS = "pmc_supplements"
FILE_LISTING = "file_listing"
FILE_LEDGER = "file_ledger"
ID_REQUESTS = "id_requests"
ARTICLE_STORE = "article_store"
RELEVANCE_LABELS = "relevance_labels"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def staged(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a shared folder and read it back.

    What is used several times is computed once, and a lost executor costs a
    read of the files, not a new computation.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
