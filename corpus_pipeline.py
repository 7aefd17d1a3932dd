"""Turn raw documents into tokens: language, near copies, benchmark leaks, secrets, BPE.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the tables
as ``<name>.parquet``, and works on what the stage before it kept.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubsift.llm import corpus, decontaminate, langid, secrets, simhash
from pubsift.llm.bpe import BPECodec
from pubsift.session import new_run_dir
from pubsift.sources.tables import staged


def row_key() -> Column:
    """Tells rows apart where an id is NULL or repeated; sorts by id, NULL last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("content"))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sets ``lang`` to the language found; texts without a letter go."""
    model = langid.learn_languages(docs)
    found = docs.withColumn("lang", langid.identify(F.col("text"), model)["lang"])
    return found.where("lang <> 'und'") if model.languages else found.where(F.col("text").rlike(r"\p{L}"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id stays."""
    keyed = docs.withColumn("_row", row_key())
    groups = simhash.near_duplicates(keyed, new_run_dir(spark, "simhash"), shingle=4, radius=4, doc_id="_row")
    chosen = groups.where("_row = component").select("_row").distinct()
    # A row that is there twice has one key, so one of its copies stays.
    copy = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    return keyed.join(chosen, "_row", "left_semi").withColumn("_copy", copy).where("_copy = 1").drop("_row", "_copy")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    keyed = docs.withColumn("_row", row_key())
    leaks = decontaminate.find_leaks(keyed, corpus.read(spark, sf_dir, "benchmark"), new_run_dir(spark, "leaks"), doc_id="_row")
    return keyed.join(leaks.select("_row").distinct(), "_row", "left_anti").drop("_row")


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets are cut out of the texts; every document stays."""
    keyed = docs.withColumn("_row", row_key())
    found = secrets.scan_history(keyed, new_run_dir(spark, "secret-ledger"), path="_row")
    found = found.where(F.size("findings") > 0).select("_row", "findings").dropDuplicates(["_row"])
    marked = keyed.join(found, "_row", "left").withColumn("_text", F.when(F.col("findings").isNotNull(), F.col("text")))
    cleaned = marked.withColumn("text", F.coalesce(secrets.redact("_text", "findings"), F.col("text")))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its exact text."""
    codec = BPECodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], corpus.VOCABULARY))
    encoded = docs.select("doc_id", "lang", "source", "text", codec.round_trip(F.col("text")).alias("r"))
    exact = F.col("r.decoded") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", F.size("r.ids").alias("n_tokens"), exact.alias("exact"), "r.ids")


STAGES = [
    ("language_id", identify_language),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_leaks),
    ("secrets", remove_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each result written below ``spark.checkpoint.dir`` and read again."""
    folder = new_run_dir(spark, "corpus")
    docs = corpus.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
