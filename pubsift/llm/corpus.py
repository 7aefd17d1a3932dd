"""Ready-made corpus reports over a table folder.

Each takes ``(spark, tables)``, where ``tables`` holds ``documents`` and, where
a report needs them, ``labels``, ``benchmark`` and ``pages`` as
``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsift.llm import decontaminate, exact, langid, ngrams, quality, ranking, repeats, secrets, simhash, toxicity, warc
from pubsift.llm.bpe import BPECodec
from pubsift.session import new_run_dir
from pubsift.sources.tables import staged

VOCABULARY = "byte_bpe_50k.json"


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """A stable number from 0 to ``folds - 1`` per id; 0 for NULL."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """How many secrets of each kind every document holds, and digests of where they are."""
    documents = read(spark, tables, "documents")
    found = secrets.scan_history(documents, new_run_dir(spark, "secret-ledger"))

    def listed(kinds: list[str] | None) -> Column:
        own = F.filter("findings", lambda f: f["kind"].isin(kinds)) if kinds else F.col("findings")
        return F.array_join(F.transform(own, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = [r.kind for r in secrets.BASE_RULES]
    return found.select("doc_id", *map(count, base), F.sha2(listed(base), 256).alias("base_sha256"), listed(None).alias("spans"))


def token_digests(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts, and digests of the token ids and of the text decoded from them.

    ``vocabulary`` defaults to the byte-level vocabulary in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    codec = BPECodec(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = read(spark, tables, "documents").select("doc_id", codec.round_trip(F.col("text")).alias("r"))
    return encoded.select("doc_id", "r.ids", "r.decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of them."""
    documents = read(spark, tables, "documents")
    held_out = fold("doc_id", 4) == 2
    model = toxicity.learn_toxicity(documents.where(~held_out), read(spark, tables, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Main language of every document and its language spans, learned from two thirds of them."""
    documents = read(spark, tables, "documents")
    held_out = fold("doc_id", 3) == 1
    model = langid.learn_languages(documents.where(~held_out))
    labelled = documents.select("doc_id", held_out.alias("held_out"), langid.identify(F.col("text"), model).alias("found"))
    return labelled.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.spans").alias("spans"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near copies."""
    found = simhash.near_duplicates(read(spark, tables, "documents"), new_run_dir(spark, "simhash"), shingle=4, radius=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, also with its numbers, names or units changed."""
    return decontaminate.find_leaks(read(spark, tables, "documents"), read(spark, tables, "benchmark"), new_run_dir(spark, "leaks"))


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, each distinct payload once, and list the records read back."""
    pages, folder = read(spark, tables, "pages"), new_run_dir(spark, "archive")
    warc.write_archives(pages, folder)
    number = pages.schema["page_id"].dataType
    return warc.read_archives(spark, folder).select(
        F.col("page").try_cast(number).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").try_cast(number).alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document, and whether fixed limits and learned rules keep it."""
    documents = read(spark, tables, "documents").select("doc_id", "text")
    counted = staged(quality.text_statistics(documents), new_run_dir(spark, "statistics"))
    marks = read(spark, tables, "labels").select("doc_id", F.col("quality").alias("good"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rules = quality.learn_rules(counted.where(~failed).join(marks, "doc_id"))
    return counted.select(
        "*", failed.alias("base_failed"), quality.verdict(rules).alias("rule")
    ).withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every document under a trigram model of nine tenths of them."""
    documents = read(spark, tables, "documents")
    held_out = fold("doc_id", 10) == 0
    model = ngrams.count_ngrams(documents.where(~held_out), new_run_dir(spark, "language-model"), order=3)
    scored = documents.select("doc_id", held_out.alias("held_out"), ngrams.score(F.col("text"), model).alias("s"))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    left = repeats.remove_repeats(read(spark, tables, "documents"), new_run_dir(spark, "repeats"), length=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their terms."""
    documents, items = read(spark, tables, "documents"), read(spark, tables, "benchmark")
    return ranking.rank_documents(documents, items, new_run_dir(spark, "ranking"), k=50)


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays."""
    documents, folder = read(spark, tables, "documents"), new_run_dir(spark, "exact-copies")
    # A pattern, because a stream reads a single file only by one.
    landed = spark.readStream.schema(documents.schema).parquet(f"{tables}/{{documents}}.parquet")
    exact.start_deduplication(landed, folder, slots=documents.count() // 500 + 1).awaitTermination()
    groups = staged(exact.text_groups(spark, folder, documents.schema["doc_id"].dataType.simpleString()), f"{folder}/groups")
    return exact.mark_copies(documents, groups).select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
