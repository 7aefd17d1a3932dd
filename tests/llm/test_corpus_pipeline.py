"""The stages from documents to tokens, one by one, on odd rows."""

import corpus_pipeline as pipeline
from pyspark.sql import functions as F


def test_each_stage_keeps_what_it_should(spark, odd_docs, tmp_path):
    docs = odd_docs.select("doc_id", "text", "lang", "source", "n_chars")
    leaked = docs.where("doc_id = 12").select(F.lit(1).alias("item_id"), F.substring("text", 1, 200).alias("text"))
    leaked.write.parquet(f"{tmp_path}/benchmark.parquet")
    # A secret made up for this test.
    docs = docs.union(spark.createDataFrame([(20, "Remember token=abcdef123456 for later", "south", "web", 5)], docs.schema))
    folder = str(tmp_path)

    found = pipeline.identify_language(spark, docs, folder)
    assert {r.doc_id for r in found.collect()} == {1, 2, 3, 4, 9, 10, 11, 12, 20, None}
    kept = pipeline.drop_near_copies(spark, found, folder)
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, [1, 3, 4, 9, 10, 11, 12, 20, None]))
    clean = pipeline.drop_leaks(spark, kept, folder)
    assert kept.count() - clean.count() == 1 and not clean.where("doc_id = 12").count()
    safe = pipeline.remove_secrets(spark, clean, folder)
    assert safe.columns == docs.columns and safe.count() == clean.count()
    assert safe.where("doc_id = 20").first().text == "Remember [SECRET] for later"
    assert safe.where("n_chars <> length(text)").count() == 0
    tokens = pipeline.encode_tokens(spark, safe, folder)
    assert tokens.count() == safe.count() and tokens.where("NOT exact").count() == 0


def test_no_documents_pass_through_all_stages(spark, no_docs, tmp_path):
    docs = no_docs.select("doc_id", "text", "lang", "source", "n_chars")
    spark.createDataFrame([(1, "an item")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.count() == 0
