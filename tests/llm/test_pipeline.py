"""The pipeline's stages on made-up documents."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "A b c d"), (2, "other words stand here"), (None, None), (None, ""), (5, "a b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text or "").lower() for r in kept.collect()) == ["", "a b c d", "other words stand here"]


def test_all_stages(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, step in corpus_pipeline.STAGES[:-1]:
        out = step(spark, docs, tables_dir)
        assert out.columns == docs.columns and 0 < out.count(), name
    ids = corpus_pipeline.run(spark, tables_dir)
    assert ids.filter("size(ids) > 0").count() > 100


def test_stages_on_odd_rows_and_on_none(spark, tables_dir):
    # The token is made up for the test.
    rows = [(1, None, None, None), (2, "", "en", "web1"), (2, "", "en", "web1"), (None, "a token=abcdef01 b", "de", None), (5, "w " * 60_000, None, "book1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text").cast("long"))
    for name in ("mix", "score", "copies", "key", "fingerprint", "ids"):
        docs = docs.withColumn(name, F.lit(f"own {name}"))
    for name, step in corpus_pipeline.STAGES[:-1]:
        out = step(spark, docs, tables_dir)
        assert out.schema.names == docs.columns and out.filter("mix != 'own mix' OR score != 'own score'").count() == 0, name
        assert step(spark, docs.limit(0), tables_dir).count() == 0, name
    tokens = corpus_pipeline.tokenise(spark, docs, tables_dir)
    assert tokens.count() == len(rows) and tokens.filter("size(ids) = 0").count() == 3
    assert corpus_pipeline.tokenise(spark, docs.limit(0), tables_dir).count() == 0
