"""Which documents the trusted n-grams are counted on."""

from meterstream.llm import target_likeness


def test_every_trusted_text_counts(spark, tmp_path):
    """Invented texts: more good ones than a sample would hold, each with a word of its own."""
    docs = spark.range(24_000).selectExpr("id as doc_id", "concat('stone river w', id) as text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id < 23000) as quality").write.parquet(f"{tmp_path}/labels.parquet")
    got = target_likeness.rated_documents(spark, str(tmp_path)).select("doc_id", "likeness").collect()
    want = target_likeness.rate_texts(docs, docs.where("doc_id < 23000")).select("doc_id", "likeness").collect()
    assert dict(map(tuple, got)) == dict(map(tuple, want))
