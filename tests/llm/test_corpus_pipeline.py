"""The pipeline's stages on tables that repeat identifiers or lack them."""

import random

import corpus_pipeline


def test_rows_are_dropped_by_their_own_key(spark, tmp_path):
    """Invented texts: one is delivered again, two share an identifier, and some have none."""
    rng = random.Random(3)
    good = [" ".join(rng.choices(["sun", "tree", "walk", "house", "blue", "cold", "river", "stone"], k=40)) for _ in range(200)]
    bad = [f"{text} awful# awful#" for text in good]
    labels = [(k, 1) for k in range(100)] + [(1000 + k, 0) for k in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    near = good[5].split()
    near[-1] = "changed"
    rows = [*enumerate(good[:150]), *((1000 + k, text) for k, text in enumerate(bad[:100]))]
    rows += [(0, good[0]), (1, bad[150]), (2, good[150]), (None, good[3]), (None, bad[151]), (None, good[151]), (None, " ".join(near))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    left = [(r.doc_id, r.text) for r in docs.collect()]
    texts = [text for _, text in left]
    assert len(texts) == len(set(texts)) and not set(texts) & set(bad)
    assert set(good[:5] + good[6:152]) <= set(texts) and (good[5] in texts) + (" ".join(near) in texts) == 1
    assert {(1, good[1]), (2, good[2]), (2, good[150]), (None, good[151])} <= set(left)
