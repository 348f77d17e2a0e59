"""The bounded sample of labelled documents."""

from meterstream.llm.labelled import training_texts


def test_repeated_identifiers_stay_within_the_bound(spark):
    docs = spark.createDataFrame([(k % 30, f"text {k}", 1) for k in range(3000)] + [(None, "x", 1)], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(k, k % 2) for k in range(30)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = training_texts(docs, labels, "toxic", 10, "doc_id", "text").collect()
    assert len(found) == len({r.id for r in found}) == 10
    assert all(r.label == r.id % 2 and r.text == min(f"text {k}" for k in range(r.id, 3000, 30)) for r in found)
