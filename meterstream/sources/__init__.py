"""Readers and writers of record frames: Parquet exports of a topic and Kafka."""
