"""Schemas of record frames and of the three tagged record types."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One record of a topic, as Spark's Kafka source returns it.
FRAME_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

# Usage input record (tag "report").
REPORT_FIELDS = ["orgId", "project", "timestamp", "recordNumber", "bytesNumber"]
REPORT_SCHEMA = StructType(
    [
        StructField("orgId", StringType()),
        StructField("project", StringType()),
        StructField("timestamp", LongType()),
        StructField("recordNumber", LongType()),
        StructField("bytesNumber", LongType()),
    ]
)

# One usage line of a period report (tag "instanceDTO").
LINE_FIELDS = ["ouId", "instanceId", "propertyName", "usage", "quota"]
LINE_SCHEMA = StructType(
    [
        StructField("ouId", StringType()),
        StructField("instanceId", StringType()),
        StructField("propertyName", StringType()),
        StructField("usage", DoubleType()),
        StructField("quota", DoubleType()),
    ]
)
LINE_DDL = "struct<ouId:string,instanceId:string,propertyName:string,usage:double,quota:double>"

# Period report (tag "reportDTO").
REPORT_DTO_FIELDS = ["productId", "suitId", "statisticTime", "reportList"]
REPORT_DTO_SCHEMA = StructType(
    [
        StructField("productId", IntegerType()),
        StructField("suitId", IntegerType()),
        StructField("statisticTime", LongType()),
        StructField("reportList", ArrayType(LINE_SCHEMA)),
    ]
)

# Typed table of usage records, as published to the usage topic.
USAGE_RECORD_SCHEMA = REPORT_SCHEMA
