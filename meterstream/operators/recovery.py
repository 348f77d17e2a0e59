"""Repair of usage messages that were rejected although their meaning is clear."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterstream.config import TAG_REPORT
from meterstream.functions import tagged_json as tj
from meterstream.functions.units import report_key
from meterstream.schemas import REPORT_FIELDS

_INTEGERS = ("timestamp", "recordNumber", "bytesNumber")


def _whole_number(value: Column) -> Column:
    """JSON of an integer field: digits in quotes lose them and decimal numbers their fraction; the rest stays."""
    kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    quoted = F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("decimal(38,0)").cast("string"))
    exponent = F.try_variant_get(value, "$", "double").try_cast("bigint").cast("string")
    cut = F.when(kind == "STRING", quoted).when(kind == "DOUBLE", exponent).when(kind.startswith("DECIMAL"), F.regexp_extract(F.to_json(value), r"\A-?[0-9]+", 0))
    return F.coalesce(cut, F.to_json(value))


def repaired_message(text: Column) -> Column:
    """The message with its known fields alone, a missing type tag added and integers mended; other texts as they are."""
    fields = tj.message_fields(text)

    def field(name: str) -> Column:
        return F.try_element_at(fields, F.lit(name))

    tag = F.when(F.map_contains_key(fields, "_t"), F.to_json(field("_t"))).when(F.map_contains_key(fields, "orgId"), F.lit(f'"{TAG_REPORT}"'))
    values = {"_t": tag} | {name: (_whole_number if name in _INTEGERS else F.to_json)(field(name)) for name in REPORT_FIELDS}
    body = F.concat_ws(",", *(F.concat(F.lit(f'"{name}":'), value) for name, value in values.items()))
    return F.when(fields.isNotNull(), F.concat(F.lit("{"), body, F.lit("}"))).otherwise(text)


def recovered_usage(decoded: DataFrame, output_dir: str) -> DataFrame:
    """Usage records among the frames that were not billed, from a table of decoded frames.

    A null key becomes the one derived from organisation and project.
    ``output_dir`` receives all unbilled frames, split by ``recovered``; those
    that stay unbilled have the reason and their value as received.
    """
    place = ["topic", "partition", "offset", "broker_ms", "key"]
    unbilled = decoded.where("outcome <> 'accepted'")
    valid = (F.col("reason") == tj.OK) | F.col("value").isNull()
    known = unbilled.where(valid).select(*place, "reason", *REPORT_FIELDS, F.col("value").alias("received"))
    text = F.col("value").cast("string")
    mended = unbilled.where(~valid).select(*place, F.col("value").alias("received"), repaired_message(text).alias("value"))
    mended = tj.with_decoded(tj.parse_messages(mended, "value", TAG_REPORT)).select(*known.columns)
    both = known.unionByName(mended).withColumn("recovered", F.col("reason") == tj.OK)
    both.write.partitionBy("recovered").parquet(output_dir)
    written = decoded.sparkSession.read.schema(both.schema).parquet(output_dir)
    return written.where("recovered").withColumn("key", F.coalesce("key", report_key())).drop("recovered", "received", "reason")
