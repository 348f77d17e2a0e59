"""Record frames: one row per topic record (key, value, topic, partition, offset, timestamp).

A topic export may hold the same frame more than once; copies share
(topic, partition, offset) and are identical rows. Jobs remove them with
:func:`once_per_frame` after projecting to the columns they need, so the
shuffle that removes copies carries only those columns.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream.functions.units import utc_day
from meterstream.schemas import FRAME_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet export of a topic as record frames."""
    return spark.read.schema(FRAME_SCHEMA).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def broker_ms(timestamp: Column | str = "timestamp") -> Column:
    """Broker time of a frame in epoch milliseconds."""
    return F.unix_millis(F.col(timestamp) if isinstance(timestamp, str) else timestamp)


def as_text(col: Column | str) -> Column:
    """UTF-8 bytes as text; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def frames_of_day(frames: DataFrame, day: date) -> DataFrame:
    """The frames that reached the broker on a UTC day; the bounds are pushed into the scan."""
    start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
    return frames.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(start + timedelta(days=1))))


def broker_days(frames: DataFrame) -> list[date]:
    """The UTC days on which frames reached the broker, in order."""
    days = frames.select(utc_day(broker_ms()).alias("day")).distinct().orderBy("day").collect()
    return [date.fromisoformat(row.day) for row in days]


def once_per_frame(df: DataFrame) -> DataFrame:
    """Keep one row per frame.

    ``df`` must carry partition and offset (and topic when several topics are
    mixed) plus columns derived only from the frame itself. Copies of a frame
    are then identical rows, and a distinct removes them with a hash
    aggregation (map-side combine, no sort), spread evenly by frame id.
    """
    return df.distinct()


def text_records(frames: DataFrame) -> DataFrame:
    """Frames of a text topic as text: key, value, partition, offset, broker_ms."""
    return frames.select(
        as_text("key").alias("key"),
        as_text("value").alias("value"),
        F.col("partition"),
        F.col("offset"),
        broker_ms().alias("broker_ms"),
    )
