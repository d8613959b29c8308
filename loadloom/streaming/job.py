"""Feed readers and the base class for running and resuming streaming jobs.

Readings are accepted no matter how late they arrive, so a watermark cannot bound the state store.
Most jobs therefore keep state in their own tables and read back only what a batch touches.
Each batch reads the previous snapshot of those tables and writes under its own version, so
retrying it after an interruption completes the missing writes without creating duplicates.
"""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadloom.schemas import TABLE_SCHEMAS

# Table version for seed data loaded before a job's first batch.
SEED_VERSION = 0
FEED_SCHEMAS = {**TABLE_SCHEMAS, "ticks": "tick timestamp"}


def read_clock_stream(spark: SparkSession) -> DataFrame:
    """Stream one ``tick`` per second, since Spark only triggers a batch when there are new rows."""
    rate_stream = spark.readStream.format("rate").option("numPartitions", 1).load()
    return rate_stream.select(F.col("timestamp").alias("tick"))


def read_feed(
    spark: SparkSession, folder: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, with the declared schema of ``table``."""
    reader = spark.readStream.schema(FEED_SCHEMAS[table])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under one ``folder``.

    Restarting a job on the same folder resumes from its checkpoint.
    """

    feed_table: str
    output_mode = "append"
    default_interval = timedelta(0)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, feed: DataFrame) -> DataFrame:
        """Transform the stream before its micro-batches are passed to :meth:`apply`."""
        return feed

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Advance the tables from the previous version to ``version``; must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, feed: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start processing ``feed``, triggering every ``interval``; 0 means as fast as possible."""
        trigger_interval = self.default_interval if interval is None else interval
        return self._start(
            feed, processingTime=f"{trigger_interval.total_seconds()} seconds"
        )

    def catch_up(self, feed: DataFrame) -> None:
        """Process all data currently available in ``feed``, then stop."""
        self._start(feed, availableNow=True).awaitTermination()

    def _start(self, feed: DataFrame, **trigger: str | bool) -> StreamingQuery:
        return (
            self.prepare(feed)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(
                lambda batch, batch_id: self.apply(batch, SEED_VERSION + 1 + batch_id)
            )
            .trigger(**trigger)
            .start()
        )
