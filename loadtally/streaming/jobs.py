"""Base classes for streaming jobs, providing checkpointing and idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loadtally.sources.sessions import create_tuned_session
from loadtally.sources.stored import MergeTable
from loadtally.sources.writers import Writer


@dataclass
class StreamJob(ABC):
    """A file-based streaming job that stores its checkpoint and output tables in ``folder``.

    A new job on the same folder, in any process, resumes from the checkpoint. Spark replays the last
    micro-batch if the job failed before committing it, and tables that already contain it skip it.
    """

    spark: SparkSession
    folder: str

    input_schema: ClassVar[StructType | str]
    output_mode: ClassVar[str] = "append"

    @property
    def progress_folder(self) -> str:
        """The checkpoint location of the streaming query."""
        return f"{self.folder}/progress"

    def source(self, inbox: str, **options: str) -> DataFrame:
        """Stream the Parquet files under ``inbox``, passing options such as ``maxBytesPerTrigger`` to the reader."""
        reader = (
            create_tuned_session(self.spark)
            .readStream.schema(self.input_schema)
            .options(**options)
        )
        return reader.parquet(inbox, recursiveFileLookup=True)

    def start(
        self,
        stream_df: DataFrame,
        every: str | None = "1 minute",
        notify: Writer | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``. If it is None, process all available data and stop.

        ``notify`` is called with the result of `news` after each micro-batch. If it raises, the query
        stops, and a restart retries the notification for that batch.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.store(batch_df, batch_id)
            if notify is not None:
                notify(self.news(batch_df, batch_id))

        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", self.progress_folder)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, inbox: str, **options: str) -> None:
        """Process the files added to ``inbox`` since the last run, then stop."""
        self.start(self.source(inbox, **options), every=None).awaitTermination()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to `store`."""
        return stream_df

    def news(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return a batch's notification payload: the full result for monitors, or changed rows for growing tables."""
        return self.read()

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the output tables. Must be idempotent for a given ``batch_id``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""


class RunningAggregate(StreamJob):
    """A streaming aggregation by ``keys`` that upserts changed rows into a stored table.

    There is no watermark, because late rows must never be dropped. State is one small row per
    key, kept in RocksDB on the executors' disks. Partial aggregation runs in each task before the
    shuffle, so hot keys do not cause skew.
    """

    keys: ClassVar[Sequence[str]]
    state_schema: ClassVar[str]
    output_mode = "update"

    @cached_property
    def table(self) -> MergeTable:
        """The output table, in which each row carries the ID of the batch that last updated it."""
        schema = f"{self.state_schema}, batch_id bigint"
        return MergeTable(self.spark, f"{self.folder}/table", schema, self._latest)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        if not self.table.merge(str(batch_id), updates_df, folded=True):
            # A replayed batch must still be computed, or Spark would not commit its state.
            batch_df.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_id")

    def _latest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self.keys]
        return df.groupBy(*self.keys).agg(
            *(max_by(name, "batch_id").alias(name) for name in value_columns)
        )
