"""Base class for streaming jobs: file source, checkpointing and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bidsieve.config import DEFAULTS, Settings
from bidsieve.sources.scratch import new_scratch_path, scratch_scope
from bidsieve.sources.versions import VersionedFolder

# A target table and a function of (batch_df, batch_id) that commits one write to it under that ID.
Step = tuple[VersionedFolder, Callable[[DataFrame, int], None]]


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under a single ``path``.

    Spark replays unfinished micro-batches. Each table records its committed batch IDs, so a replay
    skips the completed steps and runs the rest, without losing or duplicating data.
    """

    input_schema: ClassVar[str]
    output_mode: ClassVar[str] = "append"
    needs_baseline: ClassVar[bool] = False
    # A stateless query whose steps read the micro-batch only once in total can skip materializing it.
    copies_batch: ClassVar[bool] = True

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.path = path
        self.settings = settings

    def set_baseline(self, contracts: DataFrame) -> None:
        """Initialize the job's baseline from typed contracts. No-op if it is already set."""
        raise NotImplementedError(f"{type(self).__name__} takes no baseline")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def steps(self) -> list[Step]:
        """Return the ordered write steps to run for each prepared micro-batch."""

    def read_inbox(
        self, input_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the Parquet files arriving in ``input_dir`` as a stream, using the job's input schema."""
        read_options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        return (
            self.spark.readStream.schema(self.input_schema)
            .options(**read_options)
            .parquet(input_dir)
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, at an interval such as ``"5 minutes"`` or else with ``availableNow``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.take_batch)
            .start()
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a prepared micro-batch to every table that has not yet committed it."""
        with scratch_scope(self.spark):
            if self.copies_batch:
                # Materialize once: the steps read the batch repeatedly, and Spark commits its state
                # only if the batch is fully evaluated, even on a replay that skips every step.
                scratch_path = new_scratch_path(self.spark)
                batch_df.write.parquet(scratch_path)
                batch_df = self.spark.read.schema(batch_df.schema).parquet(scratch_path)
            for table, write_fn in self.steps():
                if not table.has_batch(batch_id):
                    write_fn(batch_df, batch_id)
