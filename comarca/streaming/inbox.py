"""Run streaming jobs over a directory of incoming Parquet files."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from comarca.operators.distribution import repartition_small_input
from comarca.plans.lake import Lake
from comarca.runtime import new_folder
from comarca.sources import filesystem


class ForeignProgress(RuntimeError):
    """Raised when a job starts from a different checkpoint than the one that populated its tables."""


class StreamJob(ABC):
    """Base class for `foreachBatch` jobs. The last micro-batch may be redelivered after a crash.

    The job's tables detect retries by batch ID, so they are tied to a single streaming query. The query's checkpoint
    is stored in the lake under the job's `name`, and its ID is stored with the tables.
    """

    name: str

    def __init__(self, lake: Lake) -> None:
        self.lake = lake

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch and write the results."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def claim(self, stream_id: str) -> None:
        """Register the first streaming query to run this job as its owner, and reject any other."""
        owner_table = self.lake.table(f"streams/owners/{self.name}", "stream_id string")
        owner = owner_table.read().first()
        if owner is None:
            owner_table.replace(
                self.lake.spark.range(1, numPartitions=1).select(
                    F.lit(stream_id).alias("stream_id")
                )
            )
        elif owner.stream_id != stream_id:
            raise ForeignProgress(
                f"The tables of {self.name} belong to stream {owner.stream_id}, not {stream_id}."
            )


@dataclass(frozen=True)
class FileStreamSource:
    """A directory of incoming files. `progress` overrides the default checkpoint location in the job's lake."""

    path: str
    schema: StructType | str
    progress: str | None = None

    def start(
        self, job: StreamJob, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint. Poll every `trigger_interval` if set, otherwise stop once caught up."""
        spark = job.lake.spark

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            job.claim(spark.sparkContext.getLocalProperty("sql.streaming.queryId"))
            job.apply(batch_df, batch_id)

        stream_df = (
            spark.readStream.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        checkpoint_dir = self.progress or job.lake.path(f"progress/{job.name}")
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint_dir)
        )

    def drain(self, job: StreamJob) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(job).awaitTermination()


def replay(
    df: DataFrame, job: StreamJob, together: Sequence[str] = (), num_batches: int = 3
) -> None:
    """Backfill a job from a stored table by streaming its rows in up to `num_batches` batches.

    Rows with equal values in the `together` columns go in the same batch. The query is stopped and restarted
    between batches. It uses the job's own checkpoint, so a live stream can resume where the backfill ends.
    """
    spark = df.sparkSession
    temp_dir = new_folder(spark)
    source = FileStreamSource(f"{temp_dir}/inbox", df.schema)
    split_key = F.xxhash64(*together) if together else F.monotonically_increasing_id()
    batched_df = repartition_small_input(
        df.withColumn("lot", split_key), "lot"
    ).withColumn("delivery", F.pmod("lot", num_batches))
    batched_df.drop("lot").write.partitionBy("delivery").parquet(f"{temp_dir}/waiting")
    for batch_index in range(num_batches):
        pending_dir = f"{temp_dir}/waiting/delivery={batch_index}"
        if filesystem.exists(spark, pending_dir):
            filesystem.move(spark, pending_dir, f"{source.path}/{batch_index}")
            source.drain(job)
