"""Base class for streaming jobs: checkpointing, triggers and an idempotent sink."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``folder``.

    Restart a job on the same folder to resume it. Spark then replays the in-flight micro-batch, so
    ``store`` must be idempotent. No job sets a watermark: input can arrive weeks late and must
    still be counted, and state is only one row per output key.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before the sink."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one transformed micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current contents of the job's output table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"5 minutes"``.

        Without an interval, the query processes all available input and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all pending input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
