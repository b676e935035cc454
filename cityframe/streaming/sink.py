"""Tables that streams and repeated loads add to, one Parquet partition per batch.

A batch that runs again after a failure or restart replaces its own partition, so its rows count
once.  Counts of the same key from several batches are summed on reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Files of a landing folder that one micro-batch takes at most.
FILES_PER_BATCH = 256


class BatchTable:
    """A Parquet table at ``path`` with the columns of ``schema``, partitioned by batch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str):
        self.spark, self.path = spark, path
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Make ``rows`` the content of a batch."""
        (rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields], F.lit(batch_id).cast("long").alias("batch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.path))

    def read(self) -> DataFrame:
        """All rows with their ``batch``; none if nothing was written yet."""
        self.write(self.spark.createDataFrame([], self.schema), -1)  # replaces nothing, but makes the folder
        return self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("batch", T.LongType())])).parquet(self.path)

    def sums(self, keys: Sequence[str]) -> DataFrame:
        """The other columns summed per key over all batches."""
        return self.read().groupBy(*keys).agg(*[F.sum(c).alias(c) for c in self.schema.fieldNames() if c not in keys])


def read_landing(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """New Parquet files of a landing folder as a stream, oldest first."""
    return (spark.readStream.schema(schema).option("latestFirst", False)
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.

    Progress (which files each batch read) is checkpointed, so running again
    after new files land, or after a failure, resumes where it stopped.
    """
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
