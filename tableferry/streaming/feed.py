"""Streaming sources for extracted rows, and helpers to simulate them by replaying a stored extract."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tableferry.execution import get_shared_folder, run_concurrently
from tableferry.functions.names import named
from tableferry.functions.partition_keys import interval_since_epoch
from tableferry.sources.folder import OwnedFolder

# A backlog is processed in micro-batches of this size, each published separately.
MAX_BATCH_BYTES = 256 * 2**30


def read_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files that land anywhere under ``path``, using an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.option("recursiveFileLookup", True).parquet(path)


def process_available_data(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


class ExtractReplay:
    """Splits an extract by arrival time into roughly equal batches, which are delivered one at a time."""

    def __init__(self, rows: DataFrame, arrival_column: str, n_batches: int):
        spark = rows.sparkSession
        self._rows = rows
        self._folder = OwnedFolder(spark, get_shared_folder(spark), "replay")
        epoch_seconds = interval_since_epoch(named(arrival_column)).cast("bigint")
        percentiles = [i / n_batches for i in range(1, n_batches + 1)]
        (upper_bounds,) = rows.select(
            F.percentile_approx(epoch_seconds, percentiles, 100)
        ).first()
        batch_index = sum(
            (
                (epoch_seconds > bound).cast("int")
                for bound in (upper_bounds or [])[:-1]
            ),
            F.lit(0),
        )
        staged_df = rows.withColumn("ferry_delivery", F.coalesce(batch_index, F.lit(0)))
        staged_df.write.partitionBy("ferry_delivery").parquet(
            f"{self._folder.path}/waiting"
        )
        self._folder.make("landed")
        self.stream = read_feed(spark, f"{self._folder.path}/landed", rows.schema)

    def deliver(self, batch_index: int) -> None:
        """Move one batch into the landing folder, or write an empty file if the batch has no rows."""
        staging_path = f"waiting/ferry_delivery={batch_index}"
        landing_path = f"landed/{batch_index}"
        if self._folder.exists(staging_path):
            self._folder.move(staging_path, landing_path)
        else:
            self._rows.limit(0).write.parquet(f"{self._folder.path}/{landing_path}")

    def discard(self) -> None:
        """Delete this replay's temporary copy of the extract."""
        self._folder.drop()


def replay_extracts(
    extracts: Sequence[DataFrame],
    arrival_column: str,
    sink: Callable[..., DataStreamWriter],
    n_batches: int = 3,
) -> None:
    """Replay full extracts through ``sink``, which takes one stream per extract and is restarted for each batch."""
    spark = extracts[0].sparkSession
    replays = run_concurrently(
        spark,
        *(partial(ExtractReplay, df, arrival_column, n_batches) for df in extracts),
    )
    try:
        for batch_index in range(n_batches):
            for replay in replays:
                replay.deliver(batch_index)
            process_available_data(sink(*(replay.stream for replay in replays)))
    finally:
        for replay in replays:
            replay.discard()
