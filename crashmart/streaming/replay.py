"""Replay historical data through a streaming job for backfills or testing.

The data is moved into a landing directory in several batches, in no particular order. The job
restarts from its checkpoint for each batch, as it would under a scheduler.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crashmart.runtime import files
from crashmart.runtime.scratch import ScratchDir
from crashmart.runtime.session import default_settings
from crashmart.sources.deliveries import unpack_archive
from crashmart.sources.parquet import unsorted_writes
from crashmart.streaming.deliveries import get_listing_settings, watch_deliveries
from crashmart.streaming.runner import watch_folder

NUM_REPLAY_BATCHES = 3

StreamingJob = Callable[[DataFrame], StreamingQuery]


def replay_rows(
    df: DataFrame, job: StreamingJob, num_batches: int = NUM_REPLAY_BATCHES
) -> None:
    """Replay all rows of a DataFrame through a streaming job."""
    spark = df.sparkSession
    # Use one partition per core: AQE can't coalesce state partitions, and each commits every batch.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with ScratchDir(spark) as scratch:
        staging_dir = scratch.path("waiting")
        landing_dir = scratch.path("inbox")
        batched_df = df.selectExpr("*", f"floor(rand(0) * {num_batches}) AS wave")
        with unsorted_writes(spark):
            batched_df.write.partitionBy("wave").parquet(staging_dir)
        for _ in _move_batches_to_inbox(scratch, staging_dir, landing_dir, num_batches):
            with default_settings(spark, shuffle_settings):
                query = job(watch_folder(spark, landing_dir, df.schema))
            query.awaitTermination()


def replay_deliveries(
    archive: DataFrame, job: StreamingJob, num_batches: int = NUM_REPLAY_BATCHES
) -> None:
    """Replay all archived files through a streaming job that takes a file listing."""
    spark = archive.sparkSession
    with ScratchDir(spark) as scratch, default_settings(
        spark, get_listing_settings(spark)
    ):
        staging_dir = scratch.path("waiting")
        landing_dir = scratch.path("inbox")
        batched_df = archive.selectExpr(
            "*", f"pmod(xxhash64(file_name), {num_batches}) AS wave"
        )
        unpack_archive(
            batched_df, staging_dir, scratch, partition_by=("wave", "file_year")
        )
        for _ in _move_batches_to_inbox(scratch, staging_dir, landing_dir, num_batches):
            job(watch_deliveries(spark, landing_dir)).awaitTermination()


def _move_batches_to_inbox(
    scratch: ScratchDir, staging_dir: str, landing_dir: str, num_batches: int
) -> Iterator[int]:
    """Move staged batches into ``landing_dir`` one at a time, yielding each batch's index."""
    files.make_folder(scratch.spark, landing_dir)
    for index in range(num_batches):
        if files.exists(scratch.spark, f"{staging_dir}/wave={index}"):
            files.rename(
                scratch.spark,
                f"{staging_dir}/wave={index}",
                f"{landing_dir}/wave-{index}",
            )
            yield index
