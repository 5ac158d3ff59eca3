"""Streaming sources: read files as they land in a directory, or replay a stored table into one."""

import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_percentile, lit
from pyspark.sql.streaming import StreamingQuery

from docketry.distributed.ordering import as_bigint
from docketry.sources.folders import FileSystem
from docketry.sources.schemas import get_schema_ddl
from docketry.sources.tables import read_table

_MIN_ROWS_PER_PARTITION = 200_000


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    max_files_per_batch: int | None = None,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` recursively, using the schema of ``table``.

    Both rate limits defer excess files to later micro-batches; no data is dropped.
    """
    reader = spark.readStream.schema(get_schema_ddl(table)).option(
        "recursiveFileLookup", True
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(input_dir)


def replay(
    spark: SparkSession,
    data_dir: str,
    order_columns: Mapping[str, str],
    work_dir: str,
    batches: int,
    job: Callable[..., StreamingQuery],
) -> None:
    """Run a streaming job over stored tables to backfill its output.

    Each table in ``order_columns`` is split into ``batches`` ascending ranges of its order column.
    ``job`` receives one stream per table and must terminate after processing the available input.
    An interrupted replay resumes from the batches still staged in ``work_dir``.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    feeds = [_ReplayFeed(spark, work_dir, table) for table in order_columns]
    for feed in feeds:
        feed.stage(
            read_table(spark, data_dir, feed.table), order_columns[feed.table], batches
        )

    # Run once even if no batches are pending, as the last one may not have been fully processed.
    for number in sorted({number for feed in feeds for number in feed.waiting()}) or [
        None
    ]:
        for feed in feeds:
            feed.deliver(number)
        job(
            *(read_file_stream(spark, feed.inbox, feed.table) for feed in feeds)
        ).awaitTermination()


def get_replay_settings(
    spark: SparkSession, tables: Iterable[DataFrame]
) -> dict[str, str]:
    """Return Spark settings tuned for streaming a bounded input.

    Spark never coalesces small state store partitions, so the partition count is capped by input
    size. No-data micro-batches are disabled: they only evict state, as the next batch does anyway.
    """
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        sum(df.count() for df in tables) // _MIN_ROWS_PER_PARTITION,
    )
    num_partitions = min(
        max_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }


class _ReplayFeed:
    """A table split into staged batch directories, moved one at a time to the input directory."""

    def __init__(self, spark: SparkSession, work_dir: str, table: str):
        self.table = table
        self.inbox = f"{work_dir}/arrived/{table}"
        self._staged = f"{work_dir}/waiting/{table}"
        self._files = FileSystem(spark, work_dir)

    def stage(self, df: DataFrame, order_column: str, batches: int) -> None:
        """Write the batches to the staging directory, unless a previous run already did."""
        self._files.make_folder(self.inbox)
        if self._files.exists(self._staged):
            return
        sort_key = as_bigint(df, order_column)
        quantiles = [number / batches for number in range(1, batches + 1)]
        (upper_bounds,) = df.agg(approx_percentile(sort_key, quantiles, 100)).first()
        batch_number = sum(
            ((sort_key > bound).cast("int") for bound in (upper_bounds or [])[:-1]),
            lit(0),
        )
        tmp_dir = f"{self._staged}-{uuid.uuid4().hex}"
        df.withColumn("delivery", batch_number).write.parquet(
            tmp_dir, partitionBy="delivery"
        )
        self._files.rename(tmp_dir, self._staged)

    def waiting(self) -> list[int]:
        names = self._files.names(self._staged)
        return [int(name.removeprefix("delivery=")) for name in names if "=" in name]

    def deliver(self, number: int | None) -> None:
        if number in self.waiting():
            self._files.rename(
                f"{self._staged}/delivery={number}", f"{self.inbox}/{number}"
            )
