"""Read logs and uploads directly from the raw files written by the services."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    split_part,
    timestamp_micros,
)

from docketry.sources.folders import FileSystem

_LISTING_SCHEMA = "path string, length bigint, modified_ns bigint"
_BATCH_BYTES = 8 * 1024 * 1024


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``access_log`` table from plain or compressed text at ``<service>/<any name>``.

    Spark's reader skips names that start with ``_`` or ``.``, so such logs raise an error.
    """
    fs = FileSystem(spark, folder)
    hidden = (*fs.matching(f"{folder}/*/[_.]*"), *fs.matching(f"{folder}/[_.]*/*"))
    if skipped := [
        path for path, length in hidden if length and not path.endswith(".crc")
    ]:
        raise ValueError(
            f"rename {skipped[0]}: a log's name can't begin with _ or a dot"
        )
    return spark.read.text(folder, recursiveFileLookup=True).select(
        # These IDs are stable across task retries because they are assigned directly on the scan.
        monotonically_increasing_id().alias("line_id"),
        _path_part(col("_metadata.file_path"), -2).alias("service"),
        col("value").alias("log_line"),
    )


def read_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``attachments`` table from files of any name or size at ``<seq>/<file name>``.

    File names are user-supplied, and Spark's built-in reader would skip empty files and names that
    look hidden. Executors therefore list and read the files with PyArrow, which supports local,
    HDFS, S3, GCS and Azure storage.
    """
    root = FileSystem(spark, folder).uri(folder)

    def read_contents(batches):
        import pyarrow.fs

        fs, _ = pyarrow.fs.FileSystem.from_uri(root)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for num_read, path in enumerate(batch["path"].to_pylist(), start=1):
                with fs.open_input_file(path) as stream:
                    contents.append(stream.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes > _BATCH_BYTES or num_read == len(batch):
                    metadata = batch.slice(num_read - len(contents), len(contents))
                    yield metadata.append_column("content", pyarrow.array(contents))
                    contents, buffered_bytes = [], 0

    uploads = list_upload_files(spark, folder).mapInArrow(
        read_contents, f"{_LISTING_SCHEMA}, content binary"
    )
    return uploads.select(
        _path_part(col("path"), -2).cast("bigint").alias("seq"),
        timestamp_micros(expr("modified_ns DIV 1000")).alias("uploaded_at"),
        _path_part(col("path"), -1).alias("file_name"),
        col("content").alias("file_bytes"),
    )


def list_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modified_ns`` of every upload.

    A single task lists the subdirectories, whose files are then listed in parallel. The checksum
    files that Hadoop writes next to local files are excluded.
    """
    root = FileSystem(spark, folder).uri(folder)

    def list_directories(_):
        import pyarrow.fs

        fs, root_path = pyarrow.fs.FileSystem.from_uri(root)
        entries = fs.get_file_info(pyarrow.fs.FileSelector(root_path))
        paths = pyarrow.array(
            [entry.path for entry in entries if not entry.is_file], "string"
        )
        yield from pyarrow.table({"folder": paths}).to_batches(10_000)

    def list_files(batches):
        import pyarrow.fs

        fs, _ = pyarrow.fs.FileSystem.from_uri(root)
        for batch in batches:
            records = []
            for path in batch["folder"].to_pylist():
                entries = fs.get_file_info(
                    pyarrow.fs.FileSelector(path, recursive=True)
                )
                checksum_names = {f".{entry.base_name}.crc" for entry in entries}
                records += (
                    {
                        "path": entry.path,
                        "length": entry.size,
                        "modified_ns": entry.mtime_ns,
                    }
                    for entry in entries
                    if entry.is_file and entry.base_name not in checksum_names
                )
            if records:
                yield pyarrow.RecordBatch.from_pylist(records)

    dirs_df = spark.range(1, numPartitions=1).mapInArrow(
        list_directories, "folder string"
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return dirs_df.repartition(num_partitions, "folder").mapInArrow(
        list_files, _LISTING_SCHEMA
    )


def _path_part(path: Column, position: int) -> Column:
    return split_part(path, lit("/"), lit(position))
