"""Typed readers for the input tables, and the storage layout of the case table."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from docketry import domain
from docketry.functions.columns import translate
from docketry.sources.folders import FileSystem
from docketry.sources.raw_files import (
    list_upload_files,
    read_log_files,
    read_upload_files,
)
from docketry.sources.schemas import CASE_COLUMNS, FIELDS, NOTE_COLUMNS, get_schema_ddl
from docketry.sources.store import Replace, Store, Upsert, Version

DataDir = str | Sequence[str]

_RAW_READERS = {"access_log": read_log_files, "attachments": read_upload_files}

# Each known status gets its own partition. Unknown values, which may not be path-safe, share one.
_STATUS_PARTITION_COLUMN = "status_folder"
_STATUS_PARTITION_VALUES = {
    status: status.lower().replace(" ", "-") for status in domain.STATUSES
}


@dataclass(frozen=True)
class BaseSnapshot:
    """The base ``tables`` for a write job, and the store's current ``version``, if any."""

    version: Version | None
    tables: Mapping[str, DataFrame]

    @classmethod
    def of(cls, version: Version, tables: Sequence[str]) -> Self:
        return cls(
            version,
            {name: version.table(name).select(*FIELDS[name]) for name in tables},
        )

    @property
    def number(self) -> int:
        return self.version.number if self.version else 0

    @property
    def labels(self) -> Mapping[str, Any]:
        return self.version.labels if self.version else {}

    def is_stored(self, table: str) -> bool:
        return self.version is not None and table in self.version.layouts


def normalize_data_dirs(data_dir: DataDir) -> list[str]:
    directories = [data_dir] if isinstance(data_dir, str) else data_dir
    return [directory.rstrip("/") for directory in directories]


def read_table(
    spark: SparkSession,
    data_dir: DataDir,
    table: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table with its declared schema. A JSON record that doesn't conform fails the job.

    A data directory can be a store, whose current version is read, can contain ``<table>.parquet``
    or ``<table>.json`` (a file or a directory), or both. Logs and uploads may also be raw files in
    a ``<table>`` directory. Given multiple data directories, the first with the table is used.
    """
    (df,) = read_tables(spark, data_dir, table)
    return df.select(*columns) if columns else df


def read_tables(
    spark: SparkSession, data_dir: DataDir, *tables: str
) -> list[DataFrame]:
    """Read multiple tables. Tables from the same store are read from the same version."""
    sources = _locate_tables(spark, data_dir, tables)
    return [source.table(name).select(*FIELDS[name]) for name, source in sources]


def fingerprint(spark: SparkSession, data_dir: DataDir, *tables: str) -> list[str]:
    """Return per-table fingerprints that change when a file is added, removed or rewritten."""
    return [
        source.fingerprint(name)
        for name, source in _locate_tables(spark, data_dir, tables)
    ]


def replace_cases(cases: DataFrame, *extra_columns: str) -> Replace:
    """Overwrite cases, partitioned by status and sorted by due date, which readers filter on."""
    return Replace(
        _apply_case_layout(cases, *extra_columns),
        partition_by=[_STATUS_PARTITION_COLUMN],
    )


def replace_cases_by_id(cases: DataFrame) -> Replace:
    """Overwrite cases, sorted by id, for writers that update a few cases at a time."""
    return Replace(_apply_case_layout(cases), sort_by=["id"])


def upsert_cases(cases: DataFrame) -> Upsert:
    """Upsert new and changed cases into the stored case table."""
    return Upsert(_apply_case_layout(cases), key=["id"])


def replace_notes(notes: DataFrame) -> Replace:
    return Replace(notes.select(*NOTE_COLUMNS))


def read_stored_cases(version: Version, status: str | None = None) -> DataFrame:
    """Read a version's cases, optionally filtered by ``status`` using partition pruning."""
    cases = version.table("cases")
    if status is not None:
        partition_filter = col(_STATUS_PARTITION_COLUMN) == _status_partition_value(
            lit(status)
        )
        cases = cases.filter(partition_filter & (col("status") == status))
    return cases.select(*CASE_COLUMNS)


class _FileTable(NamedTuple):
    """A table backed by plain files."""

    spark: SparkSession
    path: str
    format: str

    def table(self, name: str) -> DataFrame:
        if self.format == "raw":
            return _RAW_READERS[name](self.spark, self.path)
        return self.spark.read.load(
            self.path, self.format, get_schema_ddl(name), mode="FAILFAST"
        )

    def fingerprint(self, name: str) -> str:
        """Compute a fingerprint from the path, size and modification time of every file."""
        if file_signature := FileSystem(self.spark, self.path).stamp(self.path):
            return f"{self.path}:{file_signature}"
        if (name, self.format) == ("attachments", "raw"):
            files = list_upload_files(self.spark, self.path)
        else:
            files = self.spark.read.load(
                self.path, "binaryFile", recursiveFileLookup=True
            )
        (digest,) = files.agg(bit_xor(xxhash64(*files.drop("content").columns))).first()
        return f"{self.path}:{digest}"


def _locate_tables(
    spark: SparkSession, data_dir: DataDir, tables: Sequence[str]
) -> Iterator[tuple[str, Version | _FileTable]]:
    """Pair each table name with the first source that contains it."""
    versions = {
        directory: Store(spark, directory).current()
        for directory in normalize_data_dirs(data_dir)
    }

    def find_sources(table: str) -> Iterator[Version | _FileTable]:
        for directory, version in versions.items():
            if version and table in version.layouts:
                yield version
            paths = {fmt: f"{directory}/{table}.{fmt}" for fmt in ("parquet", "json")}
            paths |= {"raw": f"{directory}/{table}"} if table in _RAW_READERS else {}
            exists = FileSystem(spark, directory).exists
            yield from (
                _FileTable(spark, path, fmt)
                for fmt, path in paths.items()
                if exists(path)
            )
        raise FileNotFoundError(f"there is no table {table} in {' or '.join(versions)}")

    return ((table, next(find_sources(table))) for table in tables)


def _status_partition_value(status: Column) -> Column:
    return translate(status, _STATUS_PARTITION_VALUES, default="other")


def _apply_case_layout(cases: DataFrame, *extra_columns: str) -> DataFrame:
    partition_col = _status_partition_value(col("status")).alias(
        _STATUS_PARTITION_COLUMN
    )
    output_df = cases.select(*CASE_COLUMNS, *extra_columns, partition_col)
    return output_df.sortWithinPartitions(_STATUS_PARTITION_COLUMN, "sla_due_date")
