"""Publish multiple tables atomically as numbered versions.

Spark writes each table to a new directory under ``data/``. A small manifest under ``versions/``,
written last, commits the version by listing its directories. Nothing is overwritten or deleted: an
interrupted run leaves only unreferenced directories, and earlier versions stay readable. A store
supports one writer at a time and any number of readers. Each version records its base version, and
a write based on a stale version is rejected (optimistic concurrency control).
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import isnull, lead, lit
from pyspark.sql.types import StructType

from docketry.functions.columns import create_literal_df
from docketry.session import defaulting, run_concurrently
from docketry.sources.folders import FileSystem

# A table is compacted once it has more parts than this.
MAX_PARTS = 32

# Spark's default, INT96, is slower to write and prevents data skipping on timestamp filters.
_TIMESTAMP_TYPE_CONF = "spark.sql.parquet.outputTimestampType"

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    },
}


class StaleVersionError(RuntimeError):
    """Raised when a write is based on a version that is no longer current. Rerun the job."""


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with these rows, sorted by ``sort_by`` for lookups on those columns."""

    rows: DataFrame
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    sort_by: Sequence[str] = ()


@dataclass(frozen=True)
class Append:
    """Append these rows without rewriting existing data. Missing columns are read as null."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert these rows, replacing stored rows with the same ``key``. Keys must be unique."""

    rows: DataFrame
    key: Sequence[str]


@dataclass(frozen=True)
class Empty:
    """Create or replace the table as an empty table with this schema."""

    schema: StructType
    sort_by: Sequence[str] = ()


Change = Replace | Append | Upsert | Empty


@dataclass(frozen=True)
class Update:
    """A run's table changes, plus the metadata labels that the next run needs."""

    changes: Mapping[str, Change]
    labels: Mapping[str, Any] = field(default_factory=dict)

    def with_changes(self, **changes: Change) -> Self:
        return replace(self, changes={**self.changes, **changes})


@dataclass(frozen=True)
class TableLayout:
    """A table's storage layout. ``parts`` are directories under the store root, oldest first."""

    schema: dict[str, Any]
    parts: Sequence[str] = ()
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    sort_by: Sequence[str] = ()


@dataclass(frozen=True)
class Version:
    """A committed version, derived from version ``base`` (0 for an empty store).

    ``labels`` holds small metadata values that the writer stored with it.
    """

    store: "Store"
    number: int
    base: int
    labels: Mapping[str, Any]
    layouts: Mapping[str, TableLayout]

    def table(self, name: str) -> DataFrame:
        return self.store.read(self.layouts[name])

    def upserted_since(self, earlier: Self, name: str) -> DataFrame | None:
        """Return the rows upserted since ``earlier``, or None unless at most one upsert occurred."""
        old = earlier.layouts[name]
        new = self.layouts[name]
        base_parts = new.parts[: len(old.parts)]
        added_parts = new.parts[len(old.parts) :]
        if not new.key or list(base_parts) != list(old.parts) or len(added_parts) > 1:
            return None
        return self.store.read(replace(new, parts=added_parts))

    def folders(self, name: str) -> list[str]:
        return [f"{self.store.root}/{part}" for part in self.layouts[name].parts]

    def fingerprint(self, name: str) -> str:
        """Fingerprint a table by its part paths, which is sufficient as parts are immutable."""
        return ",".join(self.folders(name))

    def lines(self, name: str) -> DataFrame:
        """Read the raw lines of a JSON table into a ``value`` column."""
        return self.store.spark.read.text(self.folders(name))


class Store:
    """A versioned table store in the directory ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)
        self._latest = 0

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        names = self._files.names(f"{self.root}/versions")
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def current(self) -> Version | None:
        """Return the latest committed version, or None if the store is empty."""
        # Version numbers are contiguous, so a long-running stream only needs to list them once.
        self._latest = self._latest or max(self.numbers(), default=0)
        while self._latest and self._files.exists(self._manifest(self._latest + 1)):
            self._latest += 1
        return self.version(self._latest) if self._latest else None

    def version(self, number: int) -> Version:
        if not self._files.exists(self._manifest(number)):
            raise LookupError(f"{self.root} has no complete version {number}")
        manifest = json.loads(self._files.read_text(self._manifest(number)))
        layouts = {
            name: TableLayout(**layout) for name, layout in manifest["tables"].items()
        }
        return Version(
            self, number, manifest.get("base", number - 1), manifest["labels"], layouts
        )

    def publish(
        self,
        changes: Mapping[str, Change],
        labels: Mapping[str, Any] | None = None,
        number: int | None = None,
        built_on: int | None = None,
    ) -> Version:
        """Publish the next version. Tables not in ``changes`` carry over unchanged.

        If version ``number`` is already committed, it is returned and nothing is written.
        ``built_on`` is the version that the changes were derived from, or 0 for an empty store.
        The write is rejected if that version is no longer current. ``labels`` is read only after
        the tables are written, so it may include metrics observed during the write.
        """
        base = self.current() or Version(self, 0, 0, {}, {})
        if built_on not in (None, base.number):
            raise StaleVersionError(
                f"{self.root} is at version {base.number}, not {built_on}"
            )
        if number is None:
            number = base.number + 1
        elif number <= base.number:
            return self.version(number)
        elif number > base.number + 1:
            raise ValueError(f"version {number} cannot follow version {base.number}")

        attempt_dir = f"data/{number:06d}-{uuid.uuid4().hex[:12]}"
        writes = {
            name: partial(
                self._apply, change, base.layouts.get(name), f"{attempt_dir}/{name}"
            )
            for name, change in changes.items()
        }
        with defaulting(self.spark, _TIMESTAMP_TYPE_CONF):
            layouts = {**base.layouts, **run_concurrently(self.spark, writes)}
        labels = dict(labels or {})
        tables = {name: asdict(layout) for name, layout in layouts.items()}
        manifest = json.dumps({"base": base.number, "labels": labels, "tables": tables})
        try:
            self._files.create_text(self._manifest(number), manifest)
        except FileExistsError as error:
            raise StaleVersionError(
                f"another write made version {number} first"
            ) from error
        return Version(self, number, base.number, labels, layouts)

    def read(self, layout: TableLayout) -> DataFrame:
        schema = StructType.fromJson(layout.schema)
        options = _FORMAT_OPTIONS[layout.format]
        parts = [
            self.spark.read.load(
                f"{self.root}/{part}", layout.format, schema, **options
            )
            for part in layout.parts
        ]
        return (
            _merge_parts(parts, layout.key)
            if parts
            else create_literal_df(self.spark, [], schema.toDDL())
        )

    def _manifest(self, number: int) -> str:
        return f"{self.root}/versions/{number:06d}.json"

    def _apply(
        self, change: Change, base_layout: TableLayout | None, part: str
    ) -> TableLayout:
        if isinstance(change, Empty):
            return TableLayout(change.schema.jsonValue(), sort_by=change.sort_by)

        rows = change.rows
        layout = TableLayout(change.rows.schema.jsonValue())
        if isinstance(change, Replace):
            option_names = ("partition_by", "format", "sort_by")
            layout = replace(
                layout, **{name: getattr(change, name) for name in option_names}
            )
            rows = _range_partition(rows, layout)
        elif base_layout:
            if unknown := set(rows.columns) - set(
                StructType.fromJson(base_layout.schema).names
            ):
                raise ValueError(f"the stored table has no columns {sorted(unknown)}")
            layout = base_layout
        if isinstance(change, Upsert):
            layout = replace(layout, key=change.key)
        layout = self._add_part(layout, rows, part)
        return (
            self._compact(layout, f"{part}-merged")
            if len(layout.parts) > MAX_PARTS
            else layout
        )

    def _compact(self, layout: TableLayout, part: str) -> TableLayout:
        """Compact the parts, skipping the oldest if it is larger than all the others combined."""
        oldest_size, *newer_sizes = (
            self._files.size(f"{self.root}/{name}") for name in layout.parts
        )
        num_kept = 1 if oldest_size > sum(newer_sizes) else 0
        merged = _range_partition(
            self.read(replace(layout, parts=layout.parts[num_kept:])), layout
        )
        return self._add_part(
            replace(layout, parts=layout.parts[:num_kept]), merged, part
        )

    def _add_part(self, layout: TableLayout, rows: DataFrame, part: str) -> TableLayout:
        rows = rows.sortWithinPartitions(*layout.sort_by) if layout.sort_by else rows
        writer = rows.write.format(layout.format).options(
            **_FORMAT_OPTIONS[layout.format]
        )
        writer.partitionBy(*layout.partition_by).save(f"{self.root}/{part}")
        return replace(layout, parts=[*layout.parts, part])


def _range_partition(rows: DataFrame, layout: TableLayout) -> DataFrame:
    """Range-partition a sorted table so that its files cover non-overlapping key ranges."""
    return rows.repartitionByRange(*layout.sort_by) if layout.sort_by else rows


def _merge_parts(parts: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Union all parts. If ``key`` is given, keep the row from the latest part for each key."""
    oldest_part, *newer_parts = parts
    if not key or not newer_parts:
        return reduce(DataFrame.unionByName, parts)

    # The oldest part is usually by far the largest, so anti-join it instead of aggregating it.
    changes = reduce(
        DataFrame.unionByName,
        (
            part.withColumn("_part", lit(index))
            for index, part in enumerate(newer_parts)
        ),
    )
    # Unlike a whole-row aggregate, a window allows column pruning before the shuffle.
    next_part = lead("_part").over(Window.partitionBy(*key).orderBy("_part"))
    latest_df = (
        changes.withColumn("_part", next_part).filter(isnull("_part")).drop("_part")
    )
    unchanged_df = oldest_part.join(changes.select(*key), list(key), "left_anti")
    return latest_df.unionByName(unchanged_df).select(*oldest_part.columns)
