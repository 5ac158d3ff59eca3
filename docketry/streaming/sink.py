"""Publish streaming micro-batches to a store with exactly-once semantics."""

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docketry.session import overriding
from docketry.sources.store import Change, Empty, Store, Update, Upsert, Version

# A query copies the session config on startup, so only one query may start at a time.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Sink:
    """The target store and checkpoint location (``progress_dir``) of a streaming query.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one,
    it processes the available input and terminates. ``settings`` override the session config.
    """

    store: Store
    progress_dir: str
    interval: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    def begin_with(self, tables: Mapping[str, Change]) -> None:
        """Initialize any of ``tables`` that don't exist in the store yet."""
        current = self.store.current()
        existing = current.layouts if current else {}
        if missing := {
            name: change for name, change in tables.items() if name not in existing
        }:
            self.store.publish(missing)

    def start(
        self, stream: DataFrame, update_fn: Callable[[DataFrame, Version], Update]
    ) -> StreamingQuery:
        """Start a query that publishes ``update_fn(batch_df, current_version)`` per micro-batch."""

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            idempotency_key = f"{query_id}/{batch_id}"
            current = self.store.current()
            if current.labels.get("batch") == idempotency_key:
                # Already published before a restart. Spark must still run it to rebuild its state.
                batch_df.write.format("noop").mode("append").save()
                return
            # Spark disables adaptive execution for stateful streams, but this part is a batch job.
            with overriding(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                result = update_fn(batch_df, current)
                labels = {**result.labels, "batch": idempotency_key}
                self.store.publish(result.changes, labels, built_on=current.number)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(publish_batch)
            .option("checkpointLocation", self.progress_dir)
            .trigger(**trigger)
        )
        with _START_LOCK, overriding(stream.sparkSession, self.settings):
            return writer.start()

    def upsert(
        self, stream: DataFrame, table: str, key: Sequence[str]
    ) -> StreamingQuery:
        """Upsert the results of a streaming aggregation grouped by ``key`` into ``table``."""
        self.begin_with({table: Empty(stream.schema)})
        return self.start(
            stream, lambda batch_df, _: Update({table: Upsert(batch_df, key)})
        )


def standing_alerts(version: Version) -> DataFrame:
    """Return the rows of the ``alerts`` table that have not been retracted by later input."""
    return version.table("alerts").filter("stands").drop("stands")
