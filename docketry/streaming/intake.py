"""Match the stream of create commands with the stream of attachment uploads."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, octet_length, when
from pyspark.sql.streaming import StreamingQuery

from docketry.functions.columns import is_true
from docketry.functions.times import micros_between, to_micros
from docketry.operators.commands import CREATE, is_op
from docketry.session import materialize
from docketry.sources.lookups import lookup_by_keys
from docketry.sources.store import Empty, Update, Upsert, Version
from docketry.streaming.sink import Sink


def pair_attachments(
    commands: DataFrame, attachments: DataFrame, tolerance: timedelta, sink: Sink
) -> StreamingQuery:
    """Maintain the ``intakes`` table: whether each create has an upload within ``tolerance`` of it.

    A stream-stream outer join would delay unmatched creates until the watermark passed them. Each
    micro-batch is upserted into the ``pairs`` table instead, so a create is reported as ``missing``
    immediately and corrected when its upload arrives, however late. The query is stateless.
    ``pairs`` stores two timestamps and a size per ``seq``, never the file contents, and is read
    only for the keys in the batch.
    """

    def upsert_batch(batch_df: DataFrame, version: Version) -> Update:
        incoming = materialize(_merge_pairs_by_seq(batch_df))
        existing = lookup_by_keys(version.table("pairs"), incoming, "seq")
        pairs = materialize(_merge_pairs_by_seq(existing.unionByName(incoming)))
        tables = {"pairs": pairs, "intakes": _classify_outcomes(pairs, tolerance)}
        return Update({name: Upsert(df, ["seq"]) for name, df in tables.items()})

    creates = commands.filter(is_op(CREATE)).select("seq", "ts")
    size_bytes = octet_length("file_bytes").cast("bigint")
    uploads = attachments.select("seq", "uploaded_at", size_bytes.alias("size_bytes"))
    events = creates.unionByName(uploads, allowMissingColumns=True)
    tables = {"pairs": events, "intakes": _classify_outcomes(events, tolerance)}
    sink.begin_with(
        {name: Empty(df.schema, sort_by=["seq"]) for name, df in tables.items()}
    )
    return sink.start(events, upsert_batch)


def _merge_pairs_by_seq(events: DataFrame) -> DataFrame:
    agg_exprs = (
        F.max(name).alias(name) for name in ("ts", "uploaded_at", "size_bytes")
    )
    return events.groupBy("seq").agg(*agg_exprs)


def _classify_outcomes(pairs: DataFrame, tolerance: timedelta) -> DataFrame:
    within_tolerance = is_true(
        F.abs(micros_between("ts", "uploaded_at")) <= to_micros(tolerance)
    )
    outcome = when(~within_tolerance, "missing").when(
        isnull("size_bytes"), "unreadable"
    )
    return pairs.filter(isnotnull("ts")).select(
        "seq",
        "ts",
        outcome.otherwise("attached").alias("outcome"),
        *(
            when(within_tolerance, col(name)).alias(name)
            for name in ("uploaded_at", "size_bytes")
        ),
    )
