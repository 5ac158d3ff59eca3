"""Versioned case history (SCD Type 2) for point-in-time queries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from docketry.distributed.measures import Lead, LastNonNull, Lag, RowNumber
from docketry.distributed.ordering import Ordering
from docketry.functions.cases import is_terminal
from docketry.operators.commands import STATUS, is_op, select_status_commands
from docketry.session import materialize


def case_status_history(cases: DataFrame, log: DataFrame) -> DataFrame:
    """Build each case's history: the stored row is version 0, and each accepted status command adds one.

    A version is valid from ``valid_from`` until ``valid_to``, which is null for the current one.
    """
    snapshot = cases.select(
        col("id").alias("case_id"),
        "status",
        col("assigned_officer").alias("officer"),
        col("updated_at").alias("ts"),
        col("closed_at").alias("closing"),
        lit(True).alias("is_known"),
    )
    changes = materialize(select_status_commands(log).distinct()).withColumn(
        "closing", when(is_terminal(), col("ts"))
    )

    # The snapshot row has a null seq, so it sorts first.
    ordering = Ordering.fit(log.filter(is_op(STATUS)), by=["seq"], within=["case_id"])
    versions = ordering.scan(
        ordering.sliced(snapshot.unionByName(changes, allowMissingColumns=True)),
        line=RowNumber(),
        is_known=LastNonNull("is_known"),
        officer=LastNonNull("officer"),
        valid_to=Lead("ts"),
        earlier_closing=Lag("closing"),
    )
    # A transition between two terminal statuses keeps the original close time.
    first_closed_at = when(isnull("earlier_closing"), col("closing"))
    return ordering.scan(
        versions.filter("is_known"), closed_since=LastNonNull(first_closed_at)
    ).select(
        "case_id",
        (col("line") - 1).alias("version"),
        "status",
        col("officer").alias("assigned_officer"),
        when(isnotnull("closing"), col("closed_since")).alias("closed_at"),
        col("ts").alias("valid_from"),
        "valid_to",
    )
