"""As-of join between a large fact table and an update history of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from docketry.distributed.measures import LastNonNull
from docketry.distributed.ordering import Ordering
from docketry.session import materialize


def join_values_as_of(
    fact_df: DataFrame,
    updates_df: DataFrame,
    fields: Sequence[str],
    key_col: str,
    proxy_df: DataFrame | None,
) -> DataFrame:
    """Add the value of each of ``fields`` as of the fact's ``ts``, or null before its first update.

    ``updates_df`` has the columns ``field``, ``ts``, ``seq`` and the bigint ``value``. An update is
    effective from its ``ts`` (inclusive), or from the beginning if ``ts`` is null. Updates and facts
    are unioned, ordered by time and forward-filled per slice. A hash of ``key_col`` distributes
    facts with the same timestamp across slices. Slice boundaries are fitted on ``proxy_df``, if
    given: a table with the same timestamps and keys that is cheaper to scan.
    """
    pivoted_updates_df = materialize(
        updates_df.select(
            "ts",
            lit(False).alias("_is_fact"),
            col("seq").alias("_tie"),
            *(
                when(col("field") == field, col("value")).alias(field)
                for field in fields
            ),
        )
    )

    def union_with_updates(df: DataFrame) -> DataFrame:
        tagged_df = df.withColumns({"_is_fact": lit(True), "_tie": xxhash64(key_col)})
        return tagged_df.unionByName(pivoted_updates_df, allowMissingColumns=True)

    ordering = Ordering.fit(
        union_with_updates(fact_df if proxy_df is None else proxy_df),
        by=["ts", "_is_fact", "_tie"],
    )
    filled_df = ordering.scan(
        union_with_updates(fact_df), **{field: LastNonNull(field) for field in fields}
    )
    return filled_df.filter("_is_fact").select(*fact_df.columns, *fields)
