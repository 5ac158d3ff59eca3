"""Apply streaming settings patches, and tag streaming requests with the current settings."""

import logging
import math
import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from docketry import domain
from docketry.operators.settings import get_latest_changes, parse_patches, with_changes
from docketry.session import materialize
from docketry.sources.store import Append, Empty, Replace, Update, Upsert, Version
from docketry.streaming.sink import Sink

logger = logging.getLogger(__name__)


class ScenarioCache:
    """TTL cache of fault scenario states, read from the settings table that ``loader`` returns.

    The cache reloads at most once per ``max_age``. A failed reload keeps the last loaded values.
    Until the first successful load, every scenario is disabled at level 0.
    """

    def __init__(
        self,
        loader: Callable[[], DataFrame],
        max_age: timedelta = timedelta(seconds=2),
        clock: Callable[[], float] = time.monotonic,
    ):
        self._load = loader
        self._max_age = max_age.total_seconds()
        self._clock = clock
        self._tried_at = -math.inf
        self._states: dict[str, tuple[bool, int]] = {}

    def states(self) -> dict[str, tuple[bool, int]]:
        """Return ``(enabled, level)`` for every scenario, reloading if the cache has expired."""
        if self._clock() - self._tried_at >= self._max_age:
            self._reload()
            self._tried_at = self._clock()
        return {name: self._states.get(name, (False, 0)) for name in domain.SCENARIOS}

    def columns(self) -> dict[str, Column]:
        """Return the states as the literal columns ``<prefix>_on`` and ``<prefix>_level``."""
        columns = {}
        for name, (enabled, level) in self.states().items():
            prefix = domain.SCENARIO_PREFIXES[name]
            columns[f"{prefix}_on"] = lit(enabled)
            columns[f"{prefix}_level"] = lit(level).cast("bigint")
        return columns

    def _reload(self) -> None:
        try:
            rows = self._load().filter(col("setting").isin(*domain.SCENARIOS)).collect()
        except Exception:
            logger.warning(
                "could not reload the settings; keeping the last copy", exc_info=True
            )
        else:
            self._states = {row.setting: (row.enabled, row.intensity) for row in rows}


def tag_with_scenarios(
    requests: DataFrame, scenarios: ScenarioCache, sink: Sink
) -> StreamingQuery:
    """Append each request once to the ``tagged`` table, along with the cached scenario states.

    Requests are deduplicated against the table itself, so the query is stateless and duplicates are
    dropped however late they arrive. Reads are pruned to the batch's id and timestamp ranges.
    """

    def tag_batch(batch_df: DataFrame, version: Version) -> Update:
        seen = version.table("tagged").filter(_build_pruning_filter(batch_df))
        new_requests = batch_df.dropDuplicates(["request_id"]).join(
            seen, "request_id", "left_anti"
        )
        return Update({"tagged": Append(new_requests.withColumns(scenarios.columns()))})

    request_starts = requests.select("request_id", "ts", "flow")
    sink.begin_with(
        {"tagged": Empty(request_starts.withColumns(scenarios.columns()).schema)}
    )
    return sink.start(request_starts, tag_batch)


def keep_current_settings(
    patches: DataFrame, settings: DataFrame, sink: Sink
) -> StreamingQuery:
    """Initialize the ``control_settings`` table from ``settings`` and upsert the keys that change."""

    def upsert_batch(changes: DataFrame, version: Version) -> Update:
        updated_settings = with_changes(
            version.table("control_settings"), materialize(changes), "inner"
        )
        return Update({"control_settings": Upsert(updated_settings, ["setting"])})

    sink.begin_with({"control_settings": Replace(settings)})
    return sink.start(get_latest_changes(parse_patches(patches)), upsert_batch)


def _build_pruning_filter(requests: DataFrame) -> Column:
    """Build a min/max predicate for file skipping that matches every duplicate of these requests."""
    keys = (col("request_id"), unix_micros("ts"))
    bounds = requests.agg(
        *(agg_fn(key) for key in keys for agg_fn in (F.min, F.max))
    ).first()
    min_id, max_id, min_ts, max_ts = (lit(bound).cast("bigint") for bound in bounds)
    in_time_range = col("ts").between(
        timestamp_micros(min_ts), timestamp_micros(max_ts)
    )
    return col("request_id").between(min_id, max_id) & in_time_range
