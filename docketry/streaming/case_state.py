"""Incrementally update the case and note tables from a stream of write requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docketry import ledger
from docketry.sources.store import Append, Empty, Update, Version
from docketry.sources.tables import BaseSnapshot, replace_cases_by_id, replace_notes
from docketry.streaming.sink import Sink


def keep_case_state(
    commands: DataFrame, cases: DataFrame, notes: DataFrame, sink: Sink
) -> StreamingQuery:
    """Seed the store's ``cases`` and ``case_notes`` from the inputs, then apply each micro-batch.

    As long as batches arrive in increasing ``seq`` ranges, the tables match a full replay of the
    log. Duplicate commands are ignored. New commands that arrive out of order go to ``quarantine``
    as late, along with rejected commands. Cases are sorted by id, so each batch reads and writes
    only the cases that it references.
    """
    sink.begin_with(
        {
            "cases": replace_cases_by_id(cases),
            "case_notes": replace_notes(notes),
            "quarantine": Empty(ledger.as_late(commands).schema),
        }
    )
    return sink.start(commands, _apply_batch)


def _apply_batch(batch: DataFrame, version: Version) -> Update:
    result = ledger.apply_log(BaseSnapshot.of(version, ledger.TABLES), batch)
    return result.update.with_changes(quarantine=Append(result.refused))
