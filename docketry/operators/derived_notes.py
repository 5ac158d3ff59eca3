"""Backfill the notes implied by each case's current state."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from docketry import domain
from docketry.distributed.measures import GroupSum, RunningSum
from docketry.distributed.ordering import Ordering
from docketry.functions.cases import is_terminal
from docketry.functions.columns import (
    explode_records,
    or_default,
    make_struct,
    translate,
)
from docketry.functions.draws import option_at, portable_draw
from docketry.functions.times import HOUR, add_micros

_INTAKE_TEXTS = (
    "Acknowledgement letter sent by post.",
    "Applicant prefers to be reached by telephone.",
    "No earlier case found under this name.",
    "Expected waiting time explained.",
    "No interpreter is needed.",
)

# The office's standard note text for each of these statuses.
_STATUS_TEXTS = {
    "Approved": "Determination: APPROVED. Notice of decision issued to applicant.",
    "Denied": "Determination: DENIED. Applicant advised of appeal rights.",
    "Closed": "Case closed. No further action required.",
    "Pending Info": (
        "Additional information requested from applicant. Awaiting response before adjudication."
    ),
}


class _NoteSpec(NamedTuple):
    """The case predicate and field expressions for one kind of note."""

    applies: Column
    author: Column
    body: Column
    created_at: Column


def derive_notes(
    cases: DataFrame, seed: int, only: Sequence[str] = ("intake", "outcome", "pending")
) -> DataFrame:
    """Generate notes of each ``kind`` in ``only``, with sequential ids from 1 by kind, then case.

    Cases are numbered before the notes are generated, so note text is never shuffled.
    """
    specs = {
        kind: spec for kind, spec in _build_note_specs(seed).items() if kind in only
    }
    flags = {kind: spec.applies.cast("int") for kind, spec in specs.items()}
    numbered_cases = Ordering.fit(cases, by=["id"]).scan(
        cases,
        **{f"{kind}_so_far": RunningSum(flag) for kind, flag in flags.items()},
        **{f"{kind}_total": GroupSum(flag) for kind, flag in flags.items()},
    )

    notes, id_offset = [], lit(0)
    for kind, spec in specs.items():
        notes.append(
            make_struct(
                id=when(spec.applies, id_offset + col(f"{kind}_so_far")),
                case_id=col("id"),
                kind=kind,
                author=spec.author,
                body=spec.body,
                created_at=spec.created_at,
            )
        )
        id_offset += col(f"{kind}_total")
    return numbered_cases.select(explode_records(*notes)).filter(isnotnull("id"))


def _build_note_specs(seed: int) -> dict[str, _NoteSpec]:
    status_text = translate("status", _STATUS_TEXTS)
    return {
        "intake": _NoteSpec(
            applies=col("status") != domain.INITIAL_STATUS,
            author=or_default("assigned_officer", domain.INTAKE_AUTHOR),
            body=option_at(
                _INTAKE_TEXTS, portable_draw("id", len(_INTAKE_TEXTS), seed, "intake")
            ),
            created_at=add_micros("created_at", 6 * HOUR),
        ),
        "outcome": _NoteSpec(
            applies=is_terminal() & isnotnull("closed_at"),
            author=or_default("assigned_officer", domain.DECISION_AUTHOR),
            body=status_text,
            created_at=col("closed_at"),
        ),
        "pending": _NoteSpec(
            applies=col("status") == domain.WAITING_STATUS,
            author=col("assigned_officer"),
            body=status_text,
            created_at=add_micros("created_at", 72 * HOUR),
        ),
    }
