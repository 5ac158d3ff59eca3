"""Brute-force reference implementations of the library's more complex computations."""

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from docketry import domain
from docketry.sources.schemas import CASE_COLUMNS, REQUIRED_CASE_COLUMNS
from tests.support import Record


def parse_json_object(payload: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(payload or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def matches_search(query: str, text: str) -> bool:
    """Return whether ``text`` matches ``ILIKE '%query%'``, by tracking all reachable positions."""
    pattern, text = iter(f"%{query}%".lower()), text.lower()
    positions = {0}
    for char in pattern:
        if char == "%":
            positions = (
                set(range(min(positions), len(text) + 1)) if positions else positions
            )
        elif char == "_":
            positions = {pos + 1 for pos in positions if pos < len(text)}
        else:
            literal = next(pattern) if char == "\\" else char
            positions = {pos + 1 for pos in positions if text[pos : pos + 1] == literal}
    return len(text) in positions


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    component_by_node = {node: {node} for node in nodes}
    for edge in edges:
        smaller, larger = sorted((component_by_node[node] for node in edge), key=len)
        larger |= smaller
        component_by_node |= dict.fromkeys(smaller, larger)
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def area_under_roc(labeled_scores: Sequence[tuple[bool, float]]) -> float:
    positives = [score for label, score in labeled_scores if label]
    negatives = [score for label, score in labeled_scores if not label]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def expected_write_back_outcomes(
    old_cases: list[Record], new_cases: list[Record], notes: list[Record]
) -> list[Record]:
    before, after = (
        {case["id"]: case for case in cases} for cases in (old_cases, new_cases)
    )
    note_counts = Counter(note["case_id"] for note in notes)
    tombstone = dict.fromkeys(CASE_COLUMNS) | {"note_count": 0, "action": "deleted"}
    outcomes = [tombstone | {"id": id} for id in before.keys() - after.keys()]
    for id, case in after.items():
        action = (
            "inserted"
            if id not in before
            else "kept" if case == before[id] else "updated"
        )
        outcomes.append(case | {"note_count": note_counts[id], "action": action})
    return outcomes


@dataclass
class Desk:
    """In-memory reference model that applies case commands sequentially."""

    cases: dict[int, Record]
    notes: list[Record]
    refusals: dict[int, int] = field(default_factory=dict)

    @classmethod
    def after(
        cls, cases: list[Record], notes: list[Record], commands: list[Record]
    ) -> "Desk":
        model = cls({case["id"]: dict(case) for case in cases}, list(notes))
        for _, command in sorted(
            {command["seq"]: command for command in commands}.items()
        ):
            if error_code := model.take(command):
                model.refusals[command["seq"]] = error_code
        return model

    def take(self, command: Record) -> int | None:
        handlers = {
            "create": self.create,
            "status": self.change_status,
            "note": self.add_note,
        }
        if command["op"] not in handlers:
            return 404
        body = parse_json_object(command["payload"]) or {}
        fields = {
            name: value
            for name, value in body.items()
            if isinstance(value, str) and value
        }
        return handlers[command["op"]](
            self.cases.get(command["case_id"]), fields, command["ts"]
        )

    def create(self, _, fields, ts):
        if (
            "citizenName" not in fields
            or fields.get("caseType") not in domain.CASE_TYPES
        ):
            return 400
        id = max(self.cases, default=0) + 1
        priority = (
            fields["priority"]
            if fields.get("priority") in domain.PRIORITIES
            else "Medium"
        )
        self.cases[id] = {
            "id": id,
            "case_number": f"CASE-{id:06d}",
            "citizen_name": fields["citizenName"],
            "case_type": fields["caseType"],
            "status": "New",
            "priority": priority,
            "assigned_officer": None,
            "sla_due_date": ts + timedelta(days=domain.SLA_DAYS[priority]),
            "created_at": ts,
            "closed_at": None,
        }
        return self.write(
            self.cases[id], "Intake System", "Case created via intake portal.", ts
        )

    def change_status(self, case, fields, ts):
        status = fields.get("status")
        if status not in domain.STATUSES:
            return 400
        if case is None:
            return 404
        case["status"] = status
        case["assigned_officer"] = fields.get("officer", case["assigned_officer"])
        case["closed_at"] = (
            case["closed_at"] or ts if status in domain.TERMINAL_STATUSES else None
        )
        return self.write(
            case, fields.get("officer"), f'Status changed to "{status}".', ts
        )

    def add_note(self, case, fields, ts):
        if "body" not in fields:
            return 400
        if case is None:
            return 500
        return self.write(case, fields.get("author"), fields["body"], ts)

    def merge(self, staged_rows: list[Record]) -> None:
        valid_rows = [
            row
            for row in staged_rows
            if None not in map(row.get, REQUIRED_CASE_COLUMNS)
        ]
        valid_rows.sort(key=lambda row: (row["updated_at"], row["import_id"]))
        latest_by_id = {row["id"]: row for row in valid_rows}
        ids_by_case_number: dict[str, set[int]] = {}
        for row in [*self.cases.values(), *latest_by_id.values()]:
            ids_by_case_number.setdefault(row["case_number"], set()).add(row["id"])
        for id, row in latest_by_id.items():
            is_newer = (
                id not in self.cases or row["updated_at"] > self.cases[id]["updated_at"]
            )
            if is_newer and ids_by_case_number[row["case_number"]] == {id}:
                self.cases[id] = {name: row[name] for name in CASE_COLUMNS}

    def purge(self) -> None:
        expired_ids = {
            id
            for id, case in self.cases.items()
            if case["status"] in domain.TERMINAL_STATUSES
            and case["closed_at"]
            and case["closed_at"] < domain.PURGE_BEFORE
        }
        self.cases = {
            id: case for id, case in self.cases.items() if id not in expired_ids
        }
        self.notes = [note for note in self.notes if note["case_id"] not in expired_ids]

    def write(self, case, author, body, ts) -> None:
        case["updated_at"] = ts
        self.notes.append(
            {
                "id": max((note["id"] for note in self.notes), default=0) + 1,
                "case_id": case["id"],
                "author": author or "Case Officer",
                "body": body,
                "created_at": ts,
            }
        )
