"""Factories for single test rows with sensible defaults. All values are synthetic."""

import json
from typing import Any

from tests.support import Record, at


def case(id: int, **fields: Any) -> Record:
    return {
        "id": id,
        "case_number": f"CASE-{id:06d}",
        "citizen_name": f"Citizen {id}",
        "case_type": "Appeal",
        "status": "New",
        "priority": "Medium",
        "assigned_officer": None,
        "sla_due_date": None,
        "created_at": at(days=-10),
        "updated_at": at(days=-10),
        "closed_at": None,
    } | fields


def note(id: int, case_id: int, body: str = "Seen.", **fields: Any) -> Record:
    defaults = {"author": "Officer A", "created_at": at(days=-5, seconds=id)}
    return {"id": id, "case_id": case_id, "body": body} | defaults | fields


def audit_note(id: int, case_id: int, status: str) -> Record:
    return note(id, case_id, f'Status changed to "{status}".')


def command(seq: int, op: str, case_id: int | None = None, **payload: Any) -> Record:
    ts = payload.pop("ts", None) or at(minutes=seq)
    return {
        "seq": seq,
        "ts": ts,
        "op": op,
        "case_id": case_id,
        "payload": json.dumps(payload),
    }


def create(seq: int, **payload: Any) -> Record:
    return command(
        seq, "create", **{"citizenName": "Ada Vell", "caseType": "Appeal"} | payload
    )


def request(id: int, **fields: Any) -> Record:
    defaults = {
        "ts": at(seconds=id),
        "flow": "dashboard",
        "status": 200,
        "duration_ms": 10,
    }
    return {"request_id": id} | defaults | fields


def setting(name: str, enabled: bool = False, intensity: int = 0) -> Record:
    return {
        "setting": name,
        "enabled": enabled,
        "intensity": intensity,
        "updated_at": at(days=-1),
    }


def patch(seq: int, name: str, **payload: Any) -> Record:
    return {
        "seq": seq,
        "ts": at(minutes=seq),
        "setting": name,
        "payload": json.dumps(payload),
    }


def log_line(
    target: str = "GET /cases",
    status: int | str = 200,
    time: str = "01/Jan/2024:00:10:00 +0000",
) -> str:
    return f'192.0.2.7 - - [{time}] "{target} HTTP/1.1" {status} 512 "-" "test agent"'
