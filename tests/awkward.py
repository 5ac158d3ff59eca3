"""Generate small tables covering the edge cases that their schemas allow.

All rows are synthetic, including the malformed payloads and log lines. Values are drawn from short
lists and timestamps from coarse grids, so ties and exact boundary values are common. Keys are
sparse, negative or wider than 32 bits, and one hot key holds about a third of each child table.
"""

import json
import random
from datetime import datetime

from docketry import domain
from tests.support import Record, at

_CASE_IDS = [-7, 0, *range(1, 110), 9_000_000, 2**31 + 1, 2**53 + 1]
_IDLE_IDS = range(70, 110)
_ORPHAN_IDS = [-1, 500, *(2**53 + offset for offset in range(2, 9))]
_REQUEST_IDS = [-3, *range(1, 500), 2**53 + 1, 2**53 + 2]

_TYPES = [*domain.CASE_TYPES * 3, "appeal", ""]
_STATUSES = [*domain.STATUSES * 3, "closed", "In Review ", "", "a/b=c"]
_PRIORITIES = [*domain.PRIORITIES * 3, "urgent", "", " Very\u00a0 High"]
_OFFICERS = ["Officer A", "Officer A", "Officer B", "officer b", "Unassigned", "", None]
_NAMES = [
    *["Ada Vell", "ADA  VELL", "\u00a0ada\tvell\ufeff"] * 3,
    *[
        "Žofia Ørn",
        "Zofia Orn",
        "ヴェル 😀",
        "50% of_it\\",
        'two\nlines "quoted"',
        "",
        " \u2028",
    ],
    "ab" * 700 + "needle",
]
_SEARCHES = [
    *[
        "",
        None,
        "vell",
        "ADA V",
        "ž",
        "ØRN",
        "😀",
        "ル _",
        "a",
        " ",
        "%",
        "_",
        "_" * 11,
    ],
    *[
        "a%l",
        "%%e_l%",
        "case-%7",
        "000001",
        "\\%",
        "f\\_i",
        "it\\\\",
        "50\\",
        "\\v",
        "o_l",
    ],
    *["needle", "(", ".*"],
]
_FLOWS = [*domain.FLOW_WEIGHTS, "openCase", "openCase", "OpenCase", "ALL", ""]
_HTTP_STATUSES = [200] * 6 + [201, 199, 299, 300, 399, 400, 404, 499, 500, 502, None]
_DURATIONS = [None, -5, 0, 1, 20, 20, 499, 500, 900, 15_000, 60_000, 7_200_000]
_SERVICES = ["case-service", "document-service"]
_SETTINGS = ["HIGH_CPU", "HIGH_CPU", *domain.INITIAL_SETTINGS, "BANNER", "high_cpu", ""]
_INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"status":"New"}]',
    "{'a':1}",
    '{"a":',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    factory = _RecordFactory(seed)
    commands = [factory.command(seq) for seq in [-4, *range(0, 800, 2), 2**40]]
    requests = [factory.request(id) for id in _REQUEST_IDS]
    hot_request = requests[5] | {"duration_ms": 15_000}
    requests[5] = hot_request
    calls = [
        factory.call(r, pos)
        for r in requests[10:200]
        for pos in range(factory.randrange(3))
    ]
    calls += [factory.call(hot_request, pos) for pos in range(90)]
    calls += [factory.call(hot_request | {"request_id": 9_999}, 0)]
    uploads = [factory.upload(c) for c in commands if factory.random() < 0.8]
    stored_settings = ("HIGH_CPU", "BACKEND_SLOWDOWN", "LOADGEN", "BANNER", "UNTOUCHED")
    return {
        "cases": [factory.case(id) for id in _CASE_IDS],
        "case_notes": [factory.note(id) for id in [-2, *range(1, 700), 2**45]],
        "case_imports": [factory.staged_case(id) for id in range(-5, 200)],
        "case_commands": factory.with_copies(commands),
        "attachments": factory.with_copies(uploads),
        "document_replies": [factory.reply(id) for id in range(250)],
        "api_requests": factory.with_copies(requests),
        "service_calls": factory.with_copies(calls),
        "access_log": [factory.log_row(id) for id in range(600)],
        "control_settings": [factory.setting(name) for name in stored_settings],
        "setting_patches": factory.with_copies(
            [factory.patch(seq) for seq in range(-3, 300)]
        ),
    }


class _RecordFactory(random.Random):
    def one_of(self, *options):
        return self.choice(options)

    def with_copies(self, rows: list[Record]) -> list[Record]:
        with_duplicates = (
            rows + self.sample(rows, 20) + [self.choice(rows)] * (len(rows) // 2)
        )
        self.shuffle(with_duplicates)
        return with_duplicates

    def nudge(self) -> int:
        return self.one_of(0, 0, 0, 0, 1, -1)

    def day(self) -> datetime:
        days = self.one_of(-400, -200, -92, -90, -57, -30, -14, -7, -7, -1, 0, 1, 2)
        return at(
            days=days,
            seconds=self.one_of(0, 0, 0, 1, 43_200),
            microseconds=self.nudge(),
        )

    def activity(self, case_id: int) -> datetime:
        """Return an activity timestamp for a case, at least about 30 days old for idle cases."""
        month_ago = at(days=-30, microseconds=self.nudge())
        return min(self.day(), month_ago) if case_id in _IDLE_IDS else self.day()

    def hour(self) -> datetime:
        return at(hours=self.one_of(0, 1, 2, 10, 23, 24, 48), microseconds=self.nudge())

    def moment(self) -> datetime:
        seconds = 300 * self.randrange(-2, 16) + self.one_of(0, 0, 0, 15, 60)
        return self.one_of(
            at(minutes=30), *[at(seconds=seconds, microseconds=self.nudge())] * 2
        )

    def case_id(self) -> int:
        return self.one_of(
            1, 1, *self.choices(_CASE_IDS, k=3), self.choice(_ORPHAN_IDS)
        )

    def case(self, id: int) -> Record:
        return {
            "id": id,
            "case_number": f"CASE-{id:06d}",
            "citizen_name": self.choice(_NAMES),
            "case_type": self.choice(_TYPES),
            "status": self.choice(_STATUSES),
            "priority": self.choice(_PRIORITIES),
            "assigned_officer": self.choice(_OFFICERS),
            "sla_due_date": self.one_of(
                None, self.day(), self.day(), self.day(), self.hour()
            ),
            "created_at": self.day(),
            "updated_at": self.activity(id),
            "closed_at": self.one_of(None, self.day()),
        }

    def note(self, id: int) -> Record:
        audit_body = f'Status changed to "{self.choice(_STATUSES)}".'
        first_id = self.case_id()
        second_id = self.case_id()
        citation = (
            f"xCASE-{first_id:06d}, case-000002, CASE-0000031 CASE-{second_id:06d}"
        )
        other_body = self.one_of(
            audit_body + "\n", " " + audit_body, "", 'a "b"\r\n\u2028\\ é', citation
        )
        case_id = self.case_id()
        return {
            "id": id,
            "case_id": case_id,
            "author": self.one_of(
                "Intake System", "Adjudication System", *_OFFICERS[:-1]
            ),
            "body": self.one_of(audit_body, audit_body, other_body),
            "created_at": self.activity(case_id),
        }

    def staged_case(self, import_id: int) -> Record:
        record = self.case(self.one_of(self.case_id(), self.randrange(600, 680)))
        if self.random() < 0.15:
            record["case_number"] = f"CASE-{self.one_of(self.case_id(), 601, 602):06d}"
        for name in record:
            if self.random() < (0.15 if name.endswith("ed_at") else 0.02):
                record[name] = None
        omitted = self.one_of(
            None, [], [None], ["id", "created_at"], ["created_at", "updated_at"]
        )
        return {"import_id": import_id, **record, "omitted": omitted}

    def payload(self, **fields) -> str | None:
        if self.random() < 0.08:
            return self.choice(_INVALID_PAYLOADS)
        body = {"nested": dict(fields)}
        for name, value in fields.items():
            if self.random() < 0.85:
                body[name] = value
            elif self.random() < 0.6:
                body[name] = self.one_of(
                    None, "", " ", 3, True, "true", "NaN", [value], {"a": 1}
                )
            else:
                body[name.upper()] = value
        return json.dumps(body, ensure_ascii=self.random() < 0.5)

    def command(self, seq: int) -> Record:
        return {
            "seq": seq,
            "ts": self.hour(),
            "op": self.one_of(*["create", "status", "status", "note"] * 5, "STATUS"),
            "case_id": self.case_id() if self.random() < 0.9 else None,
            "payload": self.payload(
                citizenName=self.choice(_NAMES),
                caseType=self.choice(_TYPES),
                priority=self.choice(_PRIORITIES),
                fileName=self.one_of("förm.pdf", " a.pdf\n"),
                status=self.choice(_STATUSES),
                officer=self.choice(_OFFICERS),
                author=self.choice(_OFFICERS),
                body=self.choice(_NAMES),
            ),
        }

    def upload(self, command: Record) -> Record:
        size = self.one_of(0, 1, 1, 1, 1, 1, 65_536, 65_537)
        return {
            "seq": command["seq"],
            "uploaded_at": self.one_of(command["ts"], self.hour()),
            "file_name": self.one_of(None, "", " ", "scän.pdf"),
            "file_bytes": self.randbytes(size) if self.random() < 0.85 else None,
        }

    def reply(self, id: int) -> Record:
        file_names = [f"{name}.pdf" for name in domain.STANDARD_DOCUMENTS]
        docs = [
            {
                "file_name": self.one_of(*file_names, "Application Form", None),
                "page_count": self.one_of(None, 1, 2**31 - 1),
                "status": self.one_of("Processed", "Processed", "processed", None),
                "checksum": self.one_of(None, "00ff"),
            }
            for _ in range(self.randrange(7))
        ]
        return {
            "reply_id": id,
            "case_id": self.case_id(),
            "fetched_at": self.hour(),
            "docs": self.one_of(docs, docs, [*docs, None], None),
            "error_text": self.one_of(None, None, None, "", "timed out"),
        }

    def request(self, id: int) -> Record:
        empty_values = [None] * 4 + [""]
        params = {
            "status": self.one_of(*empty_values, self.choice(_STATUSES)),
            "case_type": self.one_of(*empty_values, self.choice(_TYPES)),
            "priority": self.one_of(*empty_values, self.choice(_PRIORITIES)),
            "q": self.one_of(None, self.choice(_SEARCHES)),
            "sla_breached": self.one_of(*empty_values, "true", "true", "TRUE"),
            "page": self.one_of(
                *empty_values, "2", "03", "-1", "999999999", "1234567890", "1\n", "+1"
            ),
            "page_size": self.one_of(*empty_values, "0", "3", "7", "101", "1.5"),
        }
        return {
            "request_id": id,
            "ts": self.moment(),
            "client_addr": self.one_of(
                "busy", "busy", None, "", f"desk{self.randrange(9)}"
            ),
            "flow": self.choice(_FLOWS),
            "case_id": self.one_of(None, self.case_id(), self.case_id()),
            "params": self.one_of(None, params, params, params, dict.fromkeys(params)),
            "status": self.choice(_HTTP_STATUSES),
            "duration_ms": self.choice(_DURATIONS),
        }

    def call(self, request: Record, pos: int) -> Record:
        delay = (
            at(milliseconds=self.one_of(-30, 0, 0, 10.5, 400, self.randrange(16_000)))
            - at()
        )
        return {
            "request_id": request["request_id"],
            "pos": pos,
            "service": self.choice(_SERVICES),
            "is_required": self.random() < 0.7,
            "started_at": request["ts"] + delay,
            "status": self.choice(_HTTP_STATUSES),
            "duration_ms": self.choice(_DURATIONS[: -3 if pos else None]),
        }

    def log_row(self, id: int) -> Record:
        request_line = self.one_of(
            *[
                "GET /api/dashboard",
                "GET /cases/stats",
                "GET /api/api/cases",
                "GET /apicases",
            ],
            *[
                "GET /cases?q=",
                "GET /cases?a=1&q=b",
                "GET /cases?faq=1",
                "GET /cases?a=?q=1",
            ],
            *[
                "GET /cases/",
                "GET /cases/12",
                "get /cases",
                "GET /documents/case/x",
                "GET 12/3a/4",
            ],
            *[
                "POST /api/cases?q=1",
                "POST /cases/7/notes",
                "PATCH /cases/7/status",
                "GET ?",
            ],
        )
        day = self.one_of(
            *["01/Jan/2024"] * 9, "31/Feb/2024", "29/Feb/2024", "01/JAN/2024"
        )
        timestamp = f"{day}:00:{self.randrange(12):02d}:{self.one_of('00', '59')}"
        tz_offset = self.one_of(*["+0000"] * 6, "-0130", "UTC")
        status = self.one_of(*["200"] * 12, "404", "500", "999", "-", "20")
        size = self.one_of("0", "12", "5000000000", "-")
        line = f'::1 - amy [{timestamp} {tz_offset}] "{request_line} HTTP/1.1" {status} {size} "" "A [b] c"'
        malformed = self.one_of(
            None, "", line[:-1], line + line, line + "\n", " " + line, "[x] oops"
        )
        return {
            "line_id": id,
            "service": self.one_of("gateway", *_SERVICES),
            "log_line": line if self.random() < 0.9 else malformed,
        }

    def setting(self, name: str) -> Record:
        enabled = self.random() < 0.5
        return {
            "setting": name,
            "enabled": enabled,
            "intensity": 7,
            "updated_at": self.day(),
        }

    def patch(self, seq: int) -> Record:
        enabled = self.random() < 0.5
        level = self.one_of(-5, -0.5, 0, 0.9, 40, 140.9, 1e3, 2**40)
        fields = {
            "enabled": enabled,
            "intensity": level,
            "running": not enabled,
            "rps": level + 1,
        }
        return {
            "seq": seq,
            "ts": self.moment(),
            "setting": self.choice(_SETTINGS),
            "payload": self.payload(
                **dict(self.sample(list(fields.items()), self.randrange(5)))
            ),
        }
