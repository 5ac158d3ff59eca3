"""Schema definitions for all input tables."""

_CASE_FIELDS = {
    "id": "bigint",
    "case_number": "string",
    "citizen_name": "string",
    "case_type": "string",
    "status": "string",
    "priority": "string",
    "assigned_officer": "string",
    "sla_due_date": "timestamp",
    "created_at": "timestamp",
    "updated_at": "timestamp",
    "closed_at": "timestamp",
}

FIELDS = {
    "cases": _CASE_FIELDS,
    "case_notes": {
        "id": "bigint",
        "case_id": "bigint",
        "author": "string",
        "body": "string",
        "created_at": "timestamp",
    },
    "case_imports": {"import_id": "bigint", **_CASE_FIELDS, "omitted": "array<string>"},
    "case_commands": {
        "seq": "bigint",
        "ts": "timestamp",
        "op": "string",
        "case_id": "bigint",
        "payload": "string",
    },
    "attachments": {
        "seq": "bigint",
        "uploaded_at": "timestamp",
        "file_name": "string",
        "file_bytes": "binary",
    },
    "document_replies": {
        "reply_id": "bigint",
        "case_id": "bigint",
        "fetched_at": "timestamp",
        "docs": "array<struct<file_name:string,page_count:int,status:string,checksum:string>>",
        "error_text": "string",
    },
    "api_requests": {
        "request_id": "bigint",
        "ts": "timestamp",
        "client_addr": "string",
        "flow": "string",
        "case_id": "bigint",
        "params": (
            "struct<status:string,case_type:string,priority:string,q:string,"
            "sla_breached:string,page:string,page_size:string>"
        ),
        "status": "int",
        "duration_ms": "bigint",
    },
    "service_calls": {
        "request_id": "bigint",
        "pos": "int",
        "service": "string",
        "is_required": "boolean",
        "started_at": "timestamp",
        "status": "int",
        "duration_ms": "bigint",
    },
    "access_log": {"line_id": "bigint", "service": "string", "log_line": "string"},
    "control_settings": {
        "setting": "string",
        "enabled": "boolean",
        "intensity": "bigint",
        "updated_at": "timestamp",
    },
    "setting_patches": {
        "seq": "bigint",
        "ts": "timestamp",
        "setting": "string",
        "payload": "string",
    },
}

CASE_COLUMNS = tuple(FIELDS["cases"])
NOTE_COLUMNS = tuple(FIELDS["case_notes"])
SETTING_COLUMNS = tuple(FIELDS["control_settings"])
REQUIRED_CASE_COLUMNS = tuple(
    name
    for name in CASE_COLUMNS
    if name not in ("assigned_officer", "sla_due_date", "closed_at")
)


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in FIELDS[table].items())
