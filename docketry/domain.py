"""Casework domain constants and business rules. Labels are always matched exactly."""

from datetime import UTC, datetime

# Default as-of time for reports.
SNAPSHOT_TIME = datetime(2024, 1, 1, tzinfo=UTC)

# Default retention cutoff: a purge deletes cases closed before this time.
PURGE_BEFORE = datetime(2023, 10, 1, tzinfo=UTC)

# Known values of a case's categorical columns.
CASE_TYPES = ("Benefits Claim", "FOIA Request", "Permit Application", "Appeal")
PRIORITIES = ("Low", "Medium", "High", "Urgent")
OPEN_STATUSES = ("New", "In Review", "Pending Info")
TERMINAL_STATUSES = ("Approved", "Denied", "Closed")
STATUSES = OPEN_STATUSES + TERMINAL_STATUSES
KNOWN_LABELS = {"status": STATUSES, "case_type": CASE_TYPES, "priority": PRIORITIES}
INITIAL_STATUS = "New"
WAITING_STATUS = "Pending Info"
DEFAULT_PRIORITY = "Medium"

# SLA days and queue rank by priority. An unknown priority is treated as Low.
SLA_DAYS = {"Urgent": 5, "High": 12, "Medium": 21, "Low": 30}
QUEUE_RANKS = {"Urgent": 0, "High": 1, "Medium": 2, "Low": 3}

CASE_NUMBER_PREFIX = "CASE-"
DEFAULT_PAGE_SIZE = 25
MAX_PAGE_SIZE = 100

# Row-level outcomes of a bulk write.
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
KEPT = "kept"

# Placeholder names used when no author or officer is specified.
INTAKE_AUTHOR = "Intake System"
DECISION_AUTHOR = "Adjudication System"
DEFAULT_AUTHOR = "Case Officer"
UNASSIGNED = "Unassigned"

# Documents required for a complete case file, and the status of an accepted document.
STANDARD_DOCUMENTS = (
    "Application Form",
    "Proof of Identity",
    "Supporting Statement",
    "Income Verification",
)
PROCESSED = "Processed"

# Default file names for intake forms and uploads.
INTAKE_FILE_NAME = "application.pdf"
UPLOAD_FILE_NAME = "attachment.pdf"

# User flows and their configured percentage of traffic.
FLOW_WEIGHTS = {
    "browseQueue": 30,
    "openCase": 28,
    "dashboard": 14,
    "search": 10,
    "createCase": 7,
    "changeStatus": 6,
    "addNote": 5,
}
WRITE_FLOWS = ("createCase", "changeStatus", "addNote")
CREATING_FLOWS = ("createCase", "addNote")
MAX_IN_FLIGHT = 250
GATEWAY = "gateway"

# Services behind the gateway, and the flows that call each one.
CASE_SERVICE = "case-service"
DOCUMENT_SERVICE = "document-service"
CALLING_FLOWS = {
    CASE_SERVICE: tuple(FLOW_WEIGHTS),
    DOCUMENT_SERVICE: ("openCase", "createCase"),
}

# Fault injection scenarios, with each one's level unit and column prefix.
SCENARIO_UNITS = {"HIGH_CPU": "ms", "DB_FAILURE_RATE": "%", "BACKEND_SLOWDOWN": "ms"}
SCENARIO_PREFIXES = {
    "HIGH_CPU": "cpu",
    "DB_FAILURE_RATE": "db",
    "BACKEND_SLOWDOWN": "slowdown",
}
SCENARIOS = tuple(SCENARIO_UNITS)

# Setting that holds the target request rate, and its maximum in requests per second.
LOAD_SETTING = "LOADGEN"
MAX_LOAD = 100

# Initial (enabled, level) of each setting in a new store.
INITIAL_SETTINGS = {
    "HIGH_CPU": (False, 250),
    "DB_FAILURE_RATE": (False, 30),
    "BACKEND_SLOWDOWN": (False, 900),
    "LOADGEN": (True, 6),
}
