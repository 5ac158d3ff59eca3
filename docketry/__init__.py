"""Casework analytics on PySpark: queues, deadlines, audit trails and service traffic."""

__version__ = "0.1.0"
