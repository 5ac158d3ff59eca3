"""Data sources and sinks: table directories, versioned stores, logs, JSON and databases."""
