"""Jobs that modify the case and note tables, or populate and publish a store."""
