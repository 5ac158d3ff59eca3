"""Resumable Structured Streaming jobs that publish one store version per micro-batch.

Each job takes streaming DataFrames and a ``Sink``, and returns the running query.
"""
