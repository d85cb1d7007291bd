"""Structured Streaming jobs over message topics.

Every streaming job reads a topic (Kafka or landed files), keeps its progress
in a checkpoint, and writes with sinks that tolerate a replayed micro-batch:
the file sink's commit log, or ``foreachBatch`` writers that are idempotent
per batch id.
"""
