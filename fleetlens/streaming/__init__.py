"""Structured Streaming jobs: the telemetry ingest, windowed averages, alerts and log tables.

Every job reads a declared-schema stream, keeps its progress in a checkpoint folder so that a
stop and restart resumes after the last committed micro-batch, and writes to file sinks (or
Kafka when configured) whose commits are exactly-once.
"""
