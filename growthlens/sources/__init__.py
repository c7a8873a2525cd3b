"""Readers and writers: input tables, landed logs, document snapshots and sinks."""
