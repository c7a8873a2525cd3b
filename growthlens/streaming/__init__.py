"""Structured Streaming jobs: loading exports as they land, and continuous
event and ledger processing. Every job is restartable from its checkpoint."""
