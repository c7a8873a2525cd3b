"""Reusable relational building blocks: top-1 per key, case-insensitive
lookups, ledger reconciliation, data tests, graph iterations and sketches."""
