"""Streaming operators that update their results incrementally.

Arbitrarily late rows are accepted, so a watermark could never evict state. State is therefore kept
in stored tables rather than in executor memory. Each table uses the batch ID as its commit
version, so replaying a batch after a restart is idempotent.
"""
