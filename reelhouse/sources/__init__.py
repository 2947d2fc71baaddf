"""Readers and sinks: stored tables, lossless CSV/TSV, text lines, the batch store and the ledger."""
