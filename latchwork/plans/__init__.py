"""Execution plan helpers: broadcast joins, skew handling and lineage truncation."""
