"""Scalable query plan patterns: lineage truncation, skew handling and message passing."""
