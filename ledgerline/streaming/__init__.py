"""Incremental and stateful stream operators."""
