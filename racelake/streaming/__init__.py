"""Structured Streaming versions of the loads and a running report."""
