"""Structured Streaming versions of the warehouse load and the live reports."""
