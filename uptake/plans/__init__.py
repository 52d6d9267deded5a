"""Batch jobs that connect operators to sources and sinks and are safe to retry after a failure."""
