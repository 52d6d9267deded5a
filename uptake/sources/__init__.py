"""Data sources and sinks: input tables, the feed, stored tables, files and HTTP."""
