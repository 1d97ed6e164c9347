"""Data sources and sinks: tables, topics, dumps, result tables and scratch storage."""
