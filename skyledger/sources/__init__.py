"""Data sources and sinks: tables, topics, the weather service and scratch storage."""
