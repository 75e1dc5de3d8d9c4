"""Data sources and sinks: topics, the raw folder, stored tables and scratch space."""
