"""Batch jobs that combine operators, sources and sinks: load, build, update and refresh."""
