"""Data sources and sinks: tables, the message log, job outputs and the ID service."""
