"""Data sources and sinks: input tables, message logs, stores, web APIs and file systems."""
