"""Maintenance and query jobs for the stored tables."""
