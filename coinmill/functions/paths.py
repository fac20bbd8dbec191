"""Validation and normalization of untrusted relative file paths from input data."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_unsafe_path(path: Column) -> Column:
    """Check whether a path is empty, is absolute or contains a '..' segment."""
    return (
        (path == "") | path.startswith("/") | F.array_contains(F.split(path, "/"), "..")
    )


def normalize_path(path: Column) -> Column:
    """Normalize a path by removing empty and '.' segments."""
    return F.array_join(
        F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", ".")), "/"
    )


def resolve_sibling_path(path: Column, name: Column) -> Column:
    """Resolve ``name`` against the parent directory of ``path`` and normalize the result."""
    parent_dir = F.regexp_replace(normalize_path(path), r"[^/]+\z", "")
    return normalize_path(F.concat(parent_dir, name))
