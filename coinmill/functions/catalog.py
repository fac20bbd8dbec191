"""Column expressions for comparing and normalizing catalog entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def comparable_entry() -> Column:
    """Return symbol, name and platforms as a struct that supports equality comparison.

    Spark cannot compare maps, so platforms become sorted entries. Empty remains distinct from null.
    """
    return F.struct(
        "symbol", "name", F.sort_array(F.map_entries("platforms")).alias("platforms")
    )


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and convert to lowercase."""
    return F.lower(F.trim(text))


def extract_contracts(platforms: Column | str) -> Column:
    """Return the distinct, non-blank ``(platform, address)`` pairs of a platform map."""
    normalized = F.transform(
        F.map_entries(platforms),
        lambda entry: F.struct(
            F.trim(entry["key"]).alias("platform"),
            normalize_text(entry["value"]).alias("address"),
        ),
    )
    non_blank = F.filter(
        normalized, lambda pair: (pair["platform"] != "") & (pair["address"] != "")
    )
    return F.array_distinct(non_blank)
