"""Per-coin price history at daily and quote granularity."""
