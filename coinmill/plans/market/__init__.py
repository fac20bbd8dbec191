"""Market-wide rankings, summaries, indexes and estimates."""
