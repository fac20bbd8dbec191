"""Data quality checks for each stage: landed responses, the message log and the stored history."""
