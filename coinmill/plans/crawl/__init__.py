"""Market data ingestion into the message log: health checks, requests, responses and messages."""
