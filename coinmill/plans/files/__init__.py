"""File ingestion: download files, extract archives and load their contents."""
