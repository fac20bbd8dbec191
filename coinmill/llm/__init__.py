"""Text corpus preparation for language-model training: filtering, deduplication and output.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Scoring operators ignore
all other columns, and filtering operators return all columns unchanged.
"""
