"""Structured Streaming versions of ingestion and curation.

Each stream reads newly landed files (Parquet rows in the raw layout, or CSV
exports) with a fixed schema, keeps its progress in a checkpoint folder, and
stores results with writes that are idempotent per micro-batch, so a restart
after a failure neither repeats nor skips a file.
"""

__all__ = [
    
    
]
