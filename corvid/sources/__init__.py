"""Readers for the input formats: Parquet, CSV, JSON Lines, text and PNG folders."""

from corvid.sources.readers import (
    csv_declared,
    csv_inferred,
    image_scan,
    jsonl_scan,
    parquet_declared,
    parquet_scan,
    read_table,
    text_scan,
)

__all__ = [
    "csv_declared",
    "csv_inferred",
    "image_scan",
    "jsonl_scan",
    "parquet_declared",
    "parquet_scan",
    "read_table",
    "text_scan",
]
