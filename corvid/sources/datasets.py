"""Loaders for the raw export formats of each data set.

Each takes a path (file or folder) and returns the rows as the analyses
expect them.  Declared schemas are used wherever the layout is fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid import schemas
from corvid.operators.weather import distinct_days
from corvid.sources.readers import csv_declared, csv_inferred, image_scan, jsonl_scan, text_scan


def load_game_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Game-sales export: ``|``-separated CSV with a header, seven columns bound by position."""
    return csv_declared(spark, path, schemas.GAME_SALES, sep="|", header=True)


def load_retail_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Retail export: ``;``-separated CSV with a header, types inferred from the content."""
    return csv_inferred(spark, path, sep=";")


def load_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Daily weather: ``;``-separated CSV with a header, types inferred; each country-day once."""
    return distinct_days(csv_inferred(spark, path, sep=";"))


def load_image_metadata_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Image metadata from JSON Lines with an inferred schema, as the six known fields."""
    return jsonl_scan(spark, path, schemas.IMAGE_METADATA_FIELDS)


def load_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path`` (blank lines kept): path, value."""
    return text_scan(spark, path, recursive=True)


def load_png_folder(spark: SparkSession, path: str) -> DataFrame:
    """Decoded PNG images of a folder; files that are not valid images are dropped."""
    return image_scan(spark, path, drop_invalid=True)
