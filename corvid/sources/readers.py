"""Readers.  Each returns a lazy DataFrame; Parquet readers keep filter and
column pushdown intact because nothing is cached or collected here."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Table ``name`` from ``<data_dir>/<name>.parquet``, optionally pruned to ``columns``."""
    return parquet_scan(spark, table_path(data_dir, name), columns)


def parquet_scan(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Parquet with the file's own schema; selecting columns prunes the scan."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def parquet_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet read by column name under a declared schema (a subset of the file's columns)."""
    return spark.read.schema(schema).parquet(path)


def csv_declared(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", header: bool = True) -> DataFrame:
    """CSV whose columns bind by position to ``schema``; a header line is skipped, not checked.

    Empty fields read as NULL, white space inside values is kept, dates are ``yyyy-MM-dd``.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headed CSV with types inferred from the content (dates as ``yyyy-MM-dd``).

    Inference reads every line once more before the real scan, so the types hold
    for all of them.  Declare a schema where the types are known.
    """
    return (
        spark.read.option("sep", sep)
        .option("header", True)
        .option("inferSchema", True)
        .option("preferDate", True)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def jsonl_scan(spark: SparkSession, path: str, fields: Sequence[tuple[str, T.DataType]] | None = None) -> DataFrame:
    """JSON Lines with an inferred schema.

    With ``fields``, the result has exactly those columns in that order; a field
    absent from every record reads as a typed NULL column.
    """
    df = spark.read.json(path)
    if fields is None:
        return df
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f"`{name}`").cast(dtype) if name in present else F.lit(None).cast(dtype)).alias(name)
            for name, dtype in fields
        ]
    )


def text_scan(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """One row per line of every file under ``path``: ``path`` (file URI) and ``value``.

    Lines end at ``\\n``, ``\\r\\n`` or ``\\r``; blank lines are kept.
    """
    df = spark.read.option("recursiveFileLookup", recursive).text(path)
    return df.select(F.col("_metadata.file_path").alias("path"), "value")


def image_scan(spark: SparkSession, path: str, drop_invalid: bool = True) -> DataFrame:
    """Decoded images of a folder as flat rows: origin, height, width, nChannels, mode, data.

    Files that do not decode are dropped when ``drop_invalid`` is set.
    """
    df = (
        spark.read.format("image")
        .option("dropInvalid", drop_invalid)
        .option("recursiveFileLookup", True)
        .load(path)
    )
    return df.select("image.origin", "image.height", "image.width", "image.nChannels", "image.mode", "image.data")
