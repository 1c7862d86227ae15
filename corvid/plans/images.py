"""Image jobs over ``image_files`` (decoded image rows) and ``image_metadata``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.functions.images import COLOR_NAMES
from corvid.operators import images as img
from corvid.plans.sqlutil import rounded
from corvid.sources.readers import read_table

MOST_K, LEAST_K, SHARES_K, TOP_BY_COLOR_K = 4, 5, 3, 5
SIGNATURE = ["Blue", "Yellow", "Black"]
GROUP, COLOR = "activities", "Yellow"


def _images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_files", ["origin", "nChannels", "data"])


def _metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_metadata", ["hexcode", "annotation", "group"])


def image_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    return img.image_pixels(_images(spark, data_dir))


def pixel_color_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return img.pixel_color_names(_images(spark, data_dir))


def image_color_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return img.color_histogram(_images(spark, data_dir))


def image_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return img.image_coverage(_images(spark, data_dir))


def annotate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return img.annotate(image_coverage(spark, data_dir), _metadata(spark, data_dir))


def _annotation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return img.annotation_keys(read_table(spark, data_dir, "image_files", ["origin"]), _metadata(spark, data_dir))


def most_colored_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return img.most_colored(annotate_images(spark, data_dir), MOST_K)


def least_colored_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return img.least_colored(annotate_images(spark, data_dir), LEAST_K)


def ranked_image_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    return img.ranked_colors(image_color_histogram(spark, data_dir), _annotation_keys(spark, data_dir))


def image_color_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return img.color_shares(ranked_image_colors(spark, data_dir), SHARES_K)


def color_signature_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return img.color_signature_count(ranked_image_colors(spark, data_dir), SIGNATURE)


def top_images_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    return img.top_images_by_color(
        _annotation_keys(spark, data_dir), image_color_histogram(spark, data_dir), GROUP, COLOR, TOP_BY_COLOR_K
    )


_NAMES = "[" + ", ".join(f"'{n}'" for n in COLOR_NAMES) + "]"

_PIXELS = """px AS (
  SELECT origin, CAST(i AS INTEGER) AS position, substring(h, 2 * c * i + 1, 2 * c) AS pixel
  FROM (
    SELECT origin, nChannels AS c, hex(data) AS h,
           unnest(range(0, CASE WHEN nChannels > 0 THEN octet_length(data) // nChannels ELSE 0 END)) AS i
    FROM image_files
  )
)"""

_COLORS = f"""pc AS (
  SELECT origin, position, pixel,
         CASE WHEN length(pixel) <> 8 OR CAST('0x' || substring(pixel, 7, 2) AS INTEGER) < 128 THEN 'None'
              ELSE {_NAMES}[1 + 9 * (CAST('0x' || substring(pixel, 5, 2) AS INTEGER) // 85 - (CAST('0x' || substring(pixel, 5, 2) AS INTEGER) = 255)::INTEGER)
                             + 3 * (CAST('0x' || substring(pixel, 3, 2) AS INTEGER) // 85 - (CAST('0x' || substring(pixel, 3, 2) AS INTEGER) = 255)::INTEGER)
                             + (CAST('0x' || substring(pixel, 1, 2) AS INTEGER) // 85 - (CAST('0x' || substring(pixel, 1, 2) AS INTEGER) = 255)::INTEGER)]
         END AS color
  FROM px
)"""

_HIST = """hist AS (SELECT origin, color, CAST(count(*) AS BIGINT) AS pixelCount FROM pc GROUP BY origin, color)"""

_COVERAGE = """cov AS (
  SELECT f.origin,
         CAST(coalesce(sum(CASE WHEN pc.color <> 'None' THEN 1 ELSE 0 END), 0) AS BIGINT) AS coloredPixelCount,
         CAST(CASE WHEN f.nChannels > 0 THEN octet_length(f.data) // f.nChannels ELSE 0 END AS BIGINT) AS totalPixelCount
  FROM image_files f LEFT JOIN pc ON pc.origin = f.origin
  GROUP BY f.origin, f.nChannels, f.data
)"""

_ANNOTATED = """ann AS (
  SELECT cov.origin, m.hexcode, m.annotation, m."group", cov.coloredPixelCount, cov.totalPixelCount,
         cov.coloredPixelCount / greatest(cov.totalPixelCount, 1) AS coloredRatio
  FROM cov JOIN image_metadata m ON m.hexcode = regexp_extract(cov.origin, '([^/]*)\\.png$', 1)
)"""

_RANKED = """ranked AS (
  SELECT annotation, color, count, CAST(rank() OVER (PARTITION BY annotation ORDER BY count DESC) AS INTEGER) AS rank
  FROM (
    SELECT a.annotation, h.color, CAST(sum(h.pixelCount) AS BIGINT) AS count
    FROM hist h JOIN ann a ON a.origin = h.origin WHERE h.color <> 'None' GROUP BY a.annotation, h.color
  )
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


IMAGE_PIXELS_SQL = _with(_PIXELS) + "SELECT * FROM px"

PIXEL_COLOR_NAMES_SQL = _with(_PIXELS, _COLORS) + "SELECT * FROM pc"

IMAGE_COLOR_HISTOGRAM_SQL = _with(_PIXELS, _COLORS, _HIST) + "SELECT * FROM hist"

IMAGE_COVERAGE_SQL = _with(_PIXELS, _COLORS, _COVERAGE) + (
    "SELECT origin, coloredPixelCount, totalPixelCount, coloredPixelCount / greatest(totalPixelCount, 1) AS coloredRatio FROM cov"
)

ANNOTATE_IMAGES_SQL = _with(_PIXELS, _COLORS, _COVERAGE, _ANNOTATED) + "SELECT * FROM ann"

MOST_COLORED_IMAGES_SQL = _with(_PIXELS, _COLORS, _COVERAGE, _ANNOTATED) + (
    f"SELECT origin, annotation, coloredPixelCount FROM ann ORDER BY coloredPixelCount DESC, origin LIMIT {MOST_K}"
)

LEAST_COLORED_IMAGES_SQL = _with(_PIXELS, _COLORS, _COVERAGE, _ANNOTATED) + (
    f"SELECT origin, annotation, coloredRatio FROM ann ORDER BY coloredRatio ASC, origin LIMIT {LEAST_K}"
)

RANKED_IMAGE_COLORS_SQL = _with(_PIXELS, _COLORS, _HIST, _COVERAGE, _ANNOTATED, _RANKED) + "SELECT * FROM ranked"

IMAGE_COLOR_SHARES_SQL = _with(_PIXELS, _COLORS, _HIST, _COVERAGE, _ANNOTATED, _RANKED) + f"""SELECT annotation, color, count,
       {rounded("100.0::DOUBLE * count / total", 2)} AS percentage
FROM (
  SELECT *, sum(count) OVER (PARTITION BY annotation) AS total,
         row_number() OVER (PARTITION BY annotation ORDER BY count DESC, color ASC) AS rn
  FROM ranked
) WHERE rn <= {SHARES_K}"""

COLOR_SIGNATURE_COUNT_SQL = _with(_PIXELS, _COLORS, _HIST, _COVERAGE, _ANNOTATED, _RANKED) + f"""SELECT CAST(count(*) FILTER (
         WHERE len(colors) >= {len(SIGNATURE)} AND colors[1:{len(SIGNATURE)}] = {"[" + ", ".join(f"'{c}'" for c in SIGNATURE) + "]"}
       ) AS BIGINT) AS count
FROM (SELECT annotation, list(color ORDER BY rank, color) AS colors FROM ranked GROUP BY annotation)"""

TOP_IMAGES_BY_COLOR_SQL = _with(_PIXELS, _COLORS, _HIST, _COVERAGE, _ANNOTATED) + f"""SELECT a.origin, a.annotation,
       CAST(coalesce(h.pixelCount, 0) AS BIGINT) AS pixelCount
FROM ann a LEFT JOIN hist h ON h.origin = a.origin AND h.color = '{COLOR}'
WHERE a."group" = '{GROUP}'
ORDER BY pixelCount DESC, a.origin LIMIT {TOP_BY_COLOR_K}"""
