"""Regression jobs over ``calibration_points`` and calendar classification over
``minute_measurements``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import forecasts, ml, model_selection
from corvid.sources.readers import read_table

FEATURES = ["X"]
NEW_X_START, NEW_X_STEP, NEW_X_COUNT = -10.0, 0.5, 61
ZONE = "Europe/Helsinki"

#: The six fixed cases plus two more: solar power alone against the hour of day,
#: and temperature alone against the month.
REPORT_CASES = ml.SIX_CASES + (
    ml.CalendarCase("solar_hour", ("power_solar_panels",), "hour"),
    ml.CalendarCase("temperature_month", ("temperature",), "month"),
)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.key_split(read_table(spark, data_dir, "calibration_points", ["point_id", "X", "label"]), "point_id")


def _model(spark: SparkSession, data_dir: str):
    return ml.fit_linear(_points(spark, data_dir).filter(F.col("split") == "train"), FEATURES)


def regression_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _points(spark, data_dir).select("point_id", "split")


def regression_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random 80/20 split; disjoint and complete, but which rows fall where
    depends on how the table is partitioned."""
    points = read_table(spark, data_dir, "calibration_points", ["point_id"])
    train, test = ml.random_split(points, (0.8, 0.2), seed=1)
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))


def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.line_coefficients(spark, _model(spark, data_dir))


def regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.predict(_model(spark, data_dir), _points(spark, data_dir), FEATURES).select(
        "point_id", "X", "label", "split", "prediction"
    )


def regression_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error per split, written in Spark SQL over the predictions DataFrame (passed as a
    query argument, so no session-wide view name is needed)."""
    return spark.sql(
        """SELECT split, count(*) AS rows, sqrt(avg(power(prediction - label, 2))) AS rmse
           FROM {predictions} GROUP BY split""",
        predictions=regression_predictions(spark, data_dir),
    )


def regression_predict_new(spark: SparkSession, data_dir: str) -> DataFrame:
    new_x = spark.range(NEW_X_COUNT).select((F.lit(NEW_X_START) + F.col("id") * NEW_X_STEP).alias("X"))
    return ml.predict(_model(spark, data_dir), new_x, FEATURES).select("X", "prediction")


def _measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "minute_measurements")


def calendar_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.calendar_dataset(_measurements(spark, data_dir), ml.SIX_CASES, ZONE)


def calendar_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.calendar_classifier_metrics(_measurements(spark, data_dir), ml.SIX_CASES, zone=ZONE)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.calendar_classifier_metrics(_measurements(spark, data_dir), REPORT_CASES, zone=ZONE)


def calendar_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best kind of classifier for each case, chosen on training days and scored once on held-out days."""
    return model_selection.calendar_model_selection(_measurements(spark, data_dir), ml.SIX_CASES, zone=ZONE)


def power_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power use and solar production on held-out days, from time and weather alone."""
    return forecasts.power_forecast(_measurements(spark, data_dir), ZONE)


def cyclic_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.cyclic_scores(ml.stand_in_hour_predictions(_measurements(spark, data_dir), ZONE), 24)


_SPLIT = """pts AS (
  SELECT point_id, X, label, CASE WHEN point_id % 5 = 0 THEN 'test' ELSE 'train' END AS split
  FROM calibration_points
),
fit AS (
  SELECT regr_slope(label, X) AS slope, regr_intercept(label, X) AS intercept, CAST(count(*) AS BIGINT) AS train_rows
  FROM pts WHERE split = 'train'
)"""

REGRESSION_SPLIT_SQL = f"WITH {_SPLIT} SELECT point_id, split FROM pts"

LINEAR_REGRESSION_FIT_SQL = f"WITH {_SPLIT} SELECT * FROM fit"

_LINE = "(SELECT intercept FROM fit) + (SELECT slope FROM fit) * "

REGRESSION_PREDICTIONS_SQL = f"""WITH {_SPLIT}
SELECT point_id, X, label, split, {_LINE}X AS prediction FROM pts"""

REGRESSION_RMSE_SQL = f"""WITH {_SPLIT}
SELECT split, CAST(count(*) AS BIGINT) AS rows, sqrt(avg(power({_LINE}X - label, 2))) AS rmse
FROM pts GROUP BY split"""

REGRESSION_PREDICT_NEW_SQL = f"""WITH {_SPLIT}
SELECT {NEW_X_START} + {NEW_X_STEP} * i AS X, {_LINE}({NEW_X_START} + {NEW_X_STEP} * i) AS prediction
FROM range({NEW_X_COUNT}) t(i)"""

_LOCAL = f"timezone('{ZONE}', to_timestamp(time))"

CALENDAR_DATASET_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c.name}' AS "case", time, [{", ".join(f"CAST({f} AS DOUBLE)" for f in c.features)}] AS features,
       CAST({c.target}({_LOCAL}) AS INTEGER) AS label
FROM minute_measurements WHERE {" AND ".join(f"{f} IS NOT NULL" for f in c.features)}"""
    for c in ml.SIX_CASES
)

CYCLIC_ACCURACY_SQL = f"""WITH p AS (
  SELECT hour({_LOCAL}) AS label,
         ((hour({_LOCAL}) + ((time // 60) % 7) - 3) % 24 + 24) % 24 AS prediction
  FROM minute_measurements
), d AS (SELECT least(abs(prediction - label), 24 - abs(prediction - label)) AS d FROM p)
SELECT 100.0 * avg(CASE WHEN d = 0 THEN 1.0 ELSE 0.0 END) AS exact,
       100.0 * avg(CASE WHEN d <= 1 THEN 1.0 ELSE 0.0 END) AS within_1,
       100.0 * avg(CASE WHEN d <= 2 THEN 1.0 ELSE 0.0 END) AS within_2
FROM d"""
