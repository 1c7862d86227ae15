"""Regression and calendar classification with ``pyspark.ml``.

Model fitting is the only place these operators start Spark jobs; each fit is
a distributed aggregation (normal equations for the line, tree statistics for
the forest).  Everything else stays a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.functions.timeutil import epoch_seconds_to_ntz, local_wall_time

# --------------------------------------------------------------------------- regression


def key_split(df: DataFrame, key: str, test_every: int = 5, name: str = "split") -> DataFrame:
    """Adds ``split``: 'test' when ``key mod test_every = 0``, else 'train'.

    Unlike a seeded random split, the assignment does not depend on partitioning.
    """
    return df.withColumn(name, F.when(F.pmod(F.col(key), F.lit(test_every)) == 0, "test").otherwise("train"))


def random_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 1) -> list[DataFrame]:
    """Seeded random split into disjoint parts of roughly the given weights."""
    return df.randomSplit(list(weights), seed)


def assemble_features(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """Packs numeric columns into one vector column."""
    return VectorAssembler(inputCols=list(columns), outputCol=output).transform(df)


def fit_linear(train: DataFrame, features: Sequence[str], label: str = "label") -> LinearRegressionModel:
    """Least squares with an intercept and no regularisation or weighting."""
    assembled = assemble_features(train, features)
    return LinearRegression(featuresCol="features", labelCol=label, regParam=0.0, elasticNetParam=0.0).fit(assembled)


def line_coefficients(spark: SparkSession, model: LinearRegressionModel) -> DataFrame:
    """One row: slope and intercept of a one-feature line and the number of training rows."""
    schema = T.StructType(
        [
            T.StructField("slope", T.DoubleType()),
            T.StructField("intercept", T.DoubleType()),
            T.StructField("train_rows", T.LongType()),
        ]
    )
    row = (float(model.coefficients[0]), float(model.intercept), int(model.summary.numInstances))
    return spark.createDataFrame([row], schema)


def predict(model: LinearRegressionModel, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``df`` plus ``prediction`` from the fitted model (no clipping to the training range)."""
    return model.transform(assemble_features(df, features)).drop("features")


# --------------------------------------------------------------------------- calendar classification


@dataclass(frozen=True)
class CalendarCase:
    """A classification case: feature columns and the calendar field to predict."""

    name: str
    features: tuple[str, ...]
    target: str  # "month" (1-12) or "hour" (0-23)

    @property
    def cycle(self) -> int:
        return 12 if self.target == "month" else 24


WEATHER = ("temperature", "humidity", "wind_speed")
POWER = ("power_tenants", "power_maintenance", "power_solar_panels")
ALL = WEATHER + POWER + ("electricity_price",)

SIX_CASES = (
    CalendarCase("weather_month", WEATHER, "month"),
    CalendarCase("power_month", POWER, "month"),
    CalendarCase("all_month", ALL, "month"),
    CalendarCase("weather_hour", WEATHER, "hour"),
    CalendarCase("power_hour", POWER, "hour"),
    CalendarCase("all_hour", ALL, "hour"),
)


def _calendar_field(target: str, local: Column) -> Column:
    return (F.month(local) if target == "month" else F.hour(local)).cast("int")


def _complete(case: CalendarCase) -> Column:
    return reduce(and_, (F.col(f).isNotNull() for f in case.features))


def calendar_dataset(
    measurements: DataFrame, cases: Sequence[CalendarCase] = SIX_CASES, zone: str = "Europe/Helsinki"
) -> DataFrame:
    """One row per case and measurement whose features for that case are all present.

    One scan: every row is expanded into its cases with ``inline`` and rows with a
    missing feature for a case are dropped; other missing values do not matter.
    Completeness is tested on the case's own columns before the expansion, a
    plain conjunction that stays in generated code.
    """
    local = local_wall_time(epoch_seconds_to_ntz("time"), zone)

    per_case = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("case"),
                F.array(*[F.col(f).cast("double") for f in c.features]).alias("features"),
                _calendar_field(c.target, local).alias("label"),
                _complete(c).alias("complete"),
            )
            for c in cases
        ]
    )
    expanded = measurements.select("time", F.inline(per_case))
    return expanded.filter(F.col("complete")).select("case", "time", "features", "label")


def day_holdout(df: DataFrame, every: int = 5) -> Column:
    """True for rows of held-out days: ``(time div 86400) mod every = 0``."""
    return F.pmod(F.floor(F.col("time") / 86400), F.lit(every)) == 0


def cyclic_scores(predictions: DataFrame, cycle: int, names: Sequence[str] = ("exact", "within_1", "within_2"),
                  prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Percent of rows whose cyclic distance min(|p - l|, cycle - |p - l|) is 0, <= 1, <= 2."""
    diff = F.abs(F.col(prediction) - F.col(label))
    d = F.least(diff, F.lit(cycle) - diff)
    return predictions.agg(
        *[(F.avg((d <= k).cast("double")) * 100).alias(name) for k, name in enumerate(names)]
    )


def case_rows(measurements: DataFrame, case: CalendarCase, zone: str = "Europe/Helsinki") -> DataFrame:
    """``time``, ``features`` and ``label`` of one case; only its own columns are read, complete rows only."""
    local = local_wall_time(epoch_seconds_to_ntz("time"), zone)
    return measurements.filter(_complete(case)).select(
        "time",
        F.array(*[F.col(f).cast("double") for f in case.features]).alias("features"),
        _calendar_field(case.target, local).alias("label"),
    )


def calendar_predictions(measurements: DataFrame, case: CalendarCase, zone: str = "Europe/Helsinki",
                         num_trees: int = 50, max_depth: int = 8, seed: int = 7) -> DataFrame:
    """Trains a random forest for one case on the training days and scores the held-out days.

    Returns the held-out rows with ``label``, ``prediction``, ``probability`` and
    ``p_true`` (the probability given to the true label).
    """
    rows = case_rows(measurements, case, zone).select(
        "time",
        array_to_vector("features").alias("fv"),
        # Labels are indexed 0..cycle (months use 1..12); the class count is fixed up front
        # so a label missing from the training days still has a probability slot.
        F.col("label").cast("double").alias("y", metadata={"ml_attr": {"type": "nominal", "num_vals": case.cycle + 1}}),
    )
    train = rows.filter(~day_holdout(rows))
    test = rows.filter(day_holdout(rows))
    model = RandomForestClassifier(
        featuresCol="fv", labelCol="y", numTrees=num_trees, maxDepth=max_depth, seed=seed
    ).fit(train)
    return model.transform(test).select(
        "time",
        F.col("y").alias("label"),
        "prediction",
        "probability",
        F.get(vector_to_array("probability"), F.col("y").cast("int")).alias("p_true"),
    )


def fit_calendar_case(measurements: DataFrame, case: CalendarCase, **options) -> DataFrame:
    """One metrics row for a case: test_rows, accuracy, within_1, within_2 (percent of
    held-out rows whose cyclic distance is 0, <= 1, <= 2) and avg_true_probability."""
    scored = calendar_predictions(measurements, case, **options)
    diff = F.abs(F.col("prediction") - F.col("label"))
    d = F.least(diff, F.lit(float(case.cycle)) - diff)
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        (F.avg((d == 0).cast("double")) * 100).alias("accuracy"),
        (F.avg((d <= 1).cast("double")) * 100).alias("within_1"),
        (F.avg((d <= 2).cast("double")) * 100).alias("within_2"),
        F.avg("p_true").alias("avg_true_probability"),
    ).select(F.lit(case.name).alias("case"), "*")


def calendar_classifier_metrics(
    measurements: DataFrame, cases: Sequence[CalendarCase] = SIX_CASES, parallel_fits: int = 4, **options
) -> DataFrame:
    """One metrics row per case; one distributed forest fit per case.

    The fits are independent, so up to ``parallel_fits`` of them are submitted at
    once from driver threads and their Spark jobs share the executors.  Each fit
    runs many small jobs, one per tree level, so running a few side by side keeps
    the executors busy between those jobs; the bound limits how many cached
    training sets compete for memory.
    """
    with ThreadPoolExecutor(max_workers=parallel_fits) as pool:
        frames = list(pool.map(lambda c: fit_calendar_case(measurements, c, **options), cases))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stand_in_hour_predictions(measurements: DataFrame, zone: str = "Europe/Helsinki") -> DataFrame:
    """Deterministic stand-in predictions for checking cyclic scores: the local hour shifted by
    ``((time div 60) mod 7) - 3`` hours around the 24-hour cycle."""
    local = local_wall_time(epoch_seconds_to_ntz("time"), zone)
    label = F.hour(local)
    shift = F.pmod(F.floor(F.col("time") / 60), F.lit(7)) - 3
    return measurements.select(label.alias("label"), F.pmod(label + shift, F.lit(24)).alias("prediction"))
