"""Choosing a kind of classifier: the choice never depends on test days, and accuracies match plain counts."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.sql import functions as F

from corvid.operators import ml
from corvid.operators.model_selection import FOREST, calendar_model_selection, right_predictions, select_for_case
from corvid.plans.ml import CALENDAR_DATASET_SQL
from corvid.sources.readers import read_table
from tests.compare import duck

#: Small stand-ins, so that the tests of the choice itself are fast.
KINDS = {FOREST: lambda: DecisionTreeClassifier(maxDepth=1), "naive_bayes": lambda: NaiveBayes(modelType="gaussian")}
CASE = ml.CalendarCase("solar_hour", ("power_solar_panels",), "hour")


def measurements(spark, day=lambda hour: float(hour), days=range(10)):
    """Made up for the test: hourly rows whose solar power tells the hour."""
    rows = [(d * 86400 + h * 3600, day(h) + d % 3 * 0.1) for d in days for h in range(0, 24, 4)]
    return spark.createDataFrame(rows, "time long, power_solar_panels double")


def test_the_better_kind_wins_and_is_tested_once(spark):
    got = select_for_case(measurements(spark), CASE, KINDS, zone="UTC")
    assert got[:4] == ("solar_hour", 48, 12, "naive_bayes")
    assert got[4] == 100 and got[5] < 50 and got[6] == 100


def test_test_days_do_not_change_the_choice(spark):
    rows = measurements(spark)
    is_test = F.pmod(F.floor(F.col("time") / 86400), F.lit(5)) == 0
    changed = rows.withColumn("power_solar_panels", F.when(is_test, -F.col("power_solar_panels")).otherwise(F.col("power_solar_panels")))
    before, after = (select_for_case(r, CASE, KINDS, zone="UTC") for r in (rows, changed))
    assert before[:6] == after[:6] and after[6] < before[6]


def test_few_rows(spark):
    assert select_for_case(measurements(spark, days=[0, 5]), CASE, KINDS) is None
    assert calendar_model_selection(measurements(spark, days=[]), [CASE], kinds=KINDS).count() == 0
    one_day = select_for_case(measurements(spark, days=[1]), CASE, KINDS)  # no other fold to learn from
    assert one_day == ("solar_hour", 6, 0, FOREST, 0.0, 0.0, None)
    same = measurements(spark).select("time", F.lit(7).alias("label"))
    assert right_predictions(same, [7], same, KINDS[FOREST]) == 60


def test_chosen_models_beat_the_most_frequent_month(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    case = ml.SIX_CASES[2]
    name, train_rows, test_rows, _, cv, forest_cv, tested = select_for_case(read_table(spark, data_dir, "minute_measurements"), case)
    _, rows = duck(data_dir, f"""WITH d AS ({CALENDAR_DATASET_SQL})
        SELECT (time // 86400) % 5 = 0 AS test, label, count(*) AS n FROM d WHERE "case" = '{name}' GROUP BY 1, 2""")
    test = [n for is_test, _, n in rows if is_test]
    assert (train_rows, test_rows) == (sum(n for is_test, _, n in rows if not is_test), sum(test))
    assert cv >= forest_cv and tested > 100 * max(test) / sum(test)
    assert tested * test_rows / 100 == pytest.approx(round(tested * test_rows / 100))
