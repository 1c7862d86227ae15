"""Regression against SQL least squares; classification against its stated laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from corvid.operators import ml as mlops
from corvid.plans import ml
from corvid.plans.inspect import plan_text
from corvid.sources.readers import read_table
from tests.compare import assert_same, duck

CASES = [
    ("regression_split", ml.REGRESSION_SPLIT_SQL, 1e-9),
    ("linear_regression_fit", ml.LINEAR_REGRESSION_FIT_SQL, 1e-7),
    ("regression_predictions", ml.REGRESSION_PREDICTIONS_SQL, 1e-7),
    ("regression_rmse", ml.REGRESSION_RMSE_SQL, 1e-7),
    ("regression_predict_new", ml.REGRESSION_PREDICT_NEW_SQL, 1e-7),
    ("calendar_dataset", ml.CALENDAR_DATASET_SQL, 1e-9),
    ("cyclic_accuracy", ml.CYCLIC_ACCURACY_SQL, 1e-9),
]


@pytest.mark.parametrize("name,sql,tol", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql, tol):
    assert_same(getattr(ml, name)(spark, sf001), sf001, sql, tol=tol)


@pytest.mark.parametrize("name,sql,tol", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql, tol):
    assert_same(getattr(ml, name)(spark, odd_dir), odd_dir, sql, tol=tol)


def test_split_is_complete_and_disjoint(spark, sf001):
    split = ml.regression_split(spark, sf001)
    assert split.count() == split.select("point_id").distinct().count()
    assert {r.split for r in split.select("split").distinct().collect()} == {"train", "test"}


def test_random_split_is_complete_disjoint_and_near_the_weights(spark, sf001):
    split = ml.regression_random_split(spark, sf001)
    ids = split.select("point_id")
    assert ids.count() == ids.distinct().count() == ml._points(spark, sf001).count()
    share = split.filter(F.col("split") == "test").count() / ids.count()
    assert 0.15 < share < 0.25


def test_cyclic_scores_never_fall(spark):
    rows = [(0, 23), (0, 1), (5, 5), (12, 14), (3, 20)]
    df = spark.createDataFrame(rows, "label int, prediction int")
    r = mlops.cyclic_scores(df, 24).first()
    assert (r.exact, r.within_1, r.within_2) == (20.0, 60.0, 80.0)


@pytest.fixture(scope="module")
def metrics(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return data_dir, ml.calendar_classifier_metrics(spark, data_dir).collect()


def test_classifier_metrics_laws(metrics):
    _, rows = metrics
    assert [r.case for r in rows] == [c.name for c in mlops.SIX_CASES]
    for r in rows:
        assert r.test_rows > 0
        assert 0 <= r.accuracy <= r.within_1 <= r.within_2 <= 100
        assert 0 <= r.avg_true_probability <= 1


def test_forest_beats_majority_on_all_features(spark, metrics):
    data_dir, rows = metrics
    by_case = {r.case: r for r in rows}
    for case in ("all_month", "all_hour"):
        _, freq = duck(
            data_dir,
            f"""WITH d AS ({ml.CALENDAR_DATASET_SQL})
            SELECT 100.0 * max(n) / sum(n) FROM (
              SELECT label, count(*) AS n FROM d
              WHERE "case" = '{case}' AND (time // 86400) % 5 = 0 GROUP BY label)""",
        )
        assert by_case[case].accuracy > float(freq[0][0]), case


def test_accuracy_agrees_with_the_built_in_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    case = mlops.SIX_CASES[2]
    scored = mlops.calendar_predictions(read_table(spark, data_dir, "minute_measurements"), case).cache()
    built_in = MulticlassClassificationEvaluator(metricName="accuracy", labelCol="label").evaluate(scored)
    ours = mlops.cyclic_scores(scored, case.cycle).first().exact
    assert abs(built_in * 100 - ours) < 1e-9
    scored.unpersist()


def test_report_has_a_row_for_each_case(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = ml.classification_report(spark, data_dir).collect()
    assert [r.case for r in rows] == [c.name for c in ml.REPORT_CASES]
    held_out = read_table(spark, data_dir, "minute_measurements").where("pmod(time div 86400, 5) = 0")
    for r, case in zip(rows, ml.REPORT_CASES):
        assert r.test_rows == held_out.dropna(subset=list(case.features)).count()
        assert 0 <= r.accuracy <= r.within_1 <= r.within_2 <= 100
        assert 0 < r.avg_true_probability < 1


def test_a_case_reads_only_its_own_columns(spark, sf0001):
    plan = plan_text(mlops.case_rows(read_table(spark, sf0001, "minute_measurements"), ml.REPORT_CASES[-1]))
    assert "ReadSchema: struct<time:bigint,temperature:double>" in plan
    assert "IsNotNull(temperature)" in plan
