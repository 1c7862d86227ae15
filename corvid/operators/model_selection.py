"""Choice of a kind of classifier per calendar case by cross-validation over whole days.

Days are dealt to five groups.  One is for the final test and isn't read before the
choice is made; the others are the folds.  All rows of a day share its weather, so
splitting days would let a model recognise them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from types import MappingProxyType

from pyspark.ml.base import Estimator
from pyspark.ml.classification import NaiveBayes, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.operators.ml import SIX_CASES, CalendarCase, case_rows

FOREST = "random_forest"

#: Kinds of classifier to choose from; on equal accuracy the first wins.
KINDS: Mapping[str, Callable[[], Estimator]] = MappingProxyType({
    FOREST: lambda: RandomForestClassifier(numTrees=50, maxDepth=8, seed=7),
    "naive_bayes": lambda: NaiveBayes(modelType="gaussian"),
})

SCHEMA = "case string, train_rows long, test_rows long, classifier string, cv_accuracy double, forest_cv_accuracy double, test_accuracy double"


def day_group(groups: int = 5):
    """The group (0 to ``groups`` - 1) of a row's UTC day."""
    return F.pmod(F.floor(F.col("time") / 86400), F.lit(groups)).cast("int")


def right_predictions(train: DataFrame, labels: Sequence[int], unseen: DataFrame, kind: Callable[[], Estimator]) -> int:
    """How many ``unseen`` rows a new model fitted on ``train`` labels right; none if there is nothing to fit on.

    ``labels`` are those found in ``train``.  They are numbered by their order, as the classifiers expect them without gaps.
    """
    if not labels:
        return 0
    if len(labels) == 1:
        return unseen.where(F.col("label") == labels[0]).count()
    known = F.array(*map(F.lit, labels))
    number = (F.array_position(known, F.col("label")) - 1).cast("double")
    fitted = kind().setFeaturesCol("features").setLabelCol("number").fit(train.withColumn("number", number))
    predicted = fitted.transform(unseen).select("label", F.get(known, F.col("prediction").cast("int")).alias("predicted"))
    return predicted.where("label = predicted").count()


def select_for_case(
    measurements: DataFrame, case: CalendarCase, kinds: Mapping[str, Callable[[], Estimator]] = KINDS,
    zone: str = "Europe/Helsinki", groups: int = 5,
) -> tuple | None:
    """The result row of one case, or None if it has no training rows."""
    rows = case_rows(measurements, case, zone).select("label", array_to_vector("features").alias("features"), day_group(groups).alias("fold"))
    rows = rows.persist()
    try:
        counts = {(r["fold"], r["label"]): r["count"] for r in rows.groupBy("fold", "label").count().collect()}
        test_rows = sum(n for (fold, _), n in counts.items() if fold == 0)
        train_rows = sum(counts.values()) - test_rows

        def right(tested: int, kind: str) -> int:
            """Right predictions in one fold by a model of the other training folds."""
            train = rows.where((F.col("fold") > 0) & (F.col("fold") != tested))
            labels = sorted({label for fold, label in counts if fold not in (0, tested)})
            return right_predictions(train, labels, rows.where(F.col("fold") == tested), kinds[kind])

        if not train_rows:
            return None
        folds = sorted({fold for fold, _ in counts if fold > 0})
        accuracy = {kind: 100 * sum(right(fold, kind) for fold in folds) / train_rows for kind in kinds}
        best = max(accuracy, key=accuracy.get)
        tested = 100 * right(0, best) / test_rows if test_rows else None
        return case.name, train_rows, test_rows, best, accuracy[best], accuracy[FOREST], tested
    finally:
        rows.unpersist()


def calendar_model_selection(
    measurements: DataFrame, cases: Sequence[CalendarCase] = SIX_CASES, parallel_cases: int = 4, **options
) -> DataFrame:
    """Per case: the kind of classifier with the highest cross-validated accuracy, and its accuracy on the test days.

    The winner is fitted again on all training rows.  Accuracies are percentages; a fold whose
    other folds are empty counts as missed, and ``test_accuracy`` is NULL without test
    rows.  Cases without training rows have no row.  Up to ``parallel_cases`` cases run side by side.
    """
    with ThreadPoolExecutor(parallel_cases) as pool:
        found = list(pool.map(lambda case: select_for_case(measurements, case, **options), cases))
    return measurements.sparkSession.createDataFrame([row for row in found if row], SCHEMA)
