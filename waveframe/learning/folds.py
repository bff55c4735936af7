"""Cross-fitted classification: each record is predicted by a model that was not trained on it."""

from functools import partial, reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod

from waveframe.sources.scratch import materialize
from waveframe.threads import run_in_parallel

NUM_FOLDS = 3
_MAX_ITERATIONS = 40


def cross_fit(
    examples: DataFrame, label_col: str, prediction_col: str, penalty: float
) -> tuple[DataFrame, dict[int, PipelineModel]]:
    """Predict ``label_col`` from the ``inputs`` array by multinomial logistic regression, holding out each fold in turn.

    Returns the examples with ``fold`` and ``prediction_col`` added, and the model used for each fold. Unlabelled
    examples are scored but excluded from training. The prediction is null if the other folds contain no labels.
    """
    examples = materialize(
        examples.withColumn("fold", pmod("record_id", lit(NUM_FOLDS)).cast("int")),
        "examples",
    )
    examples = examples.withColumn("features", array_to_vector("inputs")).drop("inputs")
    labelled = examples.filter(col(label_col).isNotNull())
    labels_by_fold = labelled.select("fold", label_col).distinct().collect()

    def fit_fold(fold: int) -> PipelineModel | None:
        labels = sorted({row[label_col] for row in labels_by_fold if row.fold != fold})
        if not labels:
            return None
        label_indexer = StringIndexerModel.from_labels(labels, label_col, "label")
        label_decoder = IndexToString(
            inputCol="prediction", outputCol=prediction_col, labels=labels
        )
        classifier = LogisticRegression(
            family="multinomial", regParam=penalty, maxIter=_MAX_ITERATIONS, tol=1e-3
        )
        return Pipeline(stages=[classifier, label_decoder]).fit(
            label_indexer.transform(labelled.filter(col("fold") != fold))
        )

    def predict_fold(fold: int) -> DataFrame:
        held_out = examples.filter(col("fold") == fold)
        if fold not in models:
            return held_out.withColumn(prediction_col, lit(None).cast("string"))
        return (
            models[fold].transform(held_out).select(*examples.columns, prediction_col)
        )

    fitted = run_in_parallel(*(partial(fit_fold, fold) for fold in range(NUM_FOLDS)))
    models = {fold: model for fold, model in enumerate(fitted) if model is not None}
    return (
        reduce(DataFrame.unionByName, map(predict_fold, range(NUM_FOLDS))).drop(
            "features"
        ),
        models,
    )


def precision_and_recall(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return the label count, prediction count, ``precision`` and ``recall`` for each ``class``."""
    confusion = predictions.groupBy(label_col, prediction_col).count()
    class_counts = confusion.selectExpr(
        "*",
        f"explode(array_distinct(array_compact(array({label_col}, {prediction_col})))) AS class",
    )
    n_true, n_predicted = (
        f"sum(if({column} = class, count, 0))" for column in (label_col, prediction_col)
    )
    n_correct = f"sum(if({label_col} = {prediction_col}, count, 0))"
    return class_counts.groupBy("class").agg(
        expr(f"{n_true} AS n_true"),
        expr(f"{n_predicted} AS n_predicted"),
        expr(f"try_divide({n_correct}, {n_predicted}) AS precision"),
        expr(f"try_divide({n_correct}, {n_true}) AS recall"),
    )
