"""Train lineage and collection date models on samples labelled by laboratory reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    datediff,
    dayofmonth,
    isnotnull,
    isnull,
    lit,
    stddev_pop,
    unix_date,
    when,
    xxhash64,
)

from strainwise.ml.features import KmerFeatures
from strainwise.operators.matching import as_samples
from strainwise.operators.partitioning import spread
from strainwise.operators.reports import get_latest_reports
from strainwise.storage import materialize, write_text

logger = logging.getLogger(__name__)

# Hold out whole days so that duplicates within a sequencer run do not leak into the test set.
TEST_EVERY_NTH_DAY = 5
HOLDOUT_MODULUS = 4
DATING_FEATURES = 512
REG_PARAMS = (0.005, 0.001, 0.0002)


@dataclass(frozen=True)
class TrainingResult:
    """Predictions for all samples, and the test set score if it could be computed."""

    predictions: DataFrame
    test_score: float | None


def fit_lineage_model(train: DataFrame) -> PipelineModel:
    """Fit naive Bayes on ``sequence`` and ``label``; it adds ``predicted`` and ``probability``.

    Counting k-mers takes one pass and is robust to a few mislabelled rows. Unit vectors compensate
    for each base appearing in many k-mers, which would otherwise make the model overconfident.
    """
    kmer_features = KmerFeatures()
    indexer = StringIndexer(inputCol="label", outputCol="label_no").fit(train)
    estimator = NaiveBayes(labelCol="label_no", smoothing=0.005)
    nb_model = estimator.fit(kmer_features.transform(indexer.transform(train)))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    return PipelineModel([kmer_features, nb_model, label_decoder])


def fit_date_model(
    train: DataFrame, penalties: Sequence[float] = REG_PARAMS
) -> PipelineModel:
    """Fit a ridge regression that predicts ``collected_on`` from ``sequence``. The model adds
    ``predicted_on``, clamped to the range of the training dates.

    Each fit solves the normal equations in one pass over the data. The penalty with the lowest
    validation error is used, or the first one if there are too few rows for a validation split.
    """
    kmer_features = KmerFeatures(slots=DATING_FEATURES)
    labelled = train.select("sequence", unix_date("collected_on").alias("day"))
    min_day, max_day, stddev_days = labelled.agg(
        F.min("day"), F.max("day"), stddev_pop("day")
    ).first()
    is_validation = xxhash64("sequence") % HOLDOUT_MODULUS == 0
    features = materialize(
        kmer_features.transform(labelled).select(
            "features", "day", is_validation.alias("held")
        )
    )
    train_split = features.filter("NOT held")
    validation_split = features.filter("held")

    def fit_ridge(df: DataFrame, penalty: float) -> LinearRegressionModel:
        # Spark divides the penalty by the label's standard deviation, so scale it to compensate.
        estimator = LinearRegression(
            labelCol="day",
            regParam=penalty * stddev_days,
            standardization=False,
            solver="normal",
            maxIter=10**6,
        )
        return estimator.fit(df)

    def compute_validation_mae(penalty: float) -> float:
        predictions = fit_ridge(train_split, penalty).transform(validation_split)
        return predictions.agg(avg(F.abs(col("prediction") - col("day")))).first()[0]

    penalty = penalties[0]
    if not train_split.isEmpty() and not validation_split.isEmpty():
        with ThreadPoolExecutor(len(penalties)) as pool:
            _, penalty = min(
                zip(pool.map(compute_validation_mae, penalties), penalties)
            )
    clamped_day = (
        f"CAST(ROUND(LEAST(GREATEST(prediction, {min_day}), {max_day})) AS INT)"
    )
    date_decoder = SQLTransformer(
        statement=f"SELECT *, DATE_FROM_UNIX_DATE({clamped_day}) AS predicted_on FROM __THIS__"
    )
    return PipelineModel([kmer_features, fit_ridge(features, penalty), date_decoder])


def learn_lineages(
    samples: DataFrame, reports: DataFrame, model_path: str
) -> TrainingResult:
    """Train and save a lineage model, then reload it to predict. The score is test accuracy."""
    labels = get_latest_reports(reports, "lineage").withColumnRenamed(
        "lineage", "label"
    )
    dataset = _assign_splits(samples, labels, "label")
    if (scored := _fit_and_predict(fit_lineage_model, dataset, model_path)) is None:
        return _untrained_result(dataset, predicted="string", confidence="double")
    confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
    predictions = scored.select("sample_id", "role", "label", "predicted", confidence)
    is_correct = (col("predicted") == col("label")).cast("int")
    return _evaluate_predictions(predictions, "accuracy", is_correct, model_path)


def fit_dating_model(
    samples: DataFrame, reports: DataFrame, model_path: str
) -> TrainingResult:
    """Train and save a date model, then reload it to predict. The score is test MAE in days."""
    dataset = _assign_splits(
        samples, get_latest_reports(reports, "collected_on"), "collected_on"
    )
    if (scored := _fit_and_predict(fit_date_model, dataset, model_path)) is None:
        return _untrained_result(dataset, predicted_on="date")
    predictions = scored.select("sample_id", "role", "collected_on", "predicted_on")
    abs_error = F.abs(datediff("predicted_on", "collected_on"))
    return _evaluate_predictions(
        predictions, "mean absolute error in days", abs_error, model_path
    )


def _assign_splits(samples: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    role = (
        when(isnull(label_col), "unlabelled")
        .when(dayofmonth("staged_at") % TEST_EVERY_NTH_DAY == 0, "test")
        .otherwise("train")
    )
    valid_samples = as_samples(samples, "staged_at").filter(isnotnull("sequence"))
    joined = valid_samples.join(labels, "sample_id", "left")
    return materialize(
        spread(joined.select("sample_id", role.alias("role"), label_col, "sequence"))
    )


def _fit_and_predict(
    fit_fn: Callable[[DataFrame], PipelineModel], dataset: DataFrame, model_path: str
) -> DataFrame | None:
    train = dataset.filter("role = 'train'")
    if train.isEmpty():
        return None
    fit_fn(train).save(model_path)
    return PipelineModel.load(model_path).transform(dataset)


def _untrained_result(dataset: DataFrame, **column_types: str) -> TrainingResult:
    logger.warning("there are no train rows, so no model was saved")
    null_columns = {
        name: lit(None).cast(data_type) for name, data_type in column_types.items()
    }
    return TrainingResult(dataset.drop("sequence").withColumns(null_columns), None)


def _evaluate_predictions(
    predictions: DataFrame, metric: str, row_score: Column, model_path: str
) -> TrainingResult:
    """Score the test set and write the result to ``evaluation.json`` in the model directory."""
    score, n_rows = (
        predictions.filter("role = 'test'").agg(avg(row_score), count("*")).first()
    )
    logger.info("%s on %d test rows: %s", metric, n_rows, score)
    report = json.dumps({"metric": metric, "n_test_rows": n_rows, "score": score})
    write_text(predictions.sparkSession, f"{model_path}/evaluation.json", report)
    return TrainingResult(predictions, score)
