"""Regression model that predicts batch processing time from batch size and host load."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    stddev,
    xxhash64,
)

from tidesift import storage
from tidesift.functions.missing import is_finite
from tidesift.scratch import checkpoint_with_total

logger = logging.getLogger(__name__)

FEATURES = ("rows_processed", "batch_size", "cpu_usage", "memory_mb")
HOLD_OUT_EVERY = 5

# CPU contention slows down every row, so model it as an interaction with row count rather than an additive effect.
_CPU_FRACTION_SQL = "least(greatest(cpu_usage / 100, 0), 1)"
_CONTENTION_TERMS = {
    "rows_by_cpu": f"rows_processed * {_CPU_FRACTION_SQL}",
    "rows_by_cpu_squared": f"rows_processed * pow({_CPU_FRACTION_SQL}, 2)",
}
_VALIDATE_EVERY = 3
_MIN_GAIN = 0.1


class TrainedModel(NamedTuple):
    """Training result. ``model`` is ``None`` without training rows, as is ``held_out_error`` without held-out rows."""

    model: PipelineModel | None
    predictions: DataFrame
    held_out_error: float | None


def predict_batch_times(model: PipelineModel, log: DataFrame) -> DataFrame:
    """Return the log rows where all four features are finite, adding ``predicted_time`` in seconds."""
    return model.transform(_filter_finite(log, FEATURES)).select(
        *log.columns, "predicted_time"
    )


def train_batch_time_model(log: DataFrame, output_dir: str) -> TrainedModel:
    """Train on rows whose ``seq`` is not divisible by five and compute the mean absolute error on the rest.

    The model is saved to ``output_dir/model`` for ``PipelineModel.load``, and the error to ``output_dir/quality.json``.
    """
    timed = _filter_finite(log, ["processing_time", *FEATURES]).where(
        col("processing_time") > 0
    )
    dataset = timed.select(
        "seq",
        (col("seq") % HOLD_OUT_EVERY == 0).alias("held_out"),
        "processing_time",
        *FEATURES,
    )
    training, n_training = checkpoint_with_total(dataset.where(~col("held_out")))
    if not n_training:
        return TrainedModel(
            None,
            dataset.withColumn("predicted_time", lit(None).cast("double")).drop(
                *FEATURES
            ),
            None,
        )

    model = _select_model(training)
    predictions = predict_batch_times(model, dataset).drop(*FEATURES)
    mae = _mean_absolute_error(predictions.where("held_out"))
    logger.info(
        "The batch time model is off by %s seconds on average on held-out lines.", mae
    )

    def save_artifacts(staging_dir: str) -> None:
        model.save(f"{staging_dir}/model")
        storage.write_json(
            log.sparkSession,
            f"{staging_dir}/quality.json",
            {"held_out_mean_absolute_error": mae},
        )

    storage.publish(log.sparkSession, output_dir, save_artifacts)
    return TrainedModel(model, predictions, mae)


def _filter_finite(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    return log.where(
        least(
            *(
                coalesce(is_finite(col(name).cast("double")), lit(False))
                for name in columns
            )
        )
    )


def _mean_absolute_error(predictions: DataFrame) -> float | None:
    return predictions.agg(
        avg(F.abs(col("predicted_time") - col("processing_time")))
    ).first()[0]


def _select_model(training: DataFrame) -> PipelineModel:
    """Fit a linear model, adding the contention terms only if they significantly improve it on a validation fold.

    The error must fall by more than both ``_MIN_GAIN`` times the baseline error and three standard errors of the gain.
    """
    is_validation = pmod(xxhash64("seq"), lit(_VALIDATE_EVERY)) == 0
    train_fold = training.where(~is_validation)
    val_fold = training.where(is_validation)
    if train_fold.isEmpty():
        return _fit_least_squares(training, {})
    error = F.abs(col("predicted_time") - col("processing_time"))
    for name, terms in {"plain": {}, "richer": _CONTENTION_TERMS}.items():
        val_fold = (
            _fit_least_squares(train_fold, terms)
            .transform(val_fold)
            .select(*val_fold.columns, error.alias(name))
        )
    gain = col("plain") - col("richer")
    required_gain = greatest(
        _MIN_GAIN * avg("plain"), 3 * stddev(gain) / sqrt(count("*"))
    )
    [is_significant] = val_fold.agg(
        stddev(gain).isNotNull() & (avg(gain) > required_gain)
    ).first()
    return _fit_least_squares(training, _CONTENTION_TERMS if is_significant else {})


def _fit_least_squares(training: DataFrame, terms: dict[str, str]) -> PipelineModel:
    """Fit a linear regression with the normal equation solver, which needs only one pass over the data."""
    expressions = ", ".join(["*", *(f"{sql} AS {name}" for name, sql in terms.items())])
    stages = [
        SQLTransformer(statement=f"SELECT {expressions} FROM __THIS__"),
        VectorAssembler(inputCols=[*FEATURES, *terms], outputCol="features"),
    ]
    regression = LinearRegression(
        labelCol="processing_time",
        predictionCol="predicted_time",
        solver="normal",
        regParam=1e-9,
    )
    return PipelineModel(
        [*stages, regression.fit(PipelineModel(stages).transform(training))]
    )
