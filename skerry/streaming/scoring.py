"""Score a stream of prediction requests with a registered model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.ml.registry import ModelRegistry
from skerry.streaming.runner import Pace, run_stream


def score_requests(
    requests: DataFrame,
    registry: ModelRegistry,
    model_name: str,
    output: str,
    trigger: Pace = Pace(),
    *,
    positional: str | None = None,
) -> DataFrame:
    """Score a stream of requests with a registered model, and return all predictions written so far.

    Requests contain either the model's input columns or its features in order in the array column named by
    ``positional``. Each output row has the request's non-feature columns, the prediction, and an ``outcome``:
    ``scored``, or ``rejected`` for a missing or infinite feature or an array of the wrong length.
    """
    model = registry.load(model_name)
    if positional:
        model = model.by_position(positional)
    outcome = (
        F.when(model.features.usable(), "scored").otherwise("rejected").alias("outcome")
    )
    passthrough_columns = requests.drop(*model.features.columns).columns
    predictions = model.predict(requests).select(
        *passthrough_columns, outcome, model.prediction
    )
    run_stream(
        predictions.writeStream.format("parquet").option("path", f"{output}/answers"),
        output,
        trigger,
    )
    return requests.sparkSession.read.schema(predictions.schema).parquet(
        f"{output}/answers"
    )
