"""Scoring prepared images with a caller-supplied classification model.

The model is supplied as ``make_predict_fn``, the factory that
``pyspark.ml.functions.predict_batch_udf`` expects: it is called once per
Python worker to load the model and returns a function from a batch of
``(n, 224, 224, 3)`` float32 tensors to an ``(n, n_classes)`` array. Spark
feeds it Arrow batches of ``batch_size`` images; the model is never
reloaded per image and tensors never leave the executor's Python worker.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.operators.images import TARGET_SIZE

PredictFn = Callable[[np.ndarray], np.ndarray]


def checked(make_predict_fn: Callable[[], PredictFn]) -> Callable[[], PredictFn]:
    """Wrap a model so each batch must come back with shape [batch, N]."""

    def make() -> PredictFn:
        predict = make_predict_fn()

        def run(batch: np.ndarray) -> np.ndarray:
            out = np.asarray(predict(batch), dtype=np.float32)
            if out.ndim != 2 or out.shape[0] != batch.shape[0]:
                raise ValueError(f"model returned shape {out.shape}, expected [{batch.shape[0]}, N]")
            return out

        return run

    return make


def score_tensors(tensors: DataFrame, make_predict_fn: Callable[[], PredictFn], batch_size: int = 32,
                  size: int = TARGET_SIZE) -> DataFrame:
    """(path, scores): one score vector per prepared tensor."""
    scorer = predict_batch_udf(checked(make_predict_fn), return_type=T.ArrayType(T.FloatType()),
                               batch_size=batch_size, input_tensor_shapes=[[size, size, 3]])
    return tensors.select("path", scorer(F.col("pixels")).alias("scores"))
