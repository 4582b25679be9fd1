"""Jobs that score images live with a caller-supplied model."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import scores as S
from tidewatch.operators import images, inference, sinks
from tidewatch.operators.detection import DEFAULT_WATCHLIST, Detection
from tidewatch.plans.detection import RESULT_COLUMNS, publish_detections
from tidewatch.session import fresh_dir
from tidewatch.sources import labels as L
from tidewatch.sources.tables import Tables


def score_images(spark: SparkSession, tables_dir: str, make_predict_fn: Callable, batch_size: int = 32,
                 output_dir: str | None = None) -> DataFrame:
    """Score every decodable stored image: decode, resize, normalise, predict.

    The scores are written once (the expensive stage) and read back.
    """
    out = output_dir or fresh_dir(spark, "image-scores")
    tensors = images.prepared_tensors(Tables(spark, tables_dir).image_files)
    sinks.write_table(inference.score_tensors(tensors, make_predict_fn, batch_size), out)
    return spark.read.parquet(out)


def image_inference_batch(spark: SparkSession, tables_dir: str, make_predict_fn: Callable,
                          batch_size: int = 32, output_dir: str | None = None) -> DataFrame:
    """Score every stored image and write its label and confidence.

    Label lookup and confidence are the same JVM expressions as for logged
    outputs; vectors whose width differs from the label file are rejected.
    """
    out = output_dir or fresh_dir(spark, "image-inference")
    scored = score_images(spark, tables_dir, make_predict_fn, batch_size, f"{out}/scores")
    vocab = L.label_vocabulary(Tables(spark, tables_dir).label_files)
    n_labels = L.vocabulary_size(vocab)
    per_file = scored.select(
        "path", S.vector_reject_reason(F.col("scores"), n_labels).alias("reason"),
        F.when(S.usable(F.col("scores")), S.top_index(F.col("scores"))).alias("top_idx"),
        F.when(S.usable(F.col("scores")), S.confidence_percent(F.col("scores"))).alias("probability"))
    names = F.broadcast(vocab.select(F.col("label_idx").alias("top_idx"), "label"))
    labelled = per_file.join(names, on="top_idx", how="left").select(
        "path", F.when(F.col("reason").isNull(), F.col("label")).alias("label"),
        F.when(F.col("reason").isNull(), F.col("probability")).alias("probability"), "reason")
    sinks.write_table(labelled, f"{out}/labels")
    return spark.read.parquet(f"{out}/labels")


def detection_with_model(spark: SparkSession, tables_dir: str, make_predict_fn: Callable,
                         watchlist: Sequence[str] = DEFAULT_WATCHLIST, batch_size: int = 32,
                         output_dir: str | None = None) -> DataFrame:
    """The detection job with live scoring instead of logged outputs.

    Only stored files that some event names are scored, each once however
    many events share it; events then join the per-file verdicts as usual.
    """
    out = output_dir or fresh_dir(spark, "detection-model")
    tables = Tables(spark, tables_dir)
    named = tables.camera_events.select(F.col("source_file").alias("path")).where(F.col("path").isNotNull())
    files = tables.image_files.join(named.distinct(), on="path", how="left_semi")
    tensors = images.prepared_tensors(files)
    sinks.write_table(inference.score_tensors(tensors, make_predict_fn, batch_size)
                      .withColumnRenamed("path", "source_file"), f"{out}/scores")
    detection = Detection(tables, watchlist, model_outputs=spark.read.parquet(f"{out}/scores"))
    sinks.write_table(detection.classified(), f"{out}/classified")
    classified = spark.read.parquet(f"{out}/classified")
    publish_detections(classified, tables.image_files, out, 0)
    return spark.read.parquet(f"{out}/result").select(*RESULT_COLUMNS)
