"""The detection core: existence filter, per-file verdicts, routing.

Plan shape. Everything that depends only on a stored file (its length, whether
it decodes, its logged score vector, the label) is computed once per file in
a narrow per-file table. Events then take a single equi-join on the path.
Events never carry pixels or vectors, so the one shuffle of the large event
table moves only its own narrow columns; AQE splits hot paths (many events
share an image) and switches to a broadcast when the verdict side is small
at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import scores as S
from tidewatch.operators.images import probe_files
from tidewatch.sources.labels import label_vocabulary, vocabulary_size
from tidewatch.sources.tables import Tables

DEFAULT_WATCHLIST = ("speedboat",)

def existing_events(events: DataFrame, image_files: DataFrame) -> DataFrame:
    """Events whose source_file equals a stored path byte for byte."""
    paths = image_files.select(F.col("path").alias("source_file"))
    return events.join(paths, on="source_file", how="left_semi")


def missing_events(events: DataFrame, image_files: DataFrame) -> DataFrame:
    """Events whose source_file is null or names no stored path."""
    paths = image_files.select(F.col("path").alias("source_file"))
    return events.join(paths, on="source_file", how="left_anti")


def vector_verdicts(model_outputs: DataFrame, vocab: DataFrame, n_labels: int) -> DataFrame:
    """Per scored path: top_idx, probability, label and a reject reason.

    The small derived columns are computed before the de-duplication, so the
    shuffle on source_file moves no score vectors.
    """
    per_row = model_outputs.select(
        "source_file",
        S.vector_reject_reason(F.col("scores"), n_labels).alias("vector_reason"),
        F.when(S.usable(F.col("scores")), S.top_index(F.col("scores"))).alias("top_idx"),
        F.when(S.usable(F.col("scores")), S.confidence_percent(F.col("scores"))).alias("probability"),
    ).dropDuplicates(["source_file"])
    labels = F.broadcast(vocab.select(F.col("label_idx").alias("top_idx"), "label"))
    return per_row.join(labels, on="top_idx", how="left")


def file_verdicts(image_files: DataFrame, model_outputs: DataFrame, vocab: DataFrame,
                  n_labels: int) -> DataFrame:
    """Per stored path: the detection outcome shared by every event naming it.

    reason, first that applies: empty_file, unreadable_image, no_scores,
    bad_scores; label and probability are set only when reason is null.
    """
    files = probe_files(image_files)
    vectors = vector_verdicts(model_outputs, vocab, n_labels).withColumnRenamed("source_file", "path")
    joined = files.join(vectors, on="path", how="left")
    reason = (F.when(F.col("length") == 0, F.lit("empty_file"))
              .when(~F.col("valid"), F.lit("unreadable_image"))
              .when(F.col("vector_reason").isNull() & F.col("top_idx").isNull(), F.lit("no_scores"))
              .when(F.col("vector_reason").isNotNull(), F.lit("bad_scores")))
    return joined.select(
        F.col("path").alias("source_file"),
        F.lit(True).alias("stored"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("label")).alias("label"),
        F.when(reason.isNull(), F.col("probability")).cast("float").alias("probability"),
    )


def route_column(label, watchlist: Sequence[str]):
    """'alert' for an exact, case-sensitive watchlist match, else 'track'."""
    return F.when(label.isin(list(watchlist)), F.lit("alert")).otherwise(F.lit("track"))


def apply_verdicts(events: DataFrame, verdicts: DataFrame,
                   watchlist: Sequence[str] = DEFAULT_WATCHLIST) -> DataFrame:
    """Inner-join events to per-file verdicts and route each kept event.

    Events naming no stored file vanish here (the existence filter); the
    rest come out once each with route 'alert', 'track' or 'reject'.
    """
    joined = events.join(verdicts, on="source_file", how="inner")
    route = (F.when(F.col("reason").isNotNull(), F.lit("reject"))
             .otherwise(route_column(F.col("label"), watchlist)))
    return joined.withColumn("route", route)


class Detection:
    """The detection job's inputs and shared sub-results for one table folder."""

    def __init__(self, tables: Tables, watchlist: Sequence[str] = DEFAULT_WATCHLIST,
                 label_file: str = "labels-main.txt", model_outputs: DataFrame | None = None):
        """``model_outputs`` replaces the logged outputs, e.g. with live scores."""
        self.tables = tables
        self.watchlist = tuple(watchlist)
        self.model_outputs = tables.model_outputs if model_outputs is None else model_outputs
        self.vocab = label_vocabulary(tables.label_files, label_file)
        self._n_labels: int | None = None

    @property
    def n_labels(self) -> int:
        if self._n_labels is None:
            self._n_labels = vocabulary_size(self.vocab)
        return self._n_labels

    def verdicts(self, for_events: DataFrame | None = None) -> DataFrame:
        """Per-file verdicts; with ``for_events``, only for the paths those
        events name, so a micro-batch probes and scores just its own files."""
        files, outputs = self.tables.image_files, self.model_outputs
        if for_events is not None:
            paths = for_events.select("source_file").where(F.col("source_file").isNotNull()).distinct()
            files = files.join(paths.withColumnRenamed("source_file", "path"), on="path", how="left_semi")
            outputs = outputs.join(paths, on="source_file", how="left_semi")
        return file_verdicts(files, outputs, self.vocab, self.n_labels)

    def events(self) -> DataFrame:
        return self.tables.camera_events

    def classified(self, events: DataFrame | None = None, only_named_files: bool = False) -> DataFrame:
        """Kept events with all their own columns plus route, label,
        probability and reason."""
        events = self.events() if events is None else events
        verdicts = self.verdicts(events if only_named_files else None)
        return apply_verdicts(events, verdicts, self.watchlist)

    def detections(self, events: DataFrame | None = None) -> DataFrame:
        """The job's result rows: msg_offset, camera_id, route, label,
        probability, reason."""
        return self.classified(events).select(
            "msg_offset", "camera_id", "route", "label", "probability", "reason")

    def routed(self, routes: Sequence[str], events: DataFrame | None = None) -> DataFrame:
        return self.classified(events).where(F.col("route").isin(list(routes)))

    def outcome_counts(self, events: DataFrame | None = None) -> DataFrame:
        """One row: input, dropped, rejected, alerts, tracked, in one pass.

        A left join keeps every message; its file's verdict (or none) decides
        the outcome, and a single global aggregation counts them all.
        """
        events = self.events() if events is None else events
        outcome = events.select("msg_offset", "source_file").join(
            self.verdicts(), on="source_file", how="left")
        watch = list(self.watchlist)
        classified = F.col("reason").isNull() & F.col("stored").isNotNull()
        return outcome.agg(
            F.count(F.lit(1)).alias("input"),
            F.count_if(F.col("stored").isNull()).alias("dropped"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
            F.count_if(classified & F.col("label").isin(watch)).alias("alerts"),
            F.count_if(classified & ~F.coalesce(F.col("label").isin(watch), F.lit(False))).alias("tracked"))
