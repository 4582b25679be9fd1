"""Class-name files: line n (from 0) names class position n."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LABEL_FILE = "labels-main.txt"


def split_lines(body):
    """Lines of a text body: a leading byte-order mark is dropped, lines end at
    LF, a CR before the LF (or at the very end) is dropped, and the empty text
    after a final line end is not a line."""
    text = F.regexp_replace(body, "^\ufeff", "")
    parts = F.split(text, "\n", -1)
    parts = F.when(F.element_at(parts, -1) == F.lit(""),
                   F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return F.transform(parts, lambda line: F.regexp_replace(line, r"\r\z", ""))


def label_vocabulary(label_files: DataFrame, file_name: str = DEFAULT_LABEL_FILE) -> DataFrame:
    """(label_idx INT, label STRING) for one class-name file.

    Names are kept verbatim and never deduplicated: two positions may share a
    name, and lookups are by position only.
    """
    return (label_files.where(F.col("file_name") == F.lit(file_name))
            .select(F.posexplode(split_lines(F.col("body"))).alias("label_idx", "label"))
            .select(F.col("label_idx").cast("int"), "label"))


def vocabulary_size(vocab: DataFrame) -> int:
    """Number of class names."""
    return vocab.count()
