"""Score-vector expressions: arg-max, confidence, validity and runner-up.

All JVM-side higher-order functions, so they stay in whole-stage codegen and
never move a vector into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark ranks NaN above every number, so vectors holding NaN are rejected
# before arg-max is trusted.


def hundred() -> Column:
    """100 as a 32-bit float, so scaling stays in float arithmetic."""
    return F.lit(100.0).cast("float")


def has_nan(scores: Column) -> Column:
    """True when any score is NaN."""
    return F.exists(scores, lambda x: F.isnan(x))


def usable(scores: Column) -> Column:
    """True for a non-null, non-empty vector without NaN."""
    return scores.isNotNull() & (F.size(scores) > 0) & ~F.coalesce(has_nan(scores), F.lit(False))


def top_index(scores: Column) -> Column:
    """0-based position of the highest score; the first wins a tie."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def confidence_percent(scores: Column) -> Column:
    """Top score times 100 in 32-bit float arithmetic, not rounded."""
    return (F.array_max(scores) * hundred()).cast("float")


def vector_reject_reason(scores: Column, n_labels: int) -> Column:
    """Why a vector cannot give a prediction, or null when it can."""
    return (F.when(scores.isNull(), F.lit("null_scores"))
            .when(F.size(scores) == 0, F.lit("empty_scores"))
            .when(has_nan(scores), F.lit("nan_score"))
            .when(F.size(scores) != F.lit(n_labels), F.lit("width_mismatch")))


def runner_up_index(scores: Column, top_idx: Column) -> Column:
    """First position other than ``top_idx`` holding the largest remaining score."""
    masked = F.transform(scores, lambda x, i: F.when(i != top_idx, x))
    return (F.array_position(masked, F.array_max(masked)) - 1).cast("int")


def score_at(scores: Column, idx: Column) -> Column:
    """The score at a 0-based position."""
    return F.element_at(scores, idx + 1)


def confidence_band(probability: Column) -> Column:
    """Ten-point band 0..9 of a percentage; 100 falls in band 9."""
    return F.least(F.floor(probability / F.lit(10.0)), F.lit(9)).cast("int")
