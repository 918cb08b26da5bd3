"""Dashboard rules for sentiment numbers: rounding, classes and colours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Class thresholds, inclusive: >= POSITIVE is positive, <= NEGATIVE negative.
POSITIVE_AT = 0.3
NEGATIVE_AT = -0.3

#: Chart colours per class, as RGB; the border is opaque, the fill 0.2 alpha.
CLASS_RGB = {
    "positive": "0, 255, 0",
    "negative": "255, 0, 0",
    "neutral": "202, 179, 136",
}
BORDER_ALPHA = "1"
FILL_ALPHA = "0.2"


def round_half_even(x: Column, decimals: int) -> Column:
    """Round to ``decimals`` places, halves to even, as ``rint(x * 10^d) / 10^d``."""
    scale = float(10**decimals)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def sentiment_class(score: Column) -> Column:
    """'positive', 'negative' or 'neutral' (also for null) by the thresholds."""
    return (
        F.when(score >= POSITIVE_AT, F.lit("positive"))
        .when(score <= NEGATIVE_AT, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )


def _rgba(cls: Column, alpha: str) -> Column:
    rgb = (
        F.when(cls == "positive", F.lit(CLASS_RGB["positive"]))
        .when(cls == "negative", F.lit(CLASS_RGB["negative"]))
        .otherwise(F.lit(CLASS_RGB["neutral"]))
    )
    return F.concat(F.lit("rgba("), rgb, F.lit(f", {alpha})"))


def border_colour(cls: Column) -> Column:
    return _rgba(cls, BORDER_ALPHA)


def background_colour(cls: Column) -> Column:
    return _rgba(cls, FILL_ALPHA)


def normalise(total: Column, alpha: float = 15.0) -> Column:
    """Map an unbounded valence sum into (-1, 1): ``s / sqrt(s * s + alpha)``."""
    s = total.cast("double")
    return s / F.sqrt(s * s + F.lit(alpha))
