"""Column expressions for boxes: corner conversion, thresholds and IoU."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_float(value: float) -> Column:
    """A threshold in single precision, so a stored 0.34 compares equal to 0.34."""
    return F.lit(float(value)).cast("float")


def confidence_passes(conf: Column, min_conf: float, strict: bool = False) -> Column:
    """``conf >= min_conf`` (or ``>`` when strict), compared in single precision."""
    threshold = as_float(min_conf)
    return conf > threshold if strict else conf >= threshold


def centre_to_corners(cx: Column, cy: Column, w: Column, h: Column) -> list[Column]:
    """Centre/size boxes to integer corners, truncating toward zero."""
    half_w = w / F.lit(2.0)
    half_h = h / F.lit(2.0)
    return [
        (cx - half_w).try_cast("int").alias("x1"),
        (cy - half_h).try_cast("int").alias("y1"),
        (cx + half_w).try_cast("int").alias("x2"),
        (cy + half_h).try_cast("int").alias("y2"),
    ]


def iou_sql(a: str, b: str) -> str:
    """SQL for the IoU of two structs with integer corners ``x1, y1, x2, y2``.

    Areas carry no +1; the union is computed in double so large boxes cannot
    overflow; a union of 0 or less gives IoU 0.
    """
    inter = (
        f"(greatest(0D, least({a}.x2, {b}.x2) - greatest({a}.x1, {b}.x1) + 0D)"
        f" * greatest(0D, least({a}.y2, {b}.y2) - greatest({a}.y1, {b}.y1) + 0D))"
    )
    area_a = f"(({a}.x2 - {a}.x1 + 0D) * ({a}.y2 - {a}.y1 + 0D))"
    area_b = f"(({b}.x2 - {b}.x1 + 0D) * ({b}.y2 - {b}.y1 + 0D))"
    union = f"({area_a} + {area_b} - {inter})"
    return f"(CASE WHEN {union} <= 0D THEN 0D ELSE {inter} / {union} END)"


def round_half_even(value: Column) -> Column:
    """Round to the nearest integer with halves to even (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(value, 0).try_cast("int")
