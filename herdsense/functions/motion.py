"""Per-reading movement metrics as JVM-side column expressions.

Raw axis counts are converted to units of gravity (16384 counts per g for a
+-2 g sensor at 16 bits), and the usual accelerometry summaries are built on
top: the Euclidean norm (magnitude), ENMO (norm minus one g, floored at 0),
and the dynamic-body-acceleration norms ODBA (L1) and VeDBA (L2).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTS_PER_G = 16384.0
AXES = ("x", "y", "z")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so aggregates skip it like a missing value."""
    c = _c(c)
    return F.when(~F.isnan(c), c)


def to_gravity(c: Column | str, scale: float = COUNTS_PER_G) -> Column:
    """Counts to g; NULL and NaN give NULL."""
    return nan_to_null(c) / F.lit(float(scale))


def magnitude(x: Column | str, y: Column | str, z: Column | str) -> Column:
    """Euclidean norm; NULL if any axis is NULL."""
    x, y, z = _c(x), _c(y), _c(z)
    return F.sqrt(x * x + y * y + z * z)


def enmo(mag: Column | str) -> Column:
    """Euclidean norm minus one g, floored at zero; NULL stays NULL."""
    mag = _c(mag)
    return F.when(mag.isNotNull(), F.greatest(mag - F.lit(1.0), F.lit(0.0)))


def l1_norm(*cols: Column | str) -> Column:
    out = None
    for c in cols:
        term = F.abs(_c(c))
        out = term if out is None else out + term
    return out


def l2_norm(*cols: Column | str) -> Column:
    out = None
    for c in cols:
        c = _c(c)
        out = c * c if out is None else out + c * c
    return F.sqrt(out)
