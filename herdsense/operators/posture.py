"""Gravity units, magnitude, ENMO, and ODBA against the table-wide mean posture.

The table-wide means are scalar subqueries: one small aggregate job whose
three numbers are inlined into the per-row projection, so no join (and no
cross join) is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdsense.functions.motion import COUNTS_PER_G, enmo, l1_norm, magnitude, to_gravity


def with_gravity(samples: DataFrame, scale: float = COUNTS_PER_G) -> DataFrame:
    """Add ``x_g, y_g, z_g`` (axis / scale), ``mag`` and ``enmo``."""
    return (
        samples.withColumns({f"{a}_g": to_gravity(a, scale) for a in ("x", "y", "z")})
        .withColumn("mag", magnitude("x_g", "y_g", "z_g"))
        .withColumn("enmo", enmo("mag"))
    )


def _with_axis_means(with_g: DataFrame) -> DataFrame:
    """Attach the table-wide gravity-axis means as one struct column ``_means``.

    The means are one scalar subquery (a single small aggregate job); holding
    them in one column keeps the plan from running it once per axis.
    """
    means = with_g.select(
        F.struct(*[F.avg(f"{a}_g").alias(a) for a in ("x", "y", "z")]).alias("m")
    ).scalar()
    return with_g.withColumn("_means", means)


def center_axes(with_g: DataFrame) -> DataFrame:
    """Add ``x_c, y_c, z_c``: each gravity axis minus its table-wide mean."""
    m = _with_axis_means(with_g)
    return m.withColumns({f"{a}_c": F.col(f"{a}_g") - F.col(f"_means.{a}") for a in ("x", "y", "z")}).drop("_means")


def with_global_odba(with_g: DataFrame) -> DataFrame:
    """Add ``odba``: sum of absolute deviations of the axes from the table-wide means."""
    m = _with_axis_means(with_g)
    dev = [F.col(f"{a}_g") - F.col(f"_means.{a}") for a in ("x", "y", "z")]
    return m.withColumn("odba", l1_norm(*dev)).drop("_means")


def enrich_global(samples: DataFrame, scale: float = COUNTS_PER_G) -> DataFrame:
    """Samples with ``x_g, y_g, z_g, mag, enmo`` and table-wide-mean ``odba``."""
    return with_global_odba(with_gravity(samples, scale))
