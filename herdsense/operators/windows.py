"""Tumbling time windows per animal: statistics, majority and coherent labels.

Windows are ``[start, start + w)`` with ``start`` an epoch-aligned multiple of
``w`` seconds (for every width that divides a day this is also alignment to
midnight).  All summaries are built in two aggregation levels:

1. group by ``(keys, window, label)``: per-label counts and per-feature
   partial moments (count, mean, M2, min, max), map-side combined, so only a
   few rows per window cross the shuffle;
2. group by ``(keys, window)``: merge the partial moments (Chan et al.'s
   parallel variance formula) and pick the top label as ``min(struct(-n, label))``,
   i.e. most frequent first and the smallest string on a tie.

Both levels hash-partition on the window key, so one scan and two small
shuffles produce features and labels together; no join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdsense.functions.timecols import MICROS_PER_SECOND, bucket_micros, epoch_micros, micros_to_ntz
from herdsense.operators.ordered import with_previous

Stat = tuple[str, str, str]  # (output column, input column, one of mean/std/min/max)

GRAVITY_AXES = ("x_g", "y_g", "z_g")

#: Means of the rolling-path features, named as their inputs.
SEVEN_MEANS: list[Stat] = [(c, c, "mean") for c in ("x_g", "y_g", "z_g", "mag", "enmo", "odba", "vedba")]

#: Mean and sample std of the axes, magnitude and ODBA; mean and max of ENMO.
TWELVE_STATS: list[Stat] = [
    ("x_g_mean", "x_g", "mean"), ("x_g_std", "x_g", "std"),
    ("y_g_mean", "y_g", "mean"), ("y_g_std", "y_g", "std"),
    ("z_g_mean", "z_g", "mean"), ("z_g_std", "z_g", "std"),
    ("mag_mean", "mag", "mean"), ("mag_std", "mag", "std"),
    ("enmo_mean", "enmo", "mean"), ("enmo_max", "enmo", "max"),
    ("odba_mean", "odba", "mean"), ("odba_std", "odba", "std"),
]

#: TWELVE_STATS plus the minimum and maximum of each axis.
EIGHTEEN_STATS: list[Stat] = [
    ("x_g_mean", "x_g", "mean"), ("x_g_std", "x_g", "std"), ("x_g_min", "x_g", "min"), ("x_g_max", "x_g", "max"),
    ("y_g_mean", "y_g", "mean"), ("y_g_std", "y_g", "std"), ("y_g_min", "y_g", "min"), ("y_g_max", "y_g", "max"),
    ("z_g_mean", "z_g", "mean"), ("z_g_std", "z_g", "std"), ("z_g_min", "z_g", "min"), ("z_g_max", "z_g", "max"),
    ("mag_mean", "mag", "mean"), ("mag_std", "mag", "std"),
    ("enmo_mean", "enmo", "mean"), ("enmo_max", "enmo", "max"),
    ("odba_mean", "odba", "mean"), ("odba_std", "odba", "std"),
]

#: Window widths of the tabular interval sweep, and of the sequence grid.
SWEEP_WIDTHS = (5, 30, 45, 60, 90)
GRID_WIDTHS = (5, 10, 15, 30)
GRID_THRESHOLDS = (0.6, 0.7, 0.8)
#: Settings with fewer labelled windows than this are not trained on.
MIN_WINDOWS = 100


def stat_names(stats: Sequence[Stat]) -> list[str]:
    return [s[0] for s in stats]


def with_window(df: DataFrame, width_s: int) -> DataFrame:
    """Add ``bucket_us``, the start of the sample's window in epoch microseconds."""
    us = epoch_micros("local_ts")
    return df.withColumn("bucket_us", bucket_micros(us, int(width_s) * MICROS_PER_SECOND))


def with_swept_windows(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """One copy of each sample per width: adds ``window_s`` and ``bucket_us``.

    The copies are aggregated map-side right after the explode, so the
    shuffle carries partial aggregates, not ``len(widths)`` copies of rows.
    """
    us = epoch_micros("local_ts")
    w = F.explode(F.array(*[F.lit(int(v)) for v in widths])).alias("window_s")
    exploded = df.select("*", w).withColumn("_us", us)
    width_us = F.col("window_s").cast("long") * F.lit(MICROS_PER_SECOND)
    return exploded.withColumn("bucket_us", F.col("_us") - F.pmod(F.col("_us"), width_us)).drop("_us")


def summarize_windows(
    df: DataFrame,
    keys: Sequence[str],
    stats: Sequence[Stat],
    label_col: str | None = None,
) -> DataFrame:
    """Aggregate features (and optionally labels) per window key.

    ``keys`` must include the window column (``bucket_us``).  Output:
    ``keys, n_samples``, one column per stat and, with ``label_col``,
    ``top_label``, ``top_n`` (its count) and ``n_labelled`` (non-null labels).
    Every statistic skips nulls; a std needs two values.
    """
    keys = list(keys)
    inputs = list(dict.fromkeys(s[1] for s in stats))
    kinds = {f: {s[2] for s in stats if s[1] == f} for f in inputs}
    if label_col is None:
        aggs: list[Column] = [F.count(F.lit(1)).alias("n_samples")]
        fn = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
        aggs += [fn[kind](F.col(src)).alias(name) for name, src, kind in stats]
        return df.groupBy(*keys).agg(*aggs)

    level1: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for f in inputs:
        level1 += [F.count(f).alias(f"_c_{f}"), F.avg(f).alias(f"_m_{f}")]
        if "std" in kinds[f]:
            level1.append(F.coalesce(F.var_pop(f) * F.count(f), F.lit(0.0)).alias(f"_q_{f}"))
        if "min" in kinds[f]:
            level1.append(F.min(f).alias(f"_lo_{f}"))
        if "max" in kinds[f]:
            level1.append(F.max(f).alias(f"_hi_{f}"))
    parts = df.groupBy(*keys, F.col(label_col).alias("_label")).agg(*level1)

    w = Window.partitionBy(*keys)
    window_means = {
        f"_wm_{f}": F.try_divide(F.sum(F.col(f"_c_{f}") * F.col(f"_m_{f}")).over(w), F.sum(f"_c_{f}").over(w))
        for f in inputs
        if "std" in kinds[f]
    }
    if window_means:
        parts = parts.withColumns(window_means)

    labelled = F.col("_label").isNotNull()
    level2: list[Column] = [F.sum("_rows").alias("n_samples")]
    for name, f, kind in stats:
        c, m = F.col(f"_c_{f}"), F.col(f"_m_{f}")
        if kind == "mean":
            level2.append(F.try_divide(F.sum(c * m), F.sum(c)).alias(name))
        elif kind == "std":
            dev = m - F.col(f"_wm_{f}")
            m2 = F.sum(F.when(c > 0, F.col(f"_q_{f}") + c * dev * dev))
            n = F.sum(c)
            level2.append(F.when(n >= 2, F.sqrt(m2 / (n - F.lit(1)))).alias(name))
        elif kind == "min":
            level2.append(F.min(f"_lo_{f}").alias(name))
        elif kind == "max":
            level2.append(F.max(f"_hi_{f}").alias(name))
        else:
            raise ValueError(f"unknown statistic {kind!r}")
    level2 += [
        F.min(F.when(labelled, F.struct((-F.col("_rows")).alias("neg"), F.col("_label").alias("label")))).alias("_top"),
        F.sum(F.when(labelled, F.col("_rows"))).alias("n_labelled"),
    ]
    out = parts.groupBy(*keys).agg(*level2)
    return (
        out.withColumn("top_label", F.col("_top.label"))
        .withColumn("top_n", -F.col("_top.neg"))
        .drop("_top")
    )


def label_counts(df: DataFrame, keys: Sequence[str], label_col: str = "behavioral_category") -> DataFrame:
    """Per window key: ``top_label``, ``top_n`` and ``n_labelled`` (non-null labels only)."""
    keys = list(keys)
    counts = (
        df.where(F.col(label_col).isNotNull())
        .groupBy(*keys, F.col(label_col).alias("_label"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    top = counts.groupBy(*keys).agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("_label").alias("label"))).alias("_top"),
        F.sum("_n").alias("n_labelled"),
    )
    return top.select(*keys, F.col("_top.label").alias("top_label"), (-F.col("_top.neg")).alias("top_n"), "n_labelled")


def _share() -> Column:
    return F.col("top_n").cast("double") / F.col("n_labelled").cast("double")


def _start() -> Column:
    return micros_to_ntz("bucket_us").alias("local_ts")


def coherent_windows(
    enriched: DataFrame,
    width_s: int = 10,
    threshold: float = 0.7,
    stats: Sequence[Stat] = TWELVE_STATS,
) -> DataFrame:
    """Windows whose top label holds at least ``threshold`` of the labelled samples.

    ``subject, local_ts, <stats>, label``; windows without a coherent label
    are dropped, statistics may be null (a one-sample window has no std).
    """
    summary = summarize_windows(with_window(enriched, width_s), ["subject", "bucket_us"], stats, "behavioral_category")
    label = F.when(_share() >= F.lit(float(threshold)), F.col("top_label"))
    return (
        summary.withColumn("label", label)
        .where(F.col("label").isNotNull())
        .select("subject", _start(), *stat_names(stats), "label")
    )


def grid_window_cache(enriched: DataFrame, widths: Sequence[int] = GRID_WIDTHS) -> DataFrame:
    """Per width, every window with a label, its 18 statistics, top label and share.

    Filtering ``share >= h`` then gives the coherent windows at any threshold
    without aggregating again.
    """
    summary = summarize_windows(
        with_swept_windows(enriched, widths), ["window_s", "subject", "bucket_us"], EIGHTEEN_STATS, "behavioral_category"
    )
    return summary.where(F.col("top_label").isNotNull()).select(
        F.col("window_s").cast("int").alias("window_s"),
        "subject",
        _start(),
        *stat_names(EIGHTEEN_STATS),
        "top_label",
        _share().alias("share"),
    )


def rolling_window_table(enriched_rolling: DataFrame, width_s: int = 5) -> DataFrame:
    """Seven feature means and the majority label per window; windows with any null dropped."""
    summary = summarize_windows(
        with_window(enriched_rolling, width_s), ["subject", "bucket_us"], SEVEN_MEANS, "behavioral_category"
    )
    names = stat_names(SEVEN_MEANS)
    out = summary.select("subject", _start(), *names, F.col("top_label").alias("behavioral_category"))
    return out.dropna(how="any", subset=[*names, "behavioral_category"])


def interval_sweep_windows(enriched_rolling: DataFrame, widths: Sequence[int] = SWEEP_WIDTHS) -> DataFrame:
    """:func:`rolling_window_table` at every width in one aggregation, tagged ``window_s``."""
    summary = summarize_windows(
        with_swept_windows(enriched_rolling, widths),
        ["window_s", "subject", "bucket_us"],
        SEVEN_MEANS,
        "behavioral_category",
    )
    names = stat_names(SEVEN_MEANS)
    out = summary.select(
        F.col("window_s").cast("int").alias("window_s"),
        "subject",
        _start(),
        *names,
        F.col("top_label").alias("behavioral_category"),
    )
    return out.dropna(how="any", subset=[*names, "behavioral_category"])


def window_means(enriched_rolling: DataFrame, width_s: int = 5) -> DataFrame:
    """Sample count and the seven feature means per non-empty window, nulls kept."""
    summary = summarize_windows(with_window(enriched_rolling, width_s), ["subject", "bucket_us"], SEVEN_MEANS)
    return summary.select("subject", _start(), F.col("n_samples").cast("long"), *stat_names(SEVEN_MEANS))


def majority_label(samples: DataFrame, width_s: int = 5) -> DataFrame:
    """Most frequent non-null label per window (ties: smallest string) and its count."""
    top = label_counts(with_window(samples, width_s), ["subject", "bucket_us"])
    return top.select("subject", _start(), F.col("top_label").alias("label"), F.col("top_n").alias("n_label"))


def coherent_label(samples: DataFrame, width_s: int = 10, threshold: float = 0.7) -> DataFrame:
    """Top label, its share of labelled samples, and the label if the share reaches ``threshold``."""
    top = label_counts(with_window(samples, width_s), ["subject", "bucket_us"])
    return top.select(
        "subject",
        _start(),
        "top_label",
        _share().alias("share"),
        F.when(_share() >= F.lit(float(threshold)), F.col("top_label")).alias("label"),
    )


def drop_windows(enriched_rolling: DataFrame, enriched_global: DataFrame,
                 rolling_width_s: int = 5, coherent_width_s: int = 10, threshold: float = 0.7) -> DataFrame:
    """The windows fit for training under each path's rule, with their null-statistic count.

    ``rolling``: every mean and the majority label must be present.
    ``coherent``: the coherent label must be present; null statistics are allowed.
    """
    def n_null(names: Sequence[str]) -> Column:
        total = F.lit(0)
        for n in names:
            total = total + F.col(n).isNull().cast("int")
        return total.cast("int")

    seven = stat_names(SEVEN_MEANS)
    rolling = summarize_windows(
        with_window(enriched_rolling, rolling_width_s), ["subject", "bucket_us"], SEVEN_MEANS, "behavioral_category"
    )
    rolling = rolling.where(F.col("top_label").isNotNull() & (n_null(seven) == 0)).select(
        F.lit("rolling").alias("path"), "subject", _start(), F.col("top_label").alias("label"),
        n_null(seven).alias("n_null_stats"),
    )
    twelve = stat_names(TWELVE_STATS)
    coherent = summarize_windows(
        with_window(enriched_global, coherent_width_s), ["subject", "bucket_us"], TWELVE_STATS, "behavioral_category"
    )
    coherent = coherent.where(F.col("top_label").isNotNull() & (_share() >= F.lit(float(threshold)))).select(
        F.lit("coherent").alias("path"), "subject", _start(), F.col("top_label").alias("label"),
        n_null(twelve).alias("n_null_stats"),
    )
    return rolling.unionByName(coherent)


def window_yield(
    samples: DataFrame,
    widths: Sequence[int] = GRID_WIDTHS,
    thresholds: Sequence[float] = GRID_THRESHOLDS,
    min_windows: int = MIN_WINDOWS,
) -> DataFrame:
    """Coherent-window counts per (width, threshold) and whether the setting is kept.

    Labels are aggregated once per width; each threshold is a conditional
    count over the same windows, then the counts are unpivoted to rows.
    """
    top = label_counts(with_swept_windows(samples, widths), ["window_s", "subject", "bucket_us"])
    counts = top.groupBy("window_s").agg(
        *[F.sum((_share() >= F.lit(float(h))).cast("long")).alias(f"h{i}") for i, h in enumerate(thresholds)]
    )
    stacked = counts.select(
        "window_s",
        F.explode(
            F.array(*[F.struct(F.lit(float(h)).alias("label_threshold"), F.col(f"h{i}").alias("n_windows"))
                      for i, h in enumerate(thresholds)])
        ).alias("t"),
    )
    # widths with no labelled window at all still get their rows
    grid = samples.sparkSession.createDataFrame(
        [(int(w), float(h)) for w in widths for h in thresholds], "window_s int, label_threshold double"
    )
    got = stacked.select(
        F.col("window_s").cast("int").alias("window_s"), "t.label_threshold", F.col("t.n_windows").alias("n_windows")
    )
    return (
        grid.join(got, ["window_s", "label_threshold"], "left")
        .withColumn("n_windows", F.coalesce(F.col("n_windows"), F.lit(0)).cast("long"))
        .withColumn("kept", F.col("n_windows") >= F.lit(int(min_windows)))
    )


def subject_window_yield(
    samples: DataFrame,
    widths: Sequence[int] = GRID_WIDTHS,
    thresholds: Sequence[float] = GRID_THRESHOLDS,
) -> DataFrame:
    """Coherent windows per animal and (width, threshold), and the animal's share of them.

    ``window_s, label_threshold, subject, n_labelled_windows, n_windows, share``
    for every animal with a labelled window at that width.  ``share`` is the
    animal's part of the setting's coherent windows (null when the setting has
    none), showing which animals dominate a grid cell's training data.  The
    per-setting totals sum one row per animal.
    """
    top = label_counts(with_swept_windows(samples, widths), ["window_s", "subject", "bucket_us"])
    per = top.groupBy("window_s", "subject").agg(
        F.count(F.lit(1)).alias("n_labelled_windows"),
        *[F.sum((_share() >= F.lit(float(h))).cast("long")).alias(f"h{i}") for i, h in enumerate(thresholds)],
    )
    stacked = per.select(
        F.col("window_s").cast("int").alias("window_s"),
        "subject",
        "n_labelled_windows",
        F.explode(
            F.array(*[F.struct(F.lit(float(h)).alias("label_threshold"), F.col(f"h{i}").alias("n_windows"))
                      for i, h in enumerate(thresholds)])
        ).alias("t"),
    ).select("window_s", "t.label_threshold", "subject", "n_labelled_windows", "t.n_windows")
    # a setting's partition holds one row per animal, not per window or sample
    total = F.sum("n_windows").over(Window.partitionBy("window_s", "label_threshold"))
    share = F.try_divide(F.col("n_windows").cast("double"), F.col("_total").cast("double"))
    return stacked.withColumn("_total", total).withColumn("share", F.when(F.col("_total") > 0, share)).drop("_total")


def label_transitions(labelled: DataFrame, width_s: int, block_s: int = 86_400) -> DataFrame:
    """Counts of behaviour pairs between each animal's consecutive labelled windows.

    ``labelled`` holds ``subject, local_ts, label`` with one row per window.
    Returns ``subject, from_label, to_label, n_pairs, n_adjacent``: pairs of
    consecutive windows in time order, and how many of them are back to back
    (the later one starts ``width_s`` after the earlier one).  Pairs with
    ``from_label == to_label`` are stays.  The previous window is found per
    ``(animal, block_s block)`` with block boundaries stitched, so one long
    recording never lands in a single task.
    """
    block_us = int(block_s) * MICROS_PER_SECOND
    w = (
        labelled.select("subject", "label", epoch_micros("local_ts").alias("_us"))
        .withColumn("_block", F.floor(F.col("_us") / F.lit(block_us)).cast("long"))
        .withColumn("_cur", F.struct(F.col("label").alias("label"), F.col("_us").alias("us")))
    )
    prev = with_previous(w, ["subject"], "_block", ["_us"], "_cur", "_prev").where(F.col("_prev").isNotNull())
    back_to_back = (F.col("_us") - F.col("_prev.us")) == F.lit(int(width_s) * MICROS_PER_SECOND)
    return prev.groupBy(
        "subject", F.col("_prev.label").alias("from_label"), F.col("label").alias("to_label")
    ).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.sum(back_to_back.cast("long")).alias("n_adjacent"),
    )
