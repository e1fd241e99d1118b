"""Seeded, exact-size train/test splits and stratified folds.

A row's place in the random order is the MD5 of ``seed | key``.  Ranks in that
order are computed without a global sort: rows are bucketed by the first hex
digits of their hash (uniform, so buckets stay small), ranked inside
``(class, bucket)`` and offset by the counts of earlier buckets.  The hash is
also available in SQL engines, so a split can be reproduced outside Spark.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdsense.functions.timecols import epoch_micros
from herdsense.operators.ordered import with_positions

HASH_PREFIX = 3  # 4096 rank buckets


def split_hash(seed: int, key_cols: Sequence[str]) -> Column:
    """Hex MD5 of ``seed|k1|k2...``; timestamps enter as epoch microseconds."""
    parts = [F.lit(str(int(seed)))]
    for c in key_cols:
        parts.append(F.col(c).cast("string") if c != "local_ts" else epoch_micros(c).cast("string"))
    return F.md5(F.concat_ws("|", *parts))


def ranked(
    df: DataFrame, key_cols: Sequence[str], seed: int, class_col: str | None = None, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``_rank``: 1-based position in the seeded random order (within groups and ``class_col``)."""
    h = df.withColumn("_hash", split_hash(seed, key_cols)).withColumn("_bucket", F.substring("_hash", 1, HASH_PREFIX))
    part = [*group_cols, *([class_col] if class_col else [])]
    return with_positions(h, part, "_bucket", ["_hash", *key_cols], out="_rank").drop("_bucket")


def exact_count(share: float, n: Column) -> Column:
    """``ceil(share * n)`` in exact decimal arithmetic (0.3 * 100 is 30, not 31)."""
    return F.ceil(F.lit(Decimal(str(share))) * n.cast("decimal(20,0)")).cast("long")


def random_split(
    df: DataFrame, key_cols: Sequence[str], test_share: float = 0.2, seed: int = 42, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``split``: exactly ``ceil(test_share * n)`` rows (per group) are ``test``."""
    group_cols = list(group_cols)
    r = ranked(df, key_cols, seed, None, group_cols)
    if not group_cols:
        n_test = exact_count(test_share, df.select(F.count(F.lit(1))).scalar())
        return r.withColumn("split", F.when(F.col("_rank") <= n_test, "test").otherwise("train")).drop("_rank", "_hash")
    sizes = df.groupBy(*group_cols).agg(exact_count(test_share, F.count(F.lit(1))).alias("_n_test"))
    r = r.join(sizes, group_cols, "inner")
    return r.withColumn("split", F.when(F.col("_rank") <= F.col("_n_test"), "test").otherwise("train")).drop(
        "_rank", "_hash", "_n_test"
    )


def class_quotas(df: DataFrame, class_col: str, test_share: float, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per class: size and test quota by largest remainder, summing to ``ceil(share * n)``.

    Also ``stratified``: false when a class has one row or a side would have
    fewer rows than classes, in which case only the total is kept.
    """
    t = F.lit(Decimal(str(test_share)))
    group_cols = list(group_cols)
    sizes = df.groupBy(*group_cols, class_col).agg(F.count(F.lit(1)).alias("n_class"))
    w_all = Window.partitionBy(*group_cols)
    exact = t * F.col("n_class").cast("decimal(20,0)")
    q = (
        sizes.withColumn("_floor", F.floor(exact).cast("long"))
        .withColumn("_frac", exact - F.floor(exact))
        .withColumn("_total", F.sum("n_class").over(w_all))
        .withColumn("_k", F.count(F.lit(1)).over(w_all))
        .withColumn("n_test_total", exact_count(test_share, F.col("_total")))
        .withColumn("_left", F.col("n_test_total") - F.sum("_floor").over(w_all))
        .withColumn(
            "_order",
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(F.col("_frac").desc(), F.col(class_col))),
        )
    )
    stratified = (
        (F.min("n_class").over(w_all) > 1)
        & (F.col("n_test_total") >= F.col("_k"))
        & (F.col("_total") - F.col("n_test_total") >= F.col("_k"))
    )
    return q.select(
        *group_cols,
        class_col,
        "n_class",
        (F.col("_floor") + (F.col("_order") <= F.col("_left")).cast("long")).alias("quota"),
        "n_test_total",
        stratified.alias("stratified"),
    )


def stratified_split(
    df: DataFrame,
    key_cols: Sequence[str],
    class_col: str,
    test_share: float = 0.3,
    seed: int = 42,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``split`` keeping class shares (per group); falls back to a plain exact split when needed."""
    group_cols = list(group_cols)
    quotas = class_quotas(df, class_col, test_share, group_cols)
    by_class = ranked(df, key_cols, seed, class_col, group_cols).join(
        quotas.select(*group_cols, class_col, "quota", "stratified", "n_test_total"), [*group_cols, class_col], "inner"
    )
    overall = ranked(df, key_cols, seed, None, group_cols).select(
        *group_cols, *key_cols, F.col("_rank").alias("_all_rank")
    )
    joined = by_class.join(overall, [*group_cols, *key_cols], "inner")
    is_test = F.when(F.col("stratified"), F.col("_rank") <= F.col("quota")).otherwise(
        F.col("_all_rank") <= F.col("n_test_total")
    )
    return joined.withColumn("split", F.when(is_test, "test").otherwise("train")).drop(
        "_rank", "_all_rank", "_hash", "quota", "stratified", "n_test_total"
    )


def both_splits(
    df: DataFrame, key_cols: Sequence[str], class_col: str, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split_random`` and ``split_stratified``, a plain and a class-keeping split from one ranking.

    Rows are ranked within hash buckets, overall and within their class, after
    a single shuffle; the counts of earlier buckets complete both ranks.  The
    stratified split equals the plain one where :func:`class_quotas` finds that
    classes cannot be kept.
    """
    keys = [F.col(c) for c in ("_hash", *key_cols)]
    hashed = df.withColumn("_hash", split_hash(seed, key_cols)).withColumn("_bucket", F.substring("_hash", 1, HASH_PREFIX))
    # the wider partition comes first, so that the narrower one needs no shuffle of its own
    r = hashed.withColumn("_all", F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys)))
    r = r.withColumn("_own", F.row_number().over(Window.partitionBy("_bucket", class_col).orderBy(*keys)))
    # a row per bucket and class
    counts = hashed.groupBy("_bucket", class_col).agg(F.count(F.lit(1)).alias("_n"))
    in_class = Window.partitionBy(class_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = F.sum("_n").over(Window.orderBy("_bucket")) - F.sum("_n").over(Window.partitionBy("_bucket"))
    offsets = counts.select(
        "_bucket", class_col, F.coalesce(F.sum("_n").over(in_class), F.lit(0)).alias("_own_before"), before.alias("_all_before"))
    quotas = class_quotas(df, class_col, test_share)
    r = r.join(offsets, ["_bucket", class_col], "inner").join(quotas.drop("n_class"), class_col, "inner")
    plain = F.col("_all") + F.col("_all_before") <= F.col("n_test_total")
    kept = F.when(F.col("stratified"), F.col("_own") + F.col("_own_before") <= F.col("quota")).otherwise(plain)
    side = lambda test: F.when(test, "test").otherwise("train")
    return r.select(*df.columns, side(plain).alias("split_random"), side(kept).alias("split_stratified"))


def stratified_folds(
    df: DataFrame, key_cols: Sequence[str], class_col: str, k: int = 3, seed: int = 42, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``fold`` in ``0..k-1``: within-class (and group) seeded rank modulo ``k``."""
    r = ranked(df, key_cols, seed, class_col, list(group_cols))
    return r.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(int(k))).cast("int")).drop("_rank", "_hash")
