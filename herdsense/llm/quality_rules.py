"""Document quality rules: fixed minimum rules, then robust multivariate outliers.

Every text is summarised by six ratios.  For each language and source, the
minimum covariance determinant (MCD) method finds the tightest half of the
documents and estimates centre and covariance from it, so junk does not shape
what counts as normal.  A document far from its source's centre is rejected.

One concentration step is one aggregation: squared distances fall into
logarithmic bins, moments are summed per source and bin, and the bins nearest
to the centre that hold half of the documents give the next estimate.  No task
ever holds the rows of a source.
"""

from __future__ import annotations

import math
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from herdsense.llm.tables import documents, map_texts, stored
from herdsense.llm.words import (
    NOT_LINE_FEED, NOT_SPACE, byte_class, per_text, texts, windows, words,
)

#: Ratios that describe a text, each with the least spread it is given.
FEATURES = {
    "word_length": 0.08,  # log of characters per word
    "symbols": 0.05,  # markup symbols per word, square root
    "capitals": 0.05,  # share of ASCII capitals among characters in words, square root
    "marks": 0.08,  # other ASCII punctuation per word, square root
    "digits": 0.08,  # share of digits among characters in words, square root
    "repeats": 0.15,  # share of words in repeated five-word windows, square root
}
D = len(FEATURES)
#: Documents with this many words have twice the spread of very long ones.
SHORT = 60.0
#: A source with fewer distinct documents is pooled with the other small ones of its language.
LEAST_ROWS = 100
STEPS = 4
#: Rejected beyond this multiple of the 99.9 % point of the chi-squared distribution.
MARGIN = 2.0

_SYMBOLS = byte_class(b"#*$%&|<>")
_CAPITALS = byte_class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = byte_class(b"0123456789")
_MARKS = byte_class(b"!\"'()+,-./:;=?@[\\]^_`{}~")
_CHARACTERS = np.array([b & 0xC0 != 0x80 for b in range(256)]) & NOT_SPACE

COUNTS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long"}


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts of each text, null counting as empty.

    ``n_dup_lines``: lines with a word that equal an earlier line.
    ``n_repeat_words``: words inside five-word windows that occur twice or more.
    """
    source = texts(column)
    n = len(column)
    found, lines = words(source), words(source, NOT_LINE_FEED)
    out = {
        "n_words": np.bincount(found.text, minlength=n),
        "word_chars": source.count(_CHARACTERS),
        "n_symbols": source.count(_SYMBOLS),
        "capitals": source.count(_CAPITALS),
        "digits": source.count(_DIGITS),
        "marks": source.count(_MARKS),
    }
    nonblank = np.searchsorted(found.start, lines.end) > np.searchsorted(found.start, lines.start)
    row = lines.text[nonblank]
    _, first = np.unique(per_text(lines.hash[nonblank], row), return_index=True)
    out["n_dup_lines"] = np.bincount(row, minlength=n) - np.bincount(row[first], minlength=n)

    at, key = windows(found, 5)
    key = per_text(key, found.text[at])
    order = np.argsort(key)
    same = np.diff(key[order]) == 0
    again = at[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]] if len(at) else at
    cover = np.zeros(len(found.text) + 1, np.int64)
    cover[again] += 1
    cover[again + 5] -= 1  # window starts are distinct, so plain indexing adds each once
    out["n_repeat_words"] = np.bincount(found.text[np.cumsum(cover[:-1]) > 0], minlength=n)
    return out


def ratios(c: dict[str, np.ndarray]) -> np.ndarray:
    """The ratios of FEATURES, a column each."""
    n, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.column_stack([
        np.log(chars / n), np.sqrt(c["n_symbols"] / n), np.sqrt(c["capitals"] / chars),
        np.sqrt(c["marks"] / n), np.sqrt(c["digits"] / chars), np.sqrt(c["n_repeat_words"] / n),
    ])


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, text_key, the counts, ``x`` (the six ratios), ``base_failed``."""
    kept = docs.select("doc_id", "lang", "source", F.xxhash64("text").alias("text_key"), "text")
    schema = kept.drop("text").schema
    for name, kind in COUNTS.items():
        schema = schema.add(name, kind)
    schema = schema.add("x", ArrayType(DoubleType()))

    def run(part: pa.RecordBatch) -> list[pa.Array]:
        c = text_counts(part.column("text"))
        x = pa.FixedSizeListArray.from_arrays(pa.array(ratios(c).ravel()), D).cast(pa.list_(pa.float64()))
        return [*part.columns[:4], *(pa.array(c[k].astype(np.int64)) for k in COUNTS), x]

    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return map_texts(kept, run, schema).withColumn("base_failed", failed)


def chi2_cdf(q: float, even_dof: int) -> float:
    half = q / 2
    return 1 - math.exp(-half) * sum(half**i / math.factorial(i) for i in range(even_dof // 2))


def chi2_point(p: float, even_dof: int) -> float:
    low, high = 0.0, 500.0
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if chi2_cdf(mid, even_dof) < p else (low, mid)
    return low


def _weight() -> Column:
    return F.col("n_words") / (F.col("n_words") + SHORT)


def squared_distance() -> Column:
    """Squared Mahalanobis distance of ``x``, from ``centre`` and the whitening rows in ``whiten``."""
    z = [F.col("x")[i] - F.col("centre")[i] for i in range(D)]
    total = F.lit(0.0)
    for i in range(D):
        total += F.pow(sum((F.col("whiten")[i * D + j] * z[j] for j in range(i + 1)), F.lit(0.0)), 2)
    return total * _weight()


_PAIRS = [(i, j) for i in range(D) for j in range(i + 1)]
_ESTIMATE = "pool string, centre array<double>, whiten array<double>"


def _next_estimate(last: bool):
    """Turns one pool's moments per distance bin into a centre and whitening matrix."""
    floor = np.diag(np.square(list(FEATURES.values())))

    def run(bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values("bin")
        seen = bins["n"].cumsum().to_numpy()
        half = np.searchsorted(seen, (seen[-1] + D + 1) / 2)
        near = np.searchsorted(bins["bin"].to_numpy(), _bin_of(chi2_point(0.975, D)), "right") - 1
        use = min(max(half, near) if last else half, len(seen) - 1)
        part = bins.iloc[: use + 1]
        share = min(seen[use] / seen[-1], 0.975)
        sums = np.array(part["sums"].tolist()).sum(axis=0)
        centre, spread = sums[1 : D + 1] / sums[0], np.zeros((D, D))
        for k, (i, j) in enumerate(_PAIRS):
            spread[i, j] = spread[j, i] = (sums[D + 1 + k] - sums[0] * centre[i] * centre[j]) / seen[use]
        spread *= share / chi2_cdf(chi2_point(share, D), D + 2)
        whiten = np.linalg.inv(np.linalg.cholesky(spread + floor))
        return pd.DataFrame({"pool": [bins["pool"].iloc[0]], "centre": [centre], "whiten": [whiten.ravel()]})

    return run


def _bin_of(d2: float) -> int:
    return math.floor(8 * math.log2(d2 + 0.01))


def fit_pools(stats: DataFrame) -> DataFrame:
    """MCD estimate of each ``pool``: centre and whitening matrix.

    Equal ratio vectors of a pool count once, so a text copied many times does
    not define its source.  Each estimate is stored: its size is then known, so
    that a small one is broadcast and no source's rows are gathered by a join.
    """
    rows = stats.filter(~F.col("base_failed")).groupBy("pool", "x").agg(F.max("n_words").alias("n_words"))
    rows = stored(rows, "quality-vectors")
    quartiles = rows.groupBy("pool").agg(
        *(F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(D)))
    zero = F.lit(0.0)
    estimate = quartiles.select(
        "pool",
        F.array(*(F.col(f"q{i}")[1] for i in range(D))).alias("centre"),
        F.array(*(
            1 / ((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349 + least) if i == j else zero
            for i, least in enumerate(FEATURES.values()) for j in range(D))).alias("whiten"),
    )
    estimate = stored(estimate, "quality-estimate")
    w = _weight()
    moments = [w, *(w * F.col("x")[i] for i in range(D)), *(w * F.col("x")[i] * F.col("x")[j] for i, j in _PAIRS)]
    distance_bin = F.floor(8 * F.log2(squared_distance() + 0.01))
    for step in range(STEPS):
        binned = rows.join(estimate, "pool").withColumn("bin", distance_bin)
        sums = binned.groupBy("pool", "bin").agg(F.count("*").alias("n"), *(F.sum(m).alias(f"m{k}") for k, m in enumerate(moments)))
        sums = sums.select("pool", "bin", "n", F.array(*(f"m{k}" for k in range(len(moments)))).alias("sums"))
        estimate = stored(sums.groupBy("pool").applyInPandas(_next_estimate(step == STEPS - 1), _ESTIMATE), "quality-estimate")
    return estimate


def pooled(stats: DataFrame) -> DataFrame:
    """Adds ``pool``: language and source, or the pool that small sources share."""
    sizes = stats.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("n"))
    small = F.col("n") < LEAST_ROWS
    rest = sizes.groupBy("lang").agg(F.sum(F.when(small, F.col("n")).otherwise(0)).alias("rest"))
    named = sizes.alias("s").join(rest.alias("r"), F.col("s.lang").eqNullSafe(F.col("r.lang"))).select(
        F.col("s.lang").alias("pool_lang"), "source",
        F.when(~small, F.to_json(F.struct("s.lang", "source")))
        .when(F.col("rest") >= LEAST_ROWS, F.to_json(F.struct("s.lang"))).otherwise("all").alias("pool"),
    ).withColumnRenamed("source", "pool_source")
    named = stored(named, "quality-pools")
    match = F.col("lang").eqNullSafe(F.col("pool_lang")) & F.col("source").eqNullSafe(F.col("pool_source"))
    return stats.join(named, match, "left").drop("pool_lang", "pool_source")


def judge_documents(docs: DataFrame) -> DataFrame:
    """One verdict per row of ``docs`` (doc_id, text, lang, source; more columns are ignored).

    Returns doc_id, text_key (hash of the text), lang, source, the five counts,
    ``base_failed``, ``distance`` and ``kept``.  A null text has no words and
    fails; null languages and sources form groups of their own; equal rows get
    equal verdicts; an empty table gives an empty result.
    """
    stats = pooled(stored(document_statistics(docs), "quality-statistics"))
    judged = stats.join(fit_pools(stats), "pool", "left").withColumn("distance", squared_distance())
    normal = F.coalesce(F.col("distance") <= MARGIN * chi2_point(0.999, D), F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & normal).drop("x", "centre", "whiten", "pool")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the quality verdict of every document."""
    out = judge_documents(documents(spark, data_dir))
    return out.select("doc_id", *COUNTS, "base_failed", "kept", "distance")
