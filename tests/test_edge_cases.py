"""Hand-worked cases for the sample, window, label, split and metric operators."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from herdsense.functions.timecols import epoch_micros, micros_to_ntz
from herdsense.operators import  posture, rolling, samples, splits, windows

T0 = dt.datetime(2024, 1, 1)
SCHEMA = "sample_id long, subject string, local_ts timestamp_ntz, x double, y double, z double, behavioral_category string"


def mk(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def at(s):
    return T0 + dt.timedelta(seconds=s)


def test_gravity_magnitude_enmo(spark):
    df = mk(spark, [(1, "A", at(0), 0.0, 0.0, 16384.0, None), (2, "A", at(1), 0.0, 0.0, 0.0, None),
                    (3, "A", at(2), 49152.0, 65536.0, 0.0, None), (4, "A", at(3), None, 1.0, 1.0, None),
                    (5, "A", at(4), float("nan"), 1.0, 1.0, None)])
    out = {r.sample_id: r for r in posture.with_gravity(samples.samples_from_readings(
        df.withColumnRenamed("sample_id", "reading_id"))).collect()}
    assert [out[i].mag for i in (1, 2, 3)] == [1.0, 0.0, 5.0]
    assert [out[i].enmo for i in (1, 2, 3)] == [0.0, 0.0, 4.0]
    assert out[4].mag is None and out[4].enmo is None and out[5].mag is None and out[5].enmo is None


def test_global_odba_uses_all_subjects(spark):
    df = mk(spark, [(1, "A", at(0), 0.0, 0.0, 0.0, None), (2, "A", at(1), 0.0, 0.0, 0.0, None),
                    (3, "B", at(0), 32768.0, 0.0, 0.0, None), (4, "B", at(1), 32768.0, 0.0, 0.0, None)])
    vals = [r.odba for r in posture.enrich_global(df).collect()]
    assert vals == [1.0, 1.0, 1.0, 1.0]


@pytest.mark.parametrize("block_seconds", [3600, 1])
def test_rolling_static_frames(spark, block_seconds):
    base = [(1, "A", at(0), 16384.0, 0.0, 0.0, None), (2, "A", at(0.5), 3 * 16384.0, 0.0, 0.0, None),
            (3, "A", at(1), 5 * 16384.0, 0.0, 0.0, None)]
    got = rolling.with_static(posture.with_gravity(mk(spark, base)), 1.0, block_seconds).orderBy("sample_id")
    assert [r.x_s for r in got.collect()] == [1.0, 2.0, 4.0]
    tied = base + [(4, "A", at(1), 10 * 16384.0, 0.0, 0.0, None)]
    got = rolling.with_static(posture.with_gravity(mk(spark, tied)), 1.0, block_seconds).orderBy("sample_id")
    assert [r.x_s for r in got.collect()] == [1.0, 2.0, 6.0, 6.0]


def test_blocked_positions_and_gaps_equal_plain_windows(spark, sf001):
    from herdsense.tables import read_table
    from pyspark.sql import Window

    s = samples.samples_from_readings(read_table(spark, sf001, "accel_readings"))
    w = Window.partitionBy("subject").orderBy("local_ts", "sample_id")
    plain = s.select("sample_id", F.row_number().over(w).alias("pos"))
    blocked = samples.order_samples(s, block_seconds=7).select("sample_id", "pos")
    assert plain.exceptAll(blocked).count() == 0 and blocked.exceptAll(plain).count() == 0
    gaps_plain = (
        s.withColumn("us", epoch_micros("local_ts"))
        .withColumn("g", F.col("us") - F.lag("us").over(w)).where("g > 0").select("sample_id", F.col("g").alias("gap_us"))
    )
    gaps_blocked = samples.sample_gaps(s, block_seconds=5).select("sample_id", "gap_us")
    assert gaps_plain.exceptAll(gaps_blocked).count() == 0 and gaps_blocked.exceptAll(gaps_plain).count() == 0


def test_rolling_blocks_equal_single_block(spark, sf001):
    from herdsense.tables import read_table

    s = samples.samples_from_readings(read_table(spark, sf001, "accel_readings"))
    a = rolling.enrich_rolling(s, 1.0, 3600).select("sample_id", "odba", "vedba")
    b = rolling.enrich_rolling(s, 1.0, 3).select("sample_id", F.col("odba").alias("o2"), F.col("vedba").alias("v2"))
    j = a.join(b, "sample_id")
    assert j.count() == s.count()
    assert j.where(F.abs(F.col("odba") - F.col("o2")) > 1e-12).count() == 0


def test_bucket_boundaries_and_time_zone_independence(spark):
    df = mk(spark, [(1, "A", T0 + dt.timedelta(seconds=9.999999), 0.0, 0.0, 0.0, None),
                    (2, "A", at(10), 0.0, 0.0, 0.0, None)])
    b = [r.bucket_start for r in samples.time_buckets(df, 10).orderBy("sample_id").collect()]
    assert b == [at(0), at(10)]
    dst = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 0, 123456),)], "t timestamp_ntz")
    prior = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            row = dst.select(epoch_micros("t").alias("us"), micros_to_ntz(epoch_micros("t")).alias("back")).first()
            assert row.us == 1710037800123456 and row.back == dt.datetime(2024, 3, 10, 2, 30, 0, 123456)
    finally:
        spark.conf.set("spark.sql.session.timeZone", prior)


def test_majority_and_coherent_labels(spark):
    labels = ["b", "a", "c", None, None]
    df = mk(spark, [(i, "A", at(i * 0.1), 0.0, 0.0, 0.0, v) for i, v in enumerate(labels)])
    assert windows.majority_label(df, 5).first().label == "a"

    def coherent(lab):
        d = mk(spark, [(i, "A", at(i * 0.1), 0.0, 0.0, 0.0, v) for i, v in enumerate(lab)])
        rows = windows.coherent_label(d, 10, 0.7).collect()
        return rows[0].label if rows else "none"

    assert coherent(["A"] * 7 + ["B"] * 3) == "A"
    assert coherent(["A"] * 6 + ["B"] * 4) is None
    assert coherent(["A"] + [None] * 9) == "A"
    assert coherent([None] * 10) == "none"


def test_label_transitions_hand_worked(spark):
    # windows at 0, 10, 20 and 40 s: pairs a->a (back to back), a->b (back to back), b->b (a gap)
    rows = [("A", at(0), "a"), ("A", at(10), "a"), ("A", at(20), "b"), ("A", at(40), "b"), ("B", at(0), "c")]
    df = spark.createDataFrame(rows, "subject string, local_ts timestamp_ntz, label string")
    got = {(r.subject, r.from_label, r.to_label): (r.n_pairs, r.n_adjacent)
           for r in windows.label_transitions(df, 10).collect()}
    assert got == {("A", "a", "a"): (1, 1), ("A", "a", "b"): (1, 1), ("A", "b", "b"): (1, 0)}


def test_label_transitions_blocks_equal_one_block(spark, sf001):
    s = samples.samples_from_readings(spark.read.parquet(f"{sf001}/accel_readings.parquet"))
    lw = windows.coherent_label(s, 10, 0.7).where(F.col("label").isNotNull())
    one = sorted(windows.label_transitions(lw, 10, block_s=10 ** 9).collect())
    many = sorted(windows.label_transitions(lw, 10, block_s=60).collect())
    assert one == many and len(one) > 0


def test_subject_window_yield_shares(spark):
    rows = [(i, subj, at(i * 0.5), 0.0, 0.0, 0.0, "a") for i, subj in enumerate(["A"] * 40 + ["B"] * 20)]
    out = windows.subject_window_yield(mk(spark, rows), [5], [0.7]).collect()
    by = {r.subject: r for r in out}
    assert by["A"].n_windows == 4 and by["B"].n_windows == 2
    assert math.isclose(by["A"].share + by["B"].share, 1.0)


def test_one_sample_window_keeps_null_std(spark):
    df = mk(spark, [(1, "A", at(0), 1.0, 2.0, 3.0, "Grazing")])
    row = windows.coherent_windows(posture.enrich_global(df), 10, 0.7).first()
    assert row.label == "Grazing" and row.x_g_std is None and row.x_g_mean == 1.0 / 16384


def test_stratified_split_quotas_and_fallback(spark):
    rows = [(i, "A" if i < 70 else "B") for i in range(100)]
    df = spark.createDataFrame(rows, "id long, cls string")
    s = splits.stratified_split(df, ["id"], "cls", 0.3, 42)
    got = {r.cls: r.n for r in s.where("split = 'test'").groupBy("cls").agg(F.count("*").alias("n")).collect()}
    assert got == {"A": 21, "B": 9}
    lone = spark.createDataFrame(rows + [(100, "C")], "id long, cls string")
    assert splits.stratified_split(lone, ["id"], "cls", 0.3, 42).where("split = 'test'").count() == 31
    again = splits.stratified_split(df.repartition(7), ["id"], "cls", 0.3, 42)
    assert s.exceptAll(again).count() == 0
