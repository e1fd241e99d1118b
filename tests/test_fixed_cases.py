"""Zone-free parsing, malformed times, and classes without a fitted mean."""

import pytest
from pyspark.sql import functions as F
from herdsense.operators.samples import parse_timestamps


def test_times_in_a_daylight_saving_gap_are_kept(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00.000001",), (None,)], "t string")
        out = parse_timestamps(df, "t").select(F.col("local_ts").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in out] == ["2024-03-10 02:30:00.000001", None]


def test_malformed_time_fails(spark):
    df = spark.createDataFrame([("10 March",)], "t string")
    with pytest.raises(Exception, match="(?i)pars|timestamp"):
        parse_timestamps(df, "t").collect()
