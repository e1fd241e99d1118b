"""Checks of landed workbooks before their readings are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdsense.functions.motion import AXES
from herdsense.operators.cleaning import subject_name
from herdsense.tables import cut_lineage

#: Lowest and highest count of the 16-bit sensor; a reading there was cut off.
SENSOR_LIMITS = (-32768, 32767)
FAULT_COUNTS = ("n_rows", "n_unplaced", "n_null_axis", "n_clipped", "n_labelled", "n_backward")
_CONTENT = ("local_ts", *AXES)


def _any_axis(test):
    x, y, z = (test(F.col(a)) for a in AXES)
    return x | y | z


def _missing(axis):
    return axis.isNull() | F.isnan(axis)


def workbook_faults(readings: DataFrame) -> DataFrame:
    """Per workbook: its rows, how many have each kind of fault, and the time that it spans."""
    # a workbook has 1,048,576 rows at most
    earlier = Window.partitionBy("member_id").orderBy("row_no", "reading_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = readings.withColumn("_before", F.last("local_ts", ignorenulls=True).over(earlier))
    return rows.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(subject_name(F.col("subject")).isNull() | F.col("local_ts").isNull()).alias("n_unplaced"),
        F.count_if(_any_axis(_missing)).alias("n_null_axis"),
        F.count_if(_any_axis(lambda a: a.isin(*SENSOR_LIMITS))).alias("n_clipped"),
        F.count("behavioral_category").alias("n_labelled"),
        F.count_if(F.col("local_ts") < F.col("_before")).alias("n_backward"),
        F.min("local_ts").alias("first_ts"), F.max("local_ts").alias("last_ts"))


def workbook_twins(readings: DataFrame) -> DataFrame:
    """``member_id, twin_id, n_shared``: the other workbook that holds most of a workbook's readings.

    Readings are the same if time and axes are equal, whatever the animal's
    name, row or label.  Equal workbooks are compared with others only once,
    through the one with the smallest id, so a workbook that landed a thousand
    times adds no pairs.  Workbooks that share nothing have no row.
    """
    complete = readings.where(F.col("local_ts").isNotNull() & ~_any_axis(_missing))
    content = cut_lineage(complete.groupBy("member_id", *_CONTENT).agg(F.count(F.lit(1)).alias("n")))
    # two sums of 64-bit hashes tell workbooks with different readings apart
    marks = [F.sum(F.xxhash64(F.lit(i), *_CONTENT, "n").cast("decimal(38,0)")).alias(f"mark_{i}") for i in range(2)]
    equal = Window.partitionBy("n_all", "mark_0", "mark_1")
    first = F.min("member_id").over(equal)
    workbooks = cut_lineage(content.groupBy("member_id").agg(F.sum("n").alias("n_all"), *marks).select(
        "member_id", "n_all", first.alias("first_id"),
        F.when(F.col("member_id") != first, first).otherwise(F.lead("member_id").over(equal.orderBy("member_id"))).alias("copy_id")))
    single = content.join(workbooks.where("member_id = first_id").select("member_id"), "member_id", "left_semi")
    others = single.select(F.col("member_id").alias("other_id"), *_CONTENT)
    shared = single.join(others, list(_CONTENT)).where("member_id <> other_id").groupBy("member_id", "other_id").agg(F.sum("n").alias("n"))

    def twin(n, other):  # the smallest is the one with most readings, then the smallest id
        return F.struct((-n).alias("n"), other.alias("id"))

    nearest = shared.groupBy(F.col("member_id").alias("first_id")).agg(F.min(twin(F.col("n"), F.col("other_id"))).alias("near"))
    copy = F.when(F.col("copy_id").isNotNull(), twin(F.col("n_all"), F.col("copy_id")))
    best = workbooks.join(nearest, "first_id", "left").withColumn("best", F.array_min(F.array_compact(F.array(copy, "near"))))
    return best.where(F.col("best").isNotNull()).select("member_id", F.col("best.id").alias("twin_id"), (-F.col("best.n")).alias("n_shared"))


def audit_workbooks(selected: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per selected workbook, also without readings: its faults and its twin."""
    rows = readings.join(selected.select("member_id"), "member_id", "left_semi")
    found = selected.select("member_id").join(workbook_faults(rows), "member_id", "left").join(workbook_twins(rows), "member_id", "left")
    return found.fillna(0, [*FAULT_COUNTS, "n_shared"]).select("member_id", *FAULT_COUNTS, "first_ts", "last_ts", "twin_id", "n_shared")
