"""The filtered sample table and the estimated sampling rates, against plain NumPy."""

import datetime as dt
import os

import numpy as np
import pytest

from herdsense.operators.samples import sample_gaps, samples_from_readings
from herdsense.plans import motion
from herdsense.streaming.readings import READINGS_SCHEMA
from herdsense.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_estimated_rates_are_near_the_median(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    gaps = sample_gaps(samples_from_readings(read_table(spark, d, "accel_readings"))).toPandas().groupby("subject").gap_s.apply(np.sort)
    got = motion.approx_sampling_rate(spark, d).toPandas().set_index("subject")
    assert set(got.index) == set(gaps.index)
    for subject, r in got.iterrows():
        own = gaps[subject]
        low, high = np.searchsorted(own, r.median_gap_s, "left") + 1, np.searchsorted(own, r.median_gap_s, "right")
        middle, slack = (len(own) + 1) / 2, max(0.01 * len(own), 0.5)
        assert r.n_gaps == len(own) and low <= high and low <= middle + slack and high >= middle - slack
        assert np.isclose(r.fs_hz, 1 / r.median_gap_s)
