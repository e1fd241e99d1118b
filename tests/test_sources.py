"""Result files and the restart-safe sample table."""

import datetime as dt
import os
import tempfile

from herdsense.sources import results
from herdsense.streaming.readings import READINGS_SCHEMA
from herdsense.tables import read_table


def test_results_csv_overwrites(spark, sf001):
    runs = read_table(spark, sf001, "model_runs")
    target = os.path.join(tempfile.mkdtemp(prefix="herdsense-csv-"), "out")
    results.write_results(runs.limit(3), target)
    results.write_results(runs, target)
    back = results.read_results(spark, target)
    assert back.count() == runs.count()
    with open([os.path.join(target, f) for f in os.listdir(target) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().startswith("run_id,algorithm")
