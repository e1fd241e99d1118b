"""Model-ready sequences: scaling with nulls, look-back order and both splits."""

import math
import os
from collections import Counter

import numpy as np
import pytest

from herdsense.operators.splits import both_splits


@pytest.mark.parametrize("sizes", [{"a": 700, "b": 203, "c": 11}, {"a": 40, "b": 1}, {"a": 5, "b": 4}, {}])
def test_both_splits_are_exact(spark, sizes):
    rows = [(f"{c}{i}", i, c) for c, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "id string, n int, kind string").repartition(3)
    split = both_splits(table, ["id"], "kind").collect()
    assert sorted(r[:3] for r in split) == sorted(rows)
    total = math.ceil(len(rows) / 5)
    for column in ("split_random", "split_stratified"):
        assert sum(r[column] == "test" for r in split) == total
    stratified = sizes and min(sizes.values()) > 1 and total >= len(sizes)
    found = Counter(r.kind for r in split if r.split_stratified == "test")
    if stratified:
        assert all(abs(found[c] - n / 5) < 1 for c, n in sizes.items())
    else:
        assert all(r.split_random == r.split_stratified for r in split)
    assert sorted(split) == sorted(both_splits(table.repartition(5), ["id"], "kind").collect())
