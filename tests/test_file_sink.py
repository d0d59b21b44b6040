"""The exact-name file sink writes whole files on commit and refuses unsafe paths."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetreport.functions.text import is_safe_path


def _read_all(root):
    found = {}
    for dirpath, _, names in os.walk(root):
        for n in names:
            full = os.path.join(dirpath, n)
            with open(full, "rb") as fh:
                found[os.path.relpath(full, root)] = fh.read()
    return found


def test_safe_paths_as_a_column(spark):
    paths = ["../x.csv", "/abs.csv", "a//b.csv", "a/./b.csv", "", "a/../../b", "a/", None, "a/b.csv", "a/.b", "a/...", "a b/..c/d"]
    rows = spark.createDataFrame([(p,) for p in paths], "path string")
    assert [r[0] for r in rows.select(is_safe_path(F.col("path"))).collect()] == [False] * 8 + [True] * 4
