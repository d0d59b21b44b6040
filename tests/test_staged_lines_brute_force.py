"""Per-line staged-file queries equal a plain-Python reading of the same lines."""

import os

import pandas as pd
import pytest

import brute_force as B
from fleetreport.plans import staged


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_staged_line_queries_match_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    lines = pd.read_parquet(os.path.join(folder, "staged_lines.parquet")).to_dict("records")
    catalogue = pd.read_parquet(os.path.join(folder, "parameter_catalogue.parquet")).to_dict("records")
    rejected, ordered, data, skipped, inventory = B.staged_line_rows(lines, catalogue)
    assert _sorted(staged.rejected_records(spark, folder).collect()) == _sorted(rejected)
    assert _sorted(staged.ordered_series(spark, folder).collect()) == _sorted(ordered)
    assert _sorted(staged.data_lines(spark, folder).collect()) == _sorted(data)
    assert _sorted(staged.skip_empty_samples(spark, folder).collect()) == _sorted(skipped)
    got_inventory = staged.staged_file_inventory(spark, folder).drop("landed_at").collect()
    assert _sorted(got_inventory) == _sorted(inventory)
