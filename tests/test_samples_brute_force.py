"""Per-message sample queries equal a plain-Python reading of the same JSON text."""

import os

import pandas as pd
import pytest

import brute_force as B
from fleetreport.plans import daily


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sample_queries_match_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    messages = pd.read_parquet(os.path.join(folder, "telemetry_messages.parquet"), columns=["uuid", "source_file", "samples"])
    messages = messages.astype(object).where(messages.notna(), None).to_dict("records")
    spns = set(pd.read_parquet(os.path.join(folder, "parameter_catalogue.parquet"))["spn"])
    kinds, firsts, lookups, renders, unknown = B.sample_rows(messages, spns)
    assert _sorted(daily.parse_samples(spark, folder).collect()) == _sorted(kinds)
    assert _sorted(daily.first_sample(spark, folder).collect()) == _sorted(firsts)
    assert _sorted(daily.parameter_lookup(spark, folder).collect()) == _sorted(lookups)
    assert _sorted(daily.render_values(spark, folder).collect()) == _sorted(renders)
    assert _sorted(daily.uncatalogued_spns(spark, folder).collect()) == _sorted(unknown)
