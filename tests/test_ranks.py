"""Quantiles, state codes and sorted catalogues against the same rules on plain lists.

All values are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from wellspark.operators import overview
from wellspark.operators.series import approx_clip_quantiles, clip_quantiles, encode_states

START = dt.datetime(2024, 1, 1)


def _readings(spark, series: dict[str, list]):
    rows = [(point, "pH", START + dt.timedelta(hours=7 * k), 1, 1000 * i + k, v, None)
            for i, (point, values) in enumerate(series.items()) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, "point string, parameter string, ts timestamp_ntz, sheet_id long, row int, "
                                       "value double, status string")


def _series() -> dict[str, list]:
    draw = random.Random(5)
    return {
        "one": [3.5],
        "few": [9.0, -2.0, 4.0, None, 4.0],
        "ties": [1.0] * 50 + [2.0] * 3,
        "signs": [draw.uniform(-1e6, 1e6) for _ in range(300)] + [0.0, 1e-9, -1e-9],
        "near": [7 + draw.random() / 100 for _ in range(900)],
        "none": [None, None],
    }


def test_exact_bounds_are_interpolated_quantiles(spark):
    series = _series()
    got = {(r.point, r.row % 1000): r.value_clipped for r in clip_quantiles(_readings(spark, series), 0.05, 0.95).collect()}
    for point, values in series.items():
        known = [v for v in values if v is not None]
        lo, hi = np.quantile(known, [0.05, 0.95]) if known else (None, None)
        for k, v in enumerate(values):
            assert (got[point, k] is None) if v is None else np.isclose(got[point, k], min(max(v, lo), hi), rtol=1e-12, atol=1e-15)


def test_approximate_bounds_have_the_nearest_rank(spark):
    series = _series()
    clipped = approx_clip_quantiles(_readings(spark, series), 0.05, 0.95).collect()
    for point, values in series.items():
        known = sorted(v for v in values if v is not None)
        found = [r.value_clipped for r in clipped if r.point == point and r.value_clipped is not None]
        assert len(found) == len(known)
        for share, bound in ((0.05, min), (0.95, max)):
            if known:
                ranks = [k for k, v in enumerate(known) if v == bound(found)]
                target = share * (len(known) - 1)
                assert min(abs(k - target) for k in ranks) <= max(0.5, 0.01 * len(known))


def test_states_are_numbered_by_first_appearance(spark):
    states = ["seco", None, "odor", "seco", "nm", "odor", "a", "b"]
    df = _readings(spark, {"p": [None] * len(states)}).drop("status")
    names = spark.createDataFrame(list(enumerate(states)), "row int, status string")
    codes = {r.row: r.code for r in encode_states(df.join(names, "row")).collect()}
    assert codes == {0: 0, 1: None, 2: 1, 3: 0, 4: 2, 5: 1, 6: 3, 7: 4}
    given = encode_states(df.join(names, "row"), ["nm", "seco"]).collect()
    assert {r.status: r.code for r in given} == {"seco": 1, "nm": 0, "odor": None, "a": None, "b": None, None: None}


def test_values_of_a_dimension_are_ranked_by_code_point(spark):
    wells = ["PM-0231", "PM-0232", "PM-02", "PB-01", "Água", "PM-0231", None, "", "PM-0100 antigo"]
    values = spark.createDataFrame([(w,) for w in wells], "well string")
    got = {r.value: (r.rank, r.is_default) for r in overview.dimension_values({"well": (values, 3)}).collect()}
    expected = sorted({w for w in wells if w is not None})
    assert got == {w: (i, i <= 3) for i, w in enumerate(expected, 1)}
