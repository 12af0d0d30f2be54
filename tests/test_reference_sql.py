"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from wellspark.plans import chemistry_jobs, level_jobs, overview_jobs, reading_jobs, series_jobs, volume_jobs
from wellspark.plans.reference_sql import REFERENCE_SQL

JOBS = {
    "parse_locale_numbers": volume_jobs.parse_locale_numbers,
    "load_pumped": volume_jobs.load_pumped,
    "volume_by_point": volume_jobs.volume_by_point,
    "pumped_report": volume_jobs.pumped_report,
    "split_level_readings": reading_jobs.split_level_readings,
    "convert_unit_readings": reading_jobs.convert_unit_readings,
    "parse_lab_results": reading_jobs.parse_lab_results,
    "load_lab_results": chemistry_jobs.load_lab_results,
    "filter_lab_results": chemistry_jobs.filter_lab_results,
    "lab_pivot": chemistry_jobs.lab_pivot,
    "combine_date_time": reading_jobs.combine_date_time,
    "load_field_readings": chemistry_jobs.load_field_readings,
    "insitu_by_point": chemistry_jobs.insitu_by_point,
    "classify_insitu_scope": chemistry_jobs.classify_insitu_scope,
    "campaign_summary": overview_jobs.campaign_summary,
    "samples_by_month": overview_jobs.samples_by_month,
    "well_type_counts": overview_jobs.well_type_counts,
    "tag_well_type": overview_jobs.tag_well_type,
    "carry_status_forward": level_jobs.carry_status_forward,
    "exclude_summary_rows": chemistry_jobs.exclude_summary_rows,
    "load_infiltrated": volume_jobs.load_infiltrated,
    "infiltrated_report": volume_jobs.infiltrated_report,
    "clip_quantiles": series_jobs.clip_quantiles,
    "rolling_mean": series_jobs.rolling_mean,
    "encode_states": series_jobs.encode_states,
    "state_durations": series_jobs.state_durations,
    "numeric_insights": series_jobs.numeric_insights,
    "state_insights": series_jobs.state_insights,
    "level_vs_infiltration": volume_jobs.level_vs_infiltration,
    "dimension_values": overview_jobs.dimension_values,
    "well_catalog": overview_jobs.well_catalog,
    "filter_period": volume_jobs.filter_period_job,
    "cumulative_volume": volume_jobs.cumulative_volume,
}

TABLES = ["uploads", "sheets", "cells", "pumping_log", "infiltration_log", "level_readings", "field_readings", "lab_results"]


def _norm(v, digits=None):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) if digits is not None else v
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def _sorted(rows):
    """Rows in a stable order (keyed on values rounded to 4 places), floats kept whole."""
    rows = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(rows, key=lambda r: repr(tuple(_norm(x, 4) for x in r)))


def _same(got, expected):
    """Equal rows, floats within a relative 1e-9 (sums may add in another order)."""
    if len(got) != len(expected):
        return False
    for a, b in zip(got, expected):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    base = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return base, con


def test_every_reference_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, tables, name):
    base, con = tables
    expected = con.execute(REFERENCE_SQL[name]).fetchall()
    columns = [d[0] for d in con.description]
    got = JOBS[name](spark, base).select(*columns).collect()
    assert _same(_sorted(got), _sorted(expected))
