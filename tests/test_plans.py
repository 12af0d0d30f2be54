"""Plan checks: no cartesian products, no nested-loop joins, no Python evaluation."""

from __future__ import annotations

import pytest

from wellspark.plans import chemistry_jobs, layout_jobs, level_jobs, overview_jobs, series_jobs, volume_jobs

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"]

JOBS = [
    volume_jobs.pumped_report, volume_jobs.infiltrated_report, volume_jobs.cumulative_balance,
    level_jobs.level_daily, level_jobs.well_events, level_jobs.well_series,
    overview_jobs.dataset_overview, overview_jobs.dimension_values,
    chemistry_jobs.compare_parameters, chemistry_jobs.overlay_insitu_general, chemistry_jobs.lab_pivot,
    series_jobs.resample, series_jobs.clip_quantiles, series_jobs.state_insights, series_jobs.numeric_insights,
    layout_jobs.extract_table, layout_jobs.ingest_report, layout_jobs.union_measurements, layout_jobs.merge_datasets,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_pairwise_or_python_steps(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert not [name for name in FORBIDDEN if name in plan]
