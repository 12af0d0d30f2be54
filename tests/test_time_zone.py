"""Results do not depend on the session time zone (all timestamps are zone-less)."""

from __future__ import annotations

import pytest

from wellspark.plans import series_jobs, volume_jobs


def _rows(df):
    return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job", [volume_jobs.pumped_report, series_jobs.state_durations, series_jobs.numeric_insights,
                                 series_jobs.resample], ids=lambda j: j.__name__)
def test_same_rows_in_another_time_zone(spark, data_root, job):
    base = f"{data_root}/sf0.01"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.catalog.clearCache()
        utc = _rows(job(spark, base))
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        spark.catalog.clearCache()
        local = _rows(job(spark, base))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
        spark.catalog.clearCache()
    assert utc == local
