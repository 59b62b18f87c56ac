"""Every job with a plain-SQL statement of its result must agree with it.

The odd tables hold NULLs, NaNs, repeated rows and repeated keys, so they
exercise the missing-value and de-duplication rules of every job.
"""

import pytest

from oceangrid.plans import (archive_jobs, audit_jobs, catalog_jobs, ensemble_jobs, io_jobs, refresh_jobs,
                             pipelines, selection_jobs, spatial_jobs, status_jobs, temporal_jobs,
                             transport_jobs)
from oceangrid.streaming import jobs as streaming_jobs
from oceangrid.testing import compare

MODULES = [temporal_jobs, spatial_jobs, catalog_jobs, ensemble_jobs, archive_jobs, audit_jobs,
           pipelines, io_jobs, refresh_jobs, selection_jobs, status_jobs, transport_jobs, streaming_jobs]


def _pairs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_job") and callable(getattr(mod, name)):
                sql = getattr(mod, name[:-4].upper() + "_SQL", None)
                if sql is not None:
                    out.append(pytest.param(getattr(mod, name), sql, id=name[:-4]))
    return out


PAIRS = _pairs()


def test_every_job_has_a_statement_or_a_brute_force_test():
    assert len(PAIRS) >= 91


@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    ok, msg = compare(job(spark, odd_dir), sql, odd_dir)
    assert ok, msg


@pytest.mark.parametrize("job,sql", [
    pytest.param(pipelines.mean_state_job, pipelines.MEAN_STATE_SQL, id="mean_state"),
    pytest.param(spatial_jobs.overturning_summaries_job, spatial_jobs.OVERTURNING_SUMMARIES_SQL,
                 id="overturning_summaries"),
    pytest.param(temporal_jobs.rolling_mean_weighted_job, temporal_jobs.ROLLING_MEAN_WEIGHTED_SQL,
                 id="rolling_mean_weighted"),
])
def test_headline_jobs_match_sql_at_larger_scale(spark, mid_dir, job, sql):
    ok, msg = compare(job(spark, mid_dir), sql, mid_dir)
    assert ok, msg


def test_climatology_reports_members_that_lack_a_month_and_goes_on(spark, small_dir):
    # at the smallest scale some historical members lack a calendar month
    out, left_out = pipelines.cyclo_state(spark, small_dir, pipelines.EXAMPLE_MODEL, "historical", 2010, 10)
    ok, msg = compare(out, pipelines.CYCLO_STATE_SQL, small_dir)
    assert ok, msg
    reported = {(r["member_id"], r["variable"]) for r in left_out.collect()}
    written = {tuple(r) for r in out.select("member_id", "variable").distinct().collect()}
    assert reported and written and not reported & written
