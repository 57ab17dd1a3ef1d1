"""Every job that SQL can state is compared with its DuckDB statement.

Run on the sf0.01 tables and on the small tables with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_root, duck, rows_of_duck, rows_of_spark
from trendlog.plans import events, reports, streams, templates


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rack_report_matches_statement_but_for_the_estimate(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = rows_of_spark(reports.node_slowness_by_rack(spark, data_dir).drop("p95_ms"))
    assert_same_rows(got, rows_of_duck(duck(data_dir), reports.NODE_SLOWNESS_BY_RACK_SQL))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_post_report_matches_statement_but_for_the_estimate(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = rows_of_spark(reports.late_post_report(spark, data_dir).drop("p50_late_s"))
    assert_same_rows(got, rows_of_duck(duck(data_dir), reports.LATE_POSTS_PER_HOUR_SQL))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_metrics_match_statement_but_for_the_estimate(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    got = {tuple(r)[:3]: tuple(r)[3:7] for r in templates.log_metrics(spark, data_dir).collect()}
    want = {r[:3]: r[3:] for r in duck(data_dir).execute(templates.LOG_METRICS_SQL).fetchall()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], rel=1e-12) for k in want)
