"""Feeds and DNS lines are read at the same time, so that neither leaves cores idle."""

from __future__ import annotations

import threading
from functools import cached_property

import pytest

from hostlens import jobs
from hostlens.plans.scorecard import Scorecard


@pytest.mark.parametrize("job", ["merge_reports", "write_report_csv", "shared_hosting_counts"])
def test_feeds_and_dns_lines_are_read_side_by_side(spark, data_dir, monkeypatch, job):
    both = threading.Barrier(2, timeout=60)

    class Waiting(Scorecard):
        """Neither step goes on before the other has begun."""

        @cached_property
        def hits(self):
            both.wait()
            return super().hits

        @cached_property
        def pairs(self):
            both.wait()
            return super().pairs

    monkeypatch.setattr(jobs, "Scorecard", Waiting)
    assert getattr(jobs, job)(spark, f"{data_dir}/sf0.001").count() > 0
