"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import os

from tessera.__main__ import main
from tessera.jobs import JOBS, run


def test_jobs_are_callables_of_the_plans():
    assert all(callable(job) for job in JOBS.values())
    assert all(job.__module__.startswith("tessera.") for job in JOBS.values())
    assert "books_per_library" in JOBS and "feed_audit_lines" in JOBS


def test_run_writes_result(spark, root, scratch):
    out = os.path.join(scratch, "result")
    assert main(["run", "books_per_library", "--root", root, "--out", out]) == 0
    assert spark.read.parquet(out).count() == run(spark, "books_per_library", root).count()

