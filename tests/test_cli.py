"""The command line lists every job and runs one over a folder."""

from __future__ import annotations

import os
import tempfile

from marquee.__main__ import jobs, main


def test_jobs_are_discovered():
    names = jobs()
    assert {"roas_by_channel", "service_breakdown", "brute_force", "search", "asset_popularity"} <= set(names)


def test_run_writes_a_new_folder(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "roas")
    assert main(["run", "roas_by_channel", sf0001, "--param", "as_of=2025-12-20", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
