"""The command-line runner lists the reports and writes one."""

from __future__ import annotations

import os
import subprocess
import sys

from changelens.reports import REPORTS
from tests.conftest import scale_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = {**os.environ, "PYTHONPATH": REPO, "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"}
    return subprocess.run([sys.executable, "-m", "changelens", *args], capture_output=True, text=True, timeout=300,
                          env=env, cwd=REPO)


def test_list():
    out = _run("list")
    assert out.returncode == 0
    assert "count_by_type:" in out.stdout and len(out.stdout.splitlines()) == len(REPORTS)


def test_run_writes_the_report(spark, tmp_dir):
    target = os.path.join(tmp_dir, "counts")
    out = _run("run", "count_by_type", scale_dir("odd"), target)
    assert out.returncode == 0, out.stderr[-2000:]
    from changelens.plans.type_counts import count_by_type

    got = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert got == sorted(tuple(r) for r in count_by_type(spark, scale_dir("odd")).collect())
