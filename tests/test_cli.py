"""The command line runs a refresh end to end and reports failures through its exit status."""

from __future__ import annotations

import json
import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run_cli(*args: str) -> subprocess.CompletedProcess:
    env = dict(os.environ, PYTHONPATH=REPO + os.pathsep + os.environ.get("PYTHONPATH", ""))
    cmd = [sys.executable, "-m", "taxilens", "--master", "local[2]", "--conf", "spark.ui.enabled=false", "--conf", "spark.sql.shuffle.partitions=4", *args]
    return subprocess.run(cmd, cwd=REPO, env=env, capture_output=True, text=True, timeout=600)


def test_refresh_and_audit(spark, small, scratch):
    out = os.path.join(scratch, "out")
    done = run_cli("refresh", "--trips", os.path.join(small, "trips.parquet"), "--zones", os.path.join(small, "zones.parquet"), "--output", out)
    assert done.returncode == 0, done.stderr[-2000:]
    report = json.loads(done.stdout.strip().splitlines()[-1])
    assert report["counts"]["trips_loaded"] >= report["counts"]["trips_valid"] >= report["counts"]["trips_kept"] > 0
    from taxilens.plans import refresh as RF

    assert {r["dataset"] for r in RF.require_complete_outputs(RF.audit_outputs(spark, out))} == set(report["paths"])


def test_failure_exits_non_zero(small, scratch):
    done = run_cli("refresh", "--trips", os.path.join(small, "zones.parquet"), "--zones", os.path.join(small, "zones.parquet"), "--output", scratch)
    assert done.returncode == 1
    assert "tpep_pickup_datetime" in done.stderr and "fare_amount" in done.stderr


def test_input_check_exit_status(small):
    expected, listing = os.path.join(small, "expected_inputs.parquet"), os.path.join(small, "file_listing.parquet")
    strict = run_cli("check-inputs", "--expected", expected, "--listing", listing)
    assert strict.returncode == 1 and "required inputs are missing" in strict.stderr
    scoped = run_cli("check-inputs", "--expected", expected, "--listing", listing, "--needed", "trips", "zones")
    assert scoped.returncode == 0, scoped.stderr[-2000:]
    assert json.loads(scoped.stdout.strip().splitlines()[-1])["missing"]


def test_stream_command_processes_the_landing_folder(spark, small, scratch):
    landing = os.path.join(scratch, "landing")
    spark.read.parquet(os.path.join(small, "trips.parquet")).repartition(3).write.parquet(landing)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    done = run_cli("stream", "--trips", landing, "--zones", os.path.join(small, "zones.parquet"), "--output", out, "--checkpoints", ck)
    assert done.returncode == 0, done.stderr[-2000:]
    audited = run_cli("audit", "--output", out)
    assert audited.returncode == 0, audited.stderr[-2000:]
