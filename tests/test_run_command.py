"""The checked run as one command, and the lock that all writing commands take."""

from __future__ import annotations

import pytest

from taxilens.__main__ import _parser, run
from taxilens.plans.checks import RunInProgressError, run_lock


def arguments(small, out, command="run"):
    own = [command, "--trips", f"{small}/trips.parquet", "--zones", f"{small}/zones.parquet", "--output", out]
    if command == "run":
        own += ["--expected", f"{small}/expected_inputs.parquet", "--listing", f"{small}/file_listing.parquet"]
    return _parser().parse_args(own + (["--checkpoints", f"{out}-checkpoints"] if command == "stream" else []))


def test_one_command_checks_refreshes_and_reports(spark, small, scratch):
    done = run(arguments(small, f"{scratch}/out"), spark)
    assert {r["dataset"] for r in done["missing"]} and all("required" in r for r in done["missing"])
    assert {r["trips_covered"] for r in done["audit"]} == {done["counts"]["trips_kept"]}
    assert sum(r["total_trips"] for r in done["reports"]["borough_stats"]) == done["counts"]["trips_kept"]
    assert len(done["reports"]["weekend_stats"]) == 2 and all(r["data_files"] > 0 for r in done["files"])


@pytest.mark.parametrize("command", ["run", "refresh", "stream"])
def test_no_two_runs_at_once(spark, small, scratch, command):
    with run_lock(spark, f"{scratch}/out"), pytest.raises(RunInProgressError):
        run(arguments(small, f"{scratch}/out", command), spark)
