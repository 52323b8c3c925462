"""Input manifest check, output file summary and the run lock, on made-up listings."""

from __future__ import annotations

import datetime as dt

import pytest

from taxilens.operators import audit as A
from taxilens.plans import checks

LISTING_SCHEMA = "path string, modificationTime timestamp_ntz, length bigint"
T0 = dt.datetime(2024, 2, 1)

# Made-up lake listing: markers, hidden files, empty files, blanks and case in names.
LISTING = [
    ("/lake/landing/trips/2024-01/part-0.parquet", T0, 100),
    ("/lake/landing/trips/2024-01/_SUCCESS", T0, 0),
    ("/lake/landing/zones/zone_lookup.csv", T0, 50),
    ("/lake/landing/rate_cards/rates.csv", T0, 0),
    ("/lake/landing/payments/.part-0.crc", T0, 12),
    ("/lake/landing/Shapes/a.json", T0, 10),
    ("/lake/output/processed_trips/part-0.parquet", T0, 70),
    ("/lake/output/processed_trips/pickup_date=2024-01-01/part-1.parquet", T0, 30),
    ("/lake/output/processed_trips/_SUCCESS", T0, 0),
    ("/lake/output/borough_stats/part-0.parquet", T0, 5),
    ("/lake/output/borough_stats/.part-0.parquet.crc", T0, 1),
    ("/lake/output/hourly_stats/empty.parquet", T0, 0),
    ("/lake/output/weekend_stats_old/part-0.parquet", T0, 9),
]
EXPECTED = [
    ("trips", "/lake/landing/trips/2024-01/", True),
    ("zones", "/lake/landing/zones/zone_lookup.csv", True),
    ("rate_cards", "/lake/landing/rate_cards/", True),
    ("payments", "/lake/landing/payments/", True),
    ("shapes", "/lake/landing/shapes/", False),
    ("trips_prefix", "/lake/landing/trips/2024", False),
]


@pytest.fixture()
def listing(spark):
    return spark.createDataFrame(LISTING, LISTING_SCHEMA)


@pytest.fixture()
def expected(spark):
    return spark.createDataFrame(EXPECTED, "dataset string, path_prefix string, required boolean")


def test_missing_inputs(listing, expected):
    got = sorted(r.dataset for r in A.missing_inputs(expected, listing).collect())
    # An empty file, a hidden file, a case mismatch and a prefix without '/' all count as missing.
    assert got == ["payments", "rate_cards", "shapes", "trips_prefix"]


def test_require_inputs_names_every_missing_required(listing, expected):
    with pytest.raises(A.MissingInputsError) as err:
        A.require_inputs(A.missing_inputs(expected, listing))
    assert "payments" in str(err.value) and "rate_cards" in str(err.value) and "shapes" not in str(err.value)
    A.require_inputs(A.missing_inputs(expected, listing), ("trips", "zones"))


def test_output_summary(spark, listing):
    got = {r.dataset: (r.data_files, r.total_bytes, r.run_id, r.run_date) for r in
           A.output_summary(spark, listing, "/lake/output", "r1", dt.date(2024, 2, 1)).collect()}
    d = dt.date(2024, 2, 1)
    assert got == {
        "processed_trips": (2, 100, "r1", d),
        "borough_stats": (1, 5, "r1", d),
        "hourly_stats": (0, 0, "r1", d),
        "weekend_stats": (0, 0, "r1", d),
    }


def test_run_lock_allows_one_run_at_a_time(spark, scratch):
    with checks.run_lock(spark, scratch):
        with pytest.raises(checks.RunInProgressError):
            with checks.run_lock(spark, scratch):
                pass
    with checks.run_lock(spark, scratch):
        pass


def test_lock_is_released_when_a_run_fails(spark, scratch):
    with pytest.raises(ValueError):
        with checks.run_lock(spark, scratch):
            raise ValueError("step failed")
    with checks.run_lock(spark, scratch):
        pass


def test_checked_run_stops_before_writing(spark, scratch, small, listing, expected):
    import os

    with pytest.raises(A.MissingInputsError):
        checks.checked_run(spark, small + "/trips.parquet", small + "/zones.parquet", scratch, expected, listing)
    assert not os.path.exists(os.path.join(scratch, "processed_trips"))


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_checked_run_audits_and_summarises(spark, scratch, small, listing, expected, scheme):
    run = checks.checked_run(
        spark, small + "/trips.parquet", small + "/zones.parquet", scheme + scratch, expected, listing, inputs_needed=("trips", "zones")
    )
    audit = {r.dataset: r for r in run.audit.collect()}
    assert all(r.present for r in audit.values())
    assert len({r.trips_covered for r in audit.values()}) == 1
    summary = {r.dataset: r for r in run.summary.collect()}
    assert summary["borough_stats"].data_files == 1 and summary["processed_trips"].data_files >= 1


def test_sql_views_match_the_jobs(spark, small):
    from taxilens.plans import cleaning as jobs
    from taxilens.plans.views import register_views

    names = register_views(spark, small, prefix="t_")
    assert "t_enriched_trips" in names and "t_file_listing" in names
    assert spark.sql("SELECT count(*) FROM t_kept_trips").first()[0] == jobs.clean_trips(spark, small).count()
    by_borough = spark.sql("SELECT pickup_borough, count(*) AS n FROM t_enriched_trips GROUP BY pickup_borough")
    assert sum(r.n for r in by_borough.collect()) == jobs.clean_trips(spark, small).count()
