"""Row-level semantics of cleaning, derivation, enrichment and the reports on hand-made trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import golden as G
from taxilens.functions import columns as C
from taxilens.operators import cleaning as clean
from taxilens.operators import quality as Q
from taxilens.operators import reports as rep
from taxilens.operators import zones as Z
from taxilens.sources.trips import MissingColumnsError, require_columns


@pytest.fixture(scope="module")
def trips(spark):
    return G.trips(spark)


@pytest.fixture(scope="module")
def lookup(spark):
    return Z.ZoneLookup.of(G.zones(spark))


@pytest.fixture(scope="module")
def enriched(trips, lookup):
    return Z.enrich(clean.clean_trips(trips), lookup)


def test_funnel_is_21_12_7(spark, trips):
    row = Q.cleaning_funnel(trips, G.zones(spark)).first()
    assert tuple(row) == (21, 5, 12, 7)


def ids(df):
    return sorted(r.trip_id for r in df.select("trip_id").collect())


def test_each_rule_filters_alone(trips):
    assert 8 not in ids(clean.filter_distance(trips)) and 10 not in ids(clean.filter_distance(trips))
    assert {11, 12, 13}.isdisjoint(ids(clean.filter_fare(trips)))
    assert {14, 15, 16}.isdisjoint(ids(clean.filter_passengers(trips)))
    assert len(ids(clean.valid_trips(trips))) == 12


def test_duration_and_fare_rules_after_validity(trips):
    derived = clean.derive_metrics(clean.valid_trips(trips))
    assert derived.count() == 12
    by_duration = {r.trip_id for r in clean.filter_duration(derived).collect()}
    assert by_duration == {1, 2, 3, 4, 5, 6, 7, 21}
    by_rate = {r.trip_id for r in clean.filter_fare_per_mile(derived).collect()}
    assert 21 not in by_rate and {17, 18, 19, 20} <= by_rate


def test_zero_duration_gives_null_rate_without_error(trips):
    row = clean.derive_metrics(trips).where("trip_id = 17").first()
    assert row.trip_duration_minutes == 0.0 and row.fare_per_minute is None


def test_derived_columns_follow_all_inputs_in_order(trips):
    derived = clean.derive_metrics(trips)
    assert derived.columns == trips.columns + list(C.DERIVED_COLUMNS)
    types = dict(derived.dtypes)
    assert [types[c] for c in C.DERIVED_COLUMNS] == ["double", "double", "double", "int", "int", "int"]


def test_expected_detail(enriched):
    rows = enriched.orderBy("trip_id").collect()
    assert [r.trip_id for r in rows] == list(G.EXPECTED_DETAIL)
    for r in rows:
        actual = (r.trip_duration_minutes, r.fare_per_mile, r.fare_per_minute, r.pickup_hour, r.pickup_day_of_week,
                  r.is_weekend, r.pickup_borough, r.dropoff_borough)
        assert G.rows_close([actual], [G.EXPECTED_DETAIL[r.trip_id]]), (r.trip_id, actual)


def test_zone_columns_and_misses(enriched):
    assert enriched.columns[-6:] == ["pickup_zone_id", "pickup_borough", "pickup_zone", "dropoff_zone_id", "dropoff_borough", "dropoff_zone"]
    miss = enriched.where("trip_id = 6").first()
    assert miss.PULocationID == 999 and miss.pickup_zone_id is None and miss.pickup_zone is None
    assert enriched.where("trip_id = 4").first().dropoff_zone == "Out of area"


def test_borough_report_ranked(enriched):
    ranked = rep.boroughs_by_volume(rep.borough_report(enriched)).collect()
    assert [r.position for r in ranked] == [1, 2, 3, 4, 5]
    assert G.rows_close([tuple(r)[1:] for r in ranked], G.EXPECTED_BOROUGHS)


def test_hourly_and_weekend_reports(enriched):
    hourly = rep.hours_in_order(rep.hourly_report(enriched)).collect()
    assert G.rows_close([tuple(r)[1:] for r in hourly], G.EXPECTED_HOURLY)
    weekend = rep.weekend_report(enriched).orderBy("is_weekend").collect()
    assert G.rows_close([tuple(r) for r in weekend], G.EXPECTED_WEEKEND)


def test_one_pass_reports_equal_separate_ones(enriched):
    parts = rep.split_reports(rep.all_reports(enriched))
    separate = {
        "borough_stats": rep.borough_report(enriched),
        "hourly_stats": rep.hourly_report(enriched),
        "weekend_stats": rep.weekend_report(enriched),
    }
    for name, df in separate.items():
        key = df.columns[0]
        a = [tuple(r) for r in parts[name].orderBy(F.col(key).asc_nulls_first()).collect()]
        b = [tuple(r) for r in df.orderBy(F.col(key).asc_nulls_first()).collect()]
        assert parts[name].columns == df.columns
        assert G.rows_close(a, b, 1e-12), name


def test_report_counts_sum_to_kept(enriched):
    for df, col in [(rep.borough_report(enriched), "total_trips"), (rep.hourly_report(enriched), "trip_count"), (rep.weekend_report(enriched), "trip_count")]:
        assert df.agg(F.sum(col)).first()[0] == 7


def test_quarantine_labels_first_failed_rule(trips):
    labels = {r.trip_id: r.reject_reason for r in Q.rejected_trips(trips).collect()}
    expected = {t[0]: t[8] for t in G.TRIPS if t[8] != "kept"}
    assert labels == expected


def test_kept_and_quarantined_make_the_input(trips):
    kept = clean.clean_trips(trips).select(*trips.columns)
    rejected = Q.rejected_trips(trips).drop("reject_reason")
    assert kept.unionByName(rejected).exceptAll(trips).count() == 0
    assert kept.count() + rejected.count() == trips.count()


def test_rejection_reasons(trips):
    got = {r.rule: (r.checked, r.rejected) for r in Q.rejection_reasons(trips).collect()}
    assert got == {"distance": (21, 3), "fare": (21, 3), "passengers": (21, 3), "duration": (12, 4), "fare_per_mile": (12, 1)}


def test_cleaning_is_idempotent(trips):
    once = clean.clean_trips(trips)
    again = clean.clean_trips(once.select(*trips.columns))
    assert again.count() == once.count()


def test_preview_is_a_total_order_top_n(enriched):
    top = rep.preview_top_n(enriched, 3).collect()
    assert [r["rank"] for r in top] == [1, 2, 3]
    assert top[0].fare_amount == 999.0 and top[1].trip_duration_minutes == 30.0


def test_empty_trips_give_empty_reports_with_schemas(spark, trips, lookup):
    empty = Z.enrich(clean.clean_trips(trips.limit(0)), lookup)
    for df in (rep.borough_report(empty), rep.hourly_report(empty), rep.weekend_report(empty)):
        assert df.count() == 0 and len(df.columns) >= 4
    assert empty.count() == 0 and len(empty.columns) == len(trips.columns) + 12


def test_repeated_zone_id_multiplies_trips_and_is_found(spark, trips):
    doubled = G.zones(spark).unionByName(spark.createDataFrame([(1, "North", "Harbor Two", "outer")], G.ZONE_SCHEMA))
    kept = clean.clean_trips(trips)
    assert Z.enrich(kept, Z.ZoneLookup.of(doubled)).count() > kept.count()
    found = Z.zone_key_check(doubled).collect()
    assert [(r.LocationID, r.copies, r.names) for r in found] == [(1, 2, ["Harbor", "Harbor Two"])]
    with pytest.raises(Z.DuplicateZoneError):
        Z.require_unique_zone_ids(doubled)


def test_missing_required_column_is_named(trips):
    with pytest.raises(MissingColumnsError, match="fare_amount"):
        require_columns(trips.drop("fare_amount"))


def test_wrong_type_is_not_ok(spark, trips):
    from taxilens.sources.trips import required_columns_check

    bad = trips.withColumn("PULocationID", F.col("PULocationID").cast("double")).drop("trip_distance")
    rows = {r.column_name: (r.present, r.data_type, r.ok) for r in required_columns_check(spark, bad).collect()}
    assert rows["PULocationID"] == (True, "double", False)
    assert rows["trip_distance"] == (False, None, False)
    assert rows["fare_amount"] == (True, "double", True)


def test_zone_name_collisions(spark):
    got = [(r.Zone, r.ids, r.id_count) for r in Z.zone_name_collisions(G.zones(spark)).collect()]
    assert got == [("Market", [2, 3], 2)]


def test_zone_misses(spark, trips, lookup):
    got = sorted(tuple(r) for r in Z.zone_misses(clean.clean_trips(trips), G.zones(spark)).collect())
    assert got == [("dropoff", 999, 1), ("pickup", 999, 1)]


def test_custom_bounds_change_the_cleaning_consistently(spark, trips):
    from taxilens.functions.rules import TRIP_RULES

    shorter = TRIP_RULES.with_bounds("distance", high=50)
    kept = {r.trip_id for r in clean.clean_trips(trips, shorter).collect()}
    assert kept == {1, 2, 4, 5, 6, 7}
    rejected = Q.rejected_trips(trips, shorter)
    assert {r.trip_id: r.reject_reason for r in rejected.collect()}[3] == "distance"
    assert len(kept) + rejected.count() == trips.count()
    assert tuple(Q.cleaning_funnel(trips, G.zones(spark), shorter).first()) == (21, 5, 11, 6)
    with pytest.raises(KeyError):
        TRIP_RULES.with_bounds("speed", high=80)
