"""Jobs over the trip table alone: scans, filters, derived columns, cleaning and its accounting.

Each job takes a session and the folder of tables and returns a lazy DataFrame. The constants named
``*_SQL`` state what a job returns as DuckDB SQL over views named after the tables; the test suite
compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.operators import cleaning as clean
from taxilens.operators import quality
from taxilens.plans import sql as S
from taxilens.sinks.writers import write_dataset
from taxilens.sources.tables import TableFolder
from taxilens.sources.trips import required_columns_check as check_columns
from taxilens.session import run_folder


def _trips(spark: SparkSession, tables: str) -> DataFrame:
    return TableFolder(spark, tables).trips()


def scan_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored trip row, all columns in stored order; fails naming any missing required column."""
    return _trips(spark, tables)


SCAN_PARQUET_SQL = f"SELECT {S.TRIP_COLUMNS} FROM trips"


def filter_distance(spark: SparkSession, tables: str) -> DataFrame:
    return clean.filter_distance(_trips(spark, tables))


FILTER_DISTANCE_SQL = f"SELECT {S.TRIP_COLUMNS} FROM trips WHERE trip_distance > 0 AND trip_distance < 100"


def filter_fare(spark: SparkSession, tables: str) -> DataFrame:
    return clean.filter_fare(_trips(spark, tables))


FILTER_FARE_SQL = f"SELECT {S.TRIP_COLUMNS} FROM trips WHERE fare_amount > 0 AND fare_amount < 1000"


def filter_passengers(spark: SparkSession, tables: str) -> DataFrame:
    return clean.filter_passengers(_trips(spark, tables))


FILTER_PASSENGERS_SQL = f"SELECT {S.TRIP_COLUMNS} FROM trips WHERE passenger_count > 0 AND passenger_count <= 6"


def valid_trips(spark: SparkSession, tables: str) -> DataFrame:
    return clean.valid_trips(_trips(spark, tables))


VALID_TRIPS_SQL = f"SELECT {S.TRIP_COLUMNS} FROM trips WHERE {S.VALID_PREDICATE_SQL}"


def trip_duration(spark: SparkSession, tables: str) -> DataFrame:
    return clean.with_trip_duration(_trips(spark, tables))


TRIP_DURATION_SQL = f"SELECT {S.TRIP_COLUMNS}, {S.DURATION_SQL} AS trip_duration_minutes FROM trips"


def fare_per_mile(spark: SparkSession, tables: str) -> DataFrame:
    return clean.with_fare_per_mile(_trips(spark, tables))


FARE_PER_MILE_SQL = f"SELECT {S.TRIP_COLUMNS}, {S.FARE_PER_MILE_SQL} AS fare_per_mile FROM trips"


def fare_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    return clean.with_fare_per_minute(_trips(spark, tables))


FARE_PER_MINUTE_SQL = f"SELECT {S.TRIP_COLUMNS}, {S.FARE_PER_MINUTE_SQL} AS fare_per_minute FROM trips"


def pickup_hour(spark: SparkSession, tables: str) -> DataFrame:
    return clean.with_pickup_hour(_trips(spark, tables))


PICKUP_HOUR_SQL = f"SELECT {S.TRIP_COLUMNS}, {S.PICKUP_HOUR_SQL} AS pickup_hour FROM trips"


def pickup_day_of_week(spark: SparkSession, tables: str) -> DataFrame:
    return clean.with_pickup_day_of_week(_trips(spark, tables))


PICKUP_DAY_OF_WEEK_SQL = f"SELECT {S.TRIP_COLUMNS}, {S.DAY_OF_WEEK_SQL} AS pickup_day_of_week FROM trips"


def weekend_flag(spark: SparkSession, tables: str) -> DataFrame:
    return clean.with_weekend_flag(_trips(spark, tables))


WEEKEND_FLAG_SQL = f"SELECT {S.TRIP_COLUMNS}, {S.WEEKEND_SQL} AS is_weekend FROM trips"


def derive_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Valid trips with the six derived columns; nothing is filtered after validity."""
    return clean.derive_metrics(clean.valid_trips(_trips(spark, tables)))


DERIVED_COLUMNS_SQL = (
    f"{S.TRIP_COLUMNS}, trip_duration_minutes, fare_per_mile, fare_per_minute, pickup_hour, "
    "pickup_day_of_week, is_weekend"
)
DERIVE_METRICS_SQL = f"WITH {S.KEPT_TRIPS_CTE} SELECT {DERIVED_COLUMNS_SQL} FROM valid"


def filter_duration(spark: SparkSession, tables: str) -> DataFrame:
    return clean.filter_duration(clean.derive_metrics(clean.valid_trips(_trips(spark, tables))))


FILTER_DURATION_SQL = (
    f"WITH {S.KEPT_TRIPS_CTE} SELECT {DERIVED_COLUMNS_SQL} FROM valid "
    "WHERE trip_duration_minutes > 0 AND trip_duration_minutes < 180"
)


def filter_fare_per_mile(spark: SparkSession, tables: str) -> DataFrame:
    return clean.filter_fare_per_mile(clean.derive_metrics(clean.valid_trips(_trips(spark, tables))))


FILTER_FARE_PER_MILE_SQL = f"WITH {S.KEPT_TRIPS_CTE} SELECT {DERIVED_COLUMNS_SQL} FROM valid WHERE fare_per_mile < 50"


def clean_trips(spark: SparkSession, tables: str) -> DataFrame:
    return clean.clean_trips(_trips(spark, tables))


CLEAN_TRIPS_SQL = f"WITH {S.KEPT_TRIPS_CTE} SELECT {DERIVED_COLUMNS_SQL} FROM kept"


def project_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return clean.project_metrics(clean.clean_trips(_trips(spark, tables)))


PROJECT_METRICS_SQL = (
    f"WITH {S.KEPT_TRIPS_CTE} SELECT trip_distance, fare_amount, trip_duration_minutes, fare_per_mile, "
    "pickup_hour, is_weekend FROM kept"
)


def cleaning_funnel(spark: SparkSession, tables: str) -> DataFrame:
    folder = TableFolder(spark, tables)
    return quality.cleaning_funnel(folder.trips(), folder.zones())


CLEANING_FUNNEL_SQL = f"""WITH {S.KEPT_TRIPS_CTE}
SELECT (SELECT count(*) FROM trips) AS trips_loaded,
       (SELECT count(*) FROM zones) AS zones_loaded,
       (SELECT count(*) FROM valid) AS trips_valid,
       (SELECT count(*) FROM kept) AS trips_kept"""


def rejection_reasons(spark: SparkSession, tables: str) -> DataFrame:
    return quality.rejection_reasons(_trips(spark, tables))


REJECTION_REASONS_SQL = f"""WITH {S.KEPT_TRIPS_CTE}
SELECT 'distance' AS rule, count(*) AS checked,
       count(*) FILTER (WHERE NOT coalesce(trip_distance > 0 AND trip_distance < 100, false)) AS rejected FROM derived
UNION ALL
SELECT 'fare', count(*), count(*) FILTER (WHERE NOT coalesce(fare_amount > 0 AND fare_amount < 1000, false)) FROM derived
UNION ALL
SELECT 'passengers', count(*),
       count(*) FILTER (WHERE NOT coalesce(passenger_count > 0 AND passenger_count <= 6, false)) FROM derived
UNION ALL
SELECT 'duration', count(*),
       count(*) FILTER (WHERE NOT coalesce(trip_duration_minutes > 0 AND trip_duration_minutes < 180, false)) FROM valid
UNION ALL
SELECT 'fare_per_mile', count(*), count(*) FILTER (WHERE NOT coalesce(fare_per_mile < 50, false)) FROM valid"""


def rejected_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Every dropped trip with the first rule it fails (lazy, not written)."""
    return quality.rejected_trips(_trips(spark, tables))


def rejected_trips_quarantine(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the dropped trips, labelled by their first failed rule, as their own dataset."""
    output = output or run_folder(spark, "quarantine") + "/rejected_trips"
    write_dataset(rejected_trips(spark, tables), output)
    return spark.read.parquet(output)


_FIRST_FAILED_SQL = (
    "CASE WHEN NOT coalesce(trip_distance > 0 AND trip_distance < 100, false) THEN 'distance' "
    "WHEN NOT coalesce(fare_amount > 0 AND fare_amount < 1000, false) THEN 'fare' "
    "WHEN NOT coalesce(passenger_count > 0 AND passenger_count <= 6, false) THEN 'passengers' "
    "WHEN NOT coalesce(trip_duration_minutes > 0 AND trip_duration_minutes < 180, false) THEN 'duration' "
    "WHEN NOT coalesce(fare_per_mile < 50, false) THEN 'fare_per_mile' END"
)
REJECTED_TRIPS_QUARANTINE_SQL = f"""WITH {S.DERIVED_TRIPS_CTE},
labelled AS (SELECT *, {_FIRST_FAILED_SQL} AS reject_reason FROM derived)
SELECT {S.TRIP_COLUMNS}, reject_reason FROM labelled WHERE reject_reason IS NOT NULL"""


def duplicate_trips(spark: SparkSession, tables: str) -> DataFrame:
    return quality.duplicate_rows(_trips(spark, tables))


DUPLICATE_TRIPS_SQL = f"""SELECT {S.TRIP_COLUMNS}, count(*) AS copies FROM trips
GROUP BY ALL HAVING count(*) > 1"""

# The month a trip file is for; trips outside it are reported, never dropped.
DEFAULT_MONTH = "2024-01"


def out_of_month_trips(spark: SparkSession, tables: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return quality.out_of_month_trips(clean.clean_trips(_trips(spark, tables)), month)


OUT_OF_MONTH_TRIPS_SQL = f"""WITH {S.KEPT_TRIPS_CTE}
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trip_count, sum(fare_amount) AS total_fare
FROM kept
WHERE tpep_pickup_datetime < TIMESTAMP '2024-01-01 00:00:00' OR tpep_pickup_datetime >= TIMESTAMP '2024-02-01 00:00:00'
GROUP BY 1"""


def required_columns_check(spark: SparkSession, tables: str) -> DataFrame:
    """One row per required trip column: present, its type and whether the type is usable."""
    trips = TableFolder(spark, tables).table("trips")
    return check_columns(spark, trips)



def vendor_rejection_rates(spark: SparkSession, tables: str) -> DataFrame:
    return quality.rejection_rate_by_vendor(_trips(spark, tables))


VENDOR_REJECTION_RATES_SQL = f"""WITH {S.DERIVED_TRIPS_CTE}
SELECT VendorID, count(*) AS trips,
       count(*) FILTER (WHERE NOT coalesce({S.VALID_PREDICATE_SQL} AND {S.KEPT_PREDICATE_SQL}, false)) AS rejected,
       count(*) FILTER (WHERE NOT coalesce({S.VALID_PREDICATE_SQL} AND {S.KEPT_PREDICATE_SQL}, false)) / count(*) AS rejected_share
FROM derived GROUP BY VendorID"""


def charge_total_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    return quality.charge_total_mismatches(_trips(spark, tables))


_CHARGE_SUM_SQL = " + ".join(f"coalesce({c}, 0)" for c in quality.CHARGE_COLUMNS)
CHARGE_TOTAL_MISMATCHES_SQL = f"""WITH g AS (SELECT VendorID, total_amount - ({_CHARGE_SUM_SQL}) AS gap FROM trips),
f AS (SELECT VendorID, gap, coalesce(abs(gap) > 0.005, true) AS off FROM g)
SELECT VendorID, count(*) AS trips, count(*) FILTER (WHERE off) AS mismatched,
       sum(CASE WHEN off THEN abs(gap) END) AS total_gap, count(*) FILTER (WHERE off) / count(*) AS mismatched_share
FROM f GROUP BY VendorID"""


REQUIRED_COLUMNS_CHECK_SQL = """WITH req(column_name, kind, ord) AS (
    VALUES ('tpep_pickup_datetime', 'timestamp', 1), ('tpep_dropoff_datetime', 'timestamp', 2),
           ('passenger_count', 'numeric', 3), ('trip_distance', 'numeric', 4), ('fare_amount', 'numeric', 5),
           ('PULocationID', 'integer', 6), ('DOLocationID', 'integer', 7)
),
cols AS (
    SELECT column_name,
           CASE data_type WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'SMALLINT' THEN 'smallint'
                WHEN 'TINYINT' THEN 'tinyint' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
                WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END AS data_type
    FROM information_schema.columns WHERE table_name = 'trips'
)
SELECT r.column_name, c.column_name IS NOT NULL AS present, c.data_type,
       coalesce(CASE r.kind
                    WHEN 'timestamp' THEN c.data_type IN ('timestamp', 'timestamp_ntz')
                    WHEN 'integer' THEN c.data_type IN ('tinyint', 'smallint', 'int', 'bigint')
                    ELSE c.data_type IN ('tinyint', 'smallint', 'int', 'bigint', 'float', 'double') OR c.data_type LIKE 'decimal%'
                END, false) AS ok
FROM req r LEFT JOIN cols c ON c.column_name = r.column_name"""
