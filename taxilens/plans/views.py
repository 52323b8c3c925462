"""Temporary views for Spark SQL over a table folder and its cleaned and enriched trips.

    register_views(spark, "/data/tables")
    spark.sql("SELECT pickup_borough, count(*) FROM enriched_trips GROUP BY pickup_borough").show()

The views are the same lazy plans the jobs use, so SQL over them gets the same pushed filters,
pruned scans and broadcast zone joins.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from taxilens.operators import cleaning as clean
from taxilens.operators import zones as Z
from taxilens.sources.tables import TableFolder

VIEWS = ("trips", "zones", "file_listing", "expected_inputs", "valid_trips", "kept_trips", "enriched_trips")


def register_views(spark: SparkSession, tables: str, prefix: str = "") -> list[str]:
    """Register the folder's tables and the derived trip views; returns the view names.

    The listing and manifest tables are optional and skipped when the folder has none.
    """
    folder = TableFolder(spark, tables)
    trips, zones = folder.trips(), folder.zones()
    kept = clean.clean_trips(trips)
    frames = {
        "trips": trips,
        "zones": zones,
        "valid_trips": clean.valid_trips(trips),
        "kept_trips": kept,
        "enriched_trips": Z.enrich(kept, Z.ZoneLookup.of(zones)),
    }
    for optional in ("file_listing", "expected_inputs"):
        try:
            frames[optional] = folder.table(optional)
        except AnalysisException:
            continue
    for name, df in frames.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in VIEWS if n in frames]
