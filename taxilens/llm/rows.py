"""Shared steps of the corpus operators: text functions over Arrow batches, and written tables.

Every operator takes a DataFrame and the names of its id and text columns. Other columns never
reach an operator's own columns, so names cannot clash: a document's kept columns travel in the
struct ``row`` and what an operator finds in the struct ``found``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

import taxilens
from taxilens.session import run_folder


def column(name: str):
    """The column called exactly ``name``, dots and blanks included."""
    return F.col("`" + name.replace("`", "``") + "`")


#: Documents whose results leave a task together; whole batches of long texts would fill its memory.
ROWS_AT_ONCE = 256

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that their Python can import it."""
    if spark.sparkContext.applicationId in _shipped:
        return
    top = os.path.dirname(os.path.abspath(taxilens.__file__))
    path = os.path.join(tempfile.mkdtemp(prefix="taxilens-package-"), "taxilens.zip")
    with zipfile.ZipFile(path, "w") as archive:
        for folder, _, names in os.walk(top):
            for name in names:
                if name.endswith(".py"):
                    own = os.path.join(folder, name)
                    archive.write(own, os.path.relpath(own, os.path.dirname(top)))
    spark.sparkContext.addPyFile(path)
    _shipped.add(spark.sparkContext.applicationId)


def map_batches(df: DataFrame, run: Callable, schema: T.StructType | str) -> DataFrame:
    """``mapInArrow`` with this package on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def annotate_batches(df: DataFrame, text: str, make: Callable[[], Callable[[list], pa.Array]], found: str, keep: Iterable[str]) -> DataFrame:
    """One row per input row: the ``keep`` columns in ``row``, the result for its text in ``found``.

    ``make`` runs once per task and returns the function that maps a list of texts, as UTF-8 bytes
    (None for null), to an array of ``found``, a DDL schema.
    """
    keep = list(keep)
    row = F.struct(*[column(c) for c in keep]).alias("row")
    source = df.select(row) if text in keep else df.select(row, column(text).cast("binary").alias("text"))
    result = T.StructType.fromDDL(found)

    def run(batches):
        scan = make()
        for batch in batches:
            for part in (batch.slice(k, ROWS_AT_ONCE) for k in range(0, len(batch), ROWS_AT_ONCE)):
                own = part.column(1) if text not in keep else pc.struct_field(part.column(0), [keep.index(text)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), scan(own.to_pylist())], ["row", "found"])

    return map_batches(source, run, T.StructType([source.schema["row"], T.StructField("found", result)]))


def annotate(df: DataFrame, text: str, make: Callable[[], Callable[[bytes], dict]], found: str, keep: Iterable[str]) -> DataFrame:
    """``annotate_batches`` with a function of one text, which returns the fields of ``found``."""
    arrow = to_arrow_type(T.StructType.fromDDL(found))

    def make_all():
        scan = make()
        return lambda texts: pa.array([scan(x) for x in texts], type=arrow)

    return annotate_batches(df, text, make_all, found, keep)


def with_text(found: DataFrame, columns: list[str], text: str, changed: Column) -> DataFrame:
    """The kept columns of annotated documents, with ``changed`` as their text where it is not null.

    A column ``n_chars`` follows the changed text.
    """
    own = {c: F.col("row").getField(c) for c in columns}
    if "n_chars" in own:
        own["n_chars"] = F.when(changed.isNotNull(), F.length(changed)).otherwise(own["n_chars"]).cast(found.schema["row"].dataType["n_chars"].dataType)
    own[text] = F.coalesce(changed, own[text])
    return found.select(*[own[c].alias(c) for c in columns])


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once into the shared checkpoint folder and read it back.

    What follows neither recomputes it nor depends on the executors that made it.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
