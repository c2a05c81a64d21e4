"""A Parquet result table cut into cells, which batches replace one by one."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL_COL = "cell"
_SIDE_COL = "side"
_MARKER_COL = "is_marker"


def cell_of(merchant_id: Column, buckets: int, time: Column | None = None) -> Column:
    """Cell of a row: a hash bucket of its merchant, within the month of ``time`` if given."""
    bucket = F.pmod(F.xxhash64(merchant_id), F.lit(buckets)).cast("string")
    if time is None:
        return bucket
    return F.concat(F.coalesce(F.date_format(time, "yyyy-MM"), F.lit("untimed")), F.lit("_"), bucket)


def gathered(rows: DataFrame, cells: Iterable[str]) -> DataFrame:
    """``rows`` with those of a cell together, and a marker per cell, so that a cell without rows is replaced too."""
    markers = rows.sparkSession.createDataFrame([(c,) for c in cells], f"{CELL_COL} string").withColumn(_MARKER_COL, F.lit(True))
    marked = rows.withColumn(_MARKER_COL, F.lit(False)).unionByName(markers, allowMissingColumns=True)
    return marked.hint("rebalance", CELL_COL)


class CellTable:
    """Rows stored as ``<path>/side=<0 or 1>/cell=<cell>/``.

    Each cell has two sides. ``published`` maps a cell to the side that
    readers see. A batch writes the other side of the cells it touches, which
    replaces what has been there since the batch before the last, and is then
    published. A stop in between leaves the visible side as it is, and the
    table never takes more than twice its size, however many batches run.
    A DataFrame read earlier stays valid until two more batches have touched
    its cells.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self, published: dict[str, int], cells: Iterable[str] | None = None) -> DataFrame:
        """Published rows, of all cells or of ``cells``, with their cell."""
        full = T.StructType([*self.schema.fields, T.StructField(CELL_COL, T.StringType())])
        wanted = published.keys() if cells is None else published.keys() & set(cells)
        if not wanted:
            return self.spark.createDataFrame([], full)
        stored = T.StructType([*full.fields, T.StructField(_SIDE_COL, T.IntegerType()), T.StructField(_MARKER_COL, T.BooleanType())])
        folders = [f"{self.path}/{_SIDE_COL}={published[c]}/{CELL_COL}={c}" for c in sorted(wanted)]
        rows = self.spark.read.schema(stored).option("basePath", self.path).parquet(*folders)
        return rows.where(~F.col(_MARKER_COL)).select(*full.fieldNames())

    def write(self, rows: DataFrame, sides: dict[str, int]) -> None:
        """Replace the given side of each cell in ``sides`` by its new rows, not yet visible to readers.

        Every cell needs a row, or a marker from ``gathered``. Each task writes
        a file for every cell that it has rows of.
        """
        if _MARKER_COL not in rows.columns:
            rows = rows.withColumn(_MARKER_COL, F.lit(False))
        second = F.col(CELL_COL).isin([c for c, side in sides.items() if side == 1])
        (
            rows.select(*self.schema.fieldNames(), CELL_COL, _MARKER_COL)
            .withColumn(_SIDE_COL, F.when(second, 1).otherwise(0))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(_SIDE_COL, CELL_COL)
            .parquet(self.path)
        )
