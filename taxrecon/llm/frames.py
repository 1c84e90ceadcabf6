"""DataFrame helpers the corpus operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from taxrecon.session import run_dir

_TEXT = "__text"
#: What a Python worker remembers from task to task, to be dropped by tasks that have no use for it.
MEMORIES: list[dict] = []
LANES = 64
SLICE_BYTES = 8 << 20


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in parts of about SLICE_BYTES, which bounds what a task holds at once."""
    for batch in batches:
        rows = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, SLICE_BYTES))
        for start in range(0, max(1, len(batch)), rows):
            yield batch.slice(start, rows)


def _forget() -> None:
    """Drop what earlier tasks of this worker remembered."""
    for memory in MEMORIES:
        memory.clear()


def _free_memory() -> None:
    """Give freed memory back to the system: an idle worker would hold it while others need it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def add_text_columns(docs: DataFrame, added: str, compute: Callable[[pa.Array], list], keep: list[str] | None = None,
                     text: str = "text", only: str | None = None, remembers: bool = False) -> DataFrame:
    """Add columns computed from whole texts, a few megabytes at a time.

    ``compute`` takes the text column of a batch and returns one array for each
    column of ``added`` (a schema string).  ``keep`` names the columns to carry
    along (default: all); one with the name of an added column is replaced.
    ``only`` names a boolean added column: rows where it is false are dropped,
    and the column with them.  ``remembers`` tells that ``compute`` uses MEMORIES;
    other tasks drop them.
    """
    fields = T.StructType.fromDDL(added).fields
    names = {field.name for field in fields}
    keep = [name for name in (docs.columns if keep is None else keep) if name not in names]
    carried = text in keep
    taken = docs.select(*[F.col(f"`{name}`") for name in keep], *([] if carried else [F.col(text).alias(_TEXT)]))
    shown = [field for field in fields if field.name != only]
    schema = T.StructType([docs.schema[name] for name in keep] + shown)
    types = [to_arrow_schema(T.StructType([field]))[0].type for field in fields]
    source = text if carried else _TEXT

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not remembers:
            _forget()
        for batch in _slices(batches):
            values = {field.name: value if isinstance(value, pa.Array) else pa.array(value, kind)
                      for field, kind, value in zip(fields, types, compute(batch.column(source)), strict=True)}
            rows = pa.RecordBatch.from_arrays([batch.column(name) for name in keep] + [values[field.name] for field in shown],
                                              names=keep + [field.name for field in shown])
            yield rows.filter(values[only]) if only else rows
            del batch, values, rows
        _free_memory()

    return taken.mapInArrow(run, schema)


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write a table in the shared folder and read it back.

    The copy cuts the lineage and outlives any executor; its size is known to
    the planner, so a small one is broadcast and a large one is not.
    """
    spark: SparkSession = frame.sparkSession
    path = run_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def numbered(rows: DataFrame, group: str, order: list[str], name: str, lanes: int = LANES) -> DataFrame:
    """Number the rows of each group gaplessly from 0 without bringing a group together.

    Rows are dealt to lanes by the hash of ``order`` and numbered in their lane;
    the sums over the lanes before give each lane its first number.
    """
    names = [column for column in rows.columns if column != name]
    rows = rows.withColumn("__lane", F.pmod(F.xxhash64(*order), F.lit(lanes)).cast("int"))
    before = Window.partitionBy(group).orderBy("__lane").rowsBetween(Window.unboundedPreceding, -1)
    first = (rows.groupBy(group, "__lane").agg(F.count(F.lit(1)).alias("__count"))
             .select(group, "__lane", F.coalesce(F.sum("__count").over(before), F.lit(0)).alias("__first")))
    within = F.row_number().over(Window.partitionBy(group, "__lane").orderBy(*order)) - 1
    return (rows.withColumn("__within", within).join(first, [group, "__lane"])
            .select(*[F.col(f"`{column}`") for column in names], (F.col("__first") + F.col("__within")).alias(name)))
