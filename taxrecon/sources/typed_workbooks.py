"""Typed tables from uploaded workbooks, by the headers of each sheet kind.

Tasks receive paths and open the files themselves, so no file content is shuffled and
a sheet is read as a stream, whatever its size.  Every workbook is parsed once; its
rows land as text in the columns that their headers stand for, and from there each
sheet kind is typed and written as a table.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from taxrecon.schemas import TABLES, MissingColumnsError
from taxrecon.session import file_tasks
from taxrecon.sources import sinks
from taxrecon.sources.layouts import REQUIRED, UPLOADED
from taxrecon.sources.manifest import extension
from taxrecon.sources.workbooks import open_file, row_maps, sheet_parts, typed_value

cloudpickle.register_pickle_by_value(sys.modules[__name__])

READABLE = "xlsx"
#: Columns profiled in one pass.
PROFILED_TOGETHER = 12
TEXT = "source_file string, source_row bigint, headers array<string>, others map<string,string>, cells struct<{}>"


def _sheet_reader(layout: dict[str, str]):
    """mapInArrow body: rows of the workbook at each path as text, after one row numbered 0 with its headers.

    ``cells`` has the columns of ``layout``, ``others`` what stands under other headers.
    """
    names = ["source_file", "source_row", "headers", "others", "cells"]
    columns, others_type = list(layout.values()), pa.map_(pa.string(), pa.string())

    def read_sheets(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with open_file(path) as file:
                    parts = sheet_parts(file, str.strip)
                    header = next(parts, None)
                    if header is None:
                        continue
                    row = pa.StructArray.from_arrays([pa.nulls(1, pa.string())] * len(columns), columns)
                    yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([0]), pa.array([list(header.values())], pa.list_(pa.string())), pa.nulls(1, others_type), row], names=names)
                    unknown = {index: text for index, text in header.items() if text not in layout}
                    position = {text: index for index, text in header.items()}
                    for numbers, positions, texts in parts:
                        new = np.diff(numbers, prepend=-1) != 0
                        ordinals, row = numbers[new], np.cumsum(new) - 1
                        cell = np.full((max(positions.max(), max(header, default=0)) + 1, len(ordinals)), -1)
                        cell[positions, row] = np.arange(len(texts))
                        filled = [texts.take(pa.array(cell[position[text]], mask=cell[position[text]] < 0)) if text in position else pa.nulls(len(ordinals), pa.string())
                                  for text in layout]
                        others = row_maps(numbers, positions, texts, unknown) if unknown else pa.nulls(len(ordinals), others_type)
                        yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(path), len(ordinals)), pa.array(ordinals), pa.nulls(len(ordinals), pa.list_(pa.string())), others,
                                                          pa.StructArray.from_arrays(filled, columns)], names=names)
    return read_sheets


def _check_headers(headers: DataFrame, layouts: dict[str, dict[str, str]]) -> None:
    """Fail, naming every required column that some sheet lacks."""
    wanted = [(table, header) for table, layout in layouts.items() for header, column in layout.items() if column in REQUIRED.get(table, ())]
    lacking = [F.when((F.col("table_name") == table) & ~F.array_contains("headers", header), F.lit(f"{table}: {header}")) for table, header in wanted]
    missing = (headers.select(F.explode(F.array_compact(F.array(*lacking))).alias("missing"), "source_file")
               .groupBy("missing").agg(F.min("source_file").alias("file")).orderBy("missing").collect())
    if missing:
        raise MissingColumnsError("sheets lack required columns: " + "; ".join(f"{row.missing} (as in {row.file})" for row in missing))


def ingest(spark: SparkSession, files: DataFrame, out_dir: str, layouts: dict[str, dict[str, str]] = UPLOADED) -> dict[str, str]:
    """Read workbooks into one typed table per sheet kind; returns the written paths.

    ``files`` has ``path`` and ``table_name`` (the sheet kind, a key of ``layouts``).
    Beside the tables go ``unread_headers``, the headers that no column takes with the
    number of files that have them, and ``unread_files``, the files of another kind or
    format.  A table has its sheet's columns and ``source_file`` and ``source_row``; a
    column whose header a file lacks is null there, unless it is required: then nothing
    is written but the text rows and the error names every such column.
    """
    known = F.col("table_name").isin(*layouts) & (extension(F.col("path")) == READABLE)
    out = {"unread_files": sinks.write_table(files.filter(~F.coalesce(known, F.lit(False))), f"{out_dir}/unread_files")}
    cells = {}
    for table, layout in layouts.items():
        schema = TEXT.format(", ".join(f"`{column}`: string" for column in layout.values()))
        paths = files.filter(known & (F.col("table_name") == table)).select("path").repartition(file_tasks(spark), "path")
        cells[table] = spark.read.schema(schema).parquet(sinks.write_table(paths.mapInArrow(_sheet_reader(layout), schema), f"{out_dir}/cells/table_name={table}"))

    headers = reduce(DataFrame.unionByName, [rows.filter("headers IS NOT NULL").select(F.lit(table).alias("table_name"), "source_file", "headers")
                                             for table, rows in cells.items()])
    _check_headers(headers, layouts)
    taken = F.array(*[F.lit(f"{table}: {header}") for table, layout in layouts.items() for header in layout])
    unread = (headers.select("table_name", F.explode("headers").alias("header"))
              .filter(~F.array_contains(taken, F.concat_ws(": ", "table_name", "header")))
              .groupBy("table_name", "header").agg(F.count(F.lit(1)).alias("files")))
    out["unread_headers"] = sinks.write_table(unread, f"{out_dir}/unread_headers")

    for table, layout in layouts.items():
        types = {field.name: field.dataType for field in TABLES[table].fields}
        columns = [typed_value(F.col("cells")[column], types[column]).alias(column) for column in layout.values()]
        rows = cells[table].filter("source_row > 0")
        out[table] = sinks.write_table(rows.select(*columns, "source_file", "source_row"), f"{out_dir}/{table}")
    return out


def profile(table: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Rows, filled values, least and greatest filled value of each column.

    Null and '' aren't filled; white space is.  Numbers and dates are compared as such
    and given as text.  Texts are profiled apart, as Spark can't hash-aggregate the least
    of them, and columns a few at a time; each pass reads its own columns only.
    """
    texts = [column for column in columns if isinstance(table.schema[column].dataType, StringType)]
    others = [column for column in columns if column not in texts]
    passes = [_profile(table, name, alike[at:at + PROFILED_TOGETHER]) for alike in (texts, others) for at in range(0, len(alike), PROFILED_TOGETHER)]
    return reduce(DataFrame.unionByName, passes)


def _profile(table: DataFrame, name: str, columns: list[str]) -> DataFrame:
    figures = []
    for column in columns:
        value = F.col(column)
        filled = F.nullif(value, F.lit("")) if isinstance(table.schema[column].dataType, StringType) else value
        figures.append(F.struct(F.lit(column).alias("column_name"), F.count(F.lit(1)).alias("row_count"), F.count(filled).alias("filled_rows"),
                                F.min(filled).cast("string").alias("smallest"), F.max(filled).cast("string").alias("largest")))
    return table.agg(F.array(*figures).alias("figures")).select(F.lit(name).alias("table_name"), F.inline("figures"))
