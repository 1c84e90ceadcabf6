"""The upload manifest: which uploaded files an analysis may read.

Files are accepted by spreadsheet extension (case-insensitive) and a size cap.
On a cluster the manifest itself can be listed with the ``binaryFile``
source (``path``, ``length``, ``modificationTime``) without reading contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOWED_EXTENSIONS = ("xlsx", "xls")
MAX_BYTES = 200 * 1024 * 1024


def extension(path) -> F.Column:
    """Lower-cased text after the last '.' of the file name; '' without a '.'."""
    name = F.element_at(F.split(path, "/"), -1)
    return F.lower(F.regexp_extract(name, r"\.([^.]*)\z", 1))


def screen(files: DataFrame, allowed=ALLOWED_EXTENSIONS, max_bytes: int = MAX_BYTES) -> DataFrame:
    ext = extension(F.col("path"))
    rows = files.withColumn("extension", ext)
    ok_ext = F.col("extension").isin(*allowed)
    ok_size = F.col("size_bytes") <= max_bytes
    return rows.select(
        "file_id", "path", "extension", "size_bytes", (ok_ext & ok_size).alias("accepted"),
        F.when(~ok_ext, F.lit("extension")).when(~ok_size, F.lit("size")).alias("reason"))


def list_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of a folder of uploads, from file metadata only."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load(folder).select("path", "length", "modificationTime"))
    return listing.select(F.xxhash64("path").alias("file_id"), "path",
                          F.col("length").alias("size_bytes"),
                          F.col("modificationTime").alias("modified_at"),
                          F.lit(None).cast("string").alias("declared_kind"))
