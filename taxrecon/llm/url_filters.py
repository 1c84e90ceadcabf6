"""URL filters by a cascade of Bloom filters over the corpus's own keys.

A rule names a host and the beginning of a path and fits the host and all its
subdomains.  For a URL, each pair of a host suffix and a path beginning as long as
some rule's is a key; the longest listed key decides.

Whether a key is listed is answered without a join.  The first filter holds the
listed keys that occur in the corpus.  The second holds the other keys of the corpus
that the first takes for listed, the third the listed keys that the second takes for
those, and so on until nothing is mistaken.  All keys of the corpus took part, so for
them the answer is exact: the first filter that doesn't have a key tells by its place.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxrecon.llm.arrays import mix
from taxrecon.llm.frames import written

BITS_PER_KEY = 12
PROBES = 4
MOST_BITS = 1 << 31


@dataclass
class BloomFilter:
    bits: np.ndarray
    salt: int

    def places(self, keys: np.ndarray) -> list[np.ndarray]:
        return [(mix(keys, 1 + self.salt * PROBES + k) % np.uint64(8 * len(self.bits))).astype(np.int64) for k in range(PROBES)]

    def has(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for place in self.places(keys):
            found &= (self.bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
        return found


def build_filter(keys: DataFrame, salt: int) -> BloomFilter | None:
    """A Bloom filter of the ``key`` column; None without keys.

    Tasks set bits in their own arrays, of which Spark joins the parts that have any.
    """
    count = keys.count()
    if not count:
        return None
    if count * BITS_PER_KEY > MOST_BITS:
        raise ValueError(f"{count} keys exceed a filter of {MOST_BITS} bits; split the list by host")
    out = BloomFilter(np.zeros(max(64, -(-count * BITS_PER_KEY // 8)), np.uint8), salt)

    def mark(batches):
        for batch in batches:
            places = np.unique(np.concatenate(out.places(batch.column(0).to_numpy().astype(np.uint64))))
            words, start = np.unique(places >> 3, return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(np.bitwise_or.reduceat(1 << (places & 7), start))], names=["at", "bits"])

    table = keys.select("key").mapInArrow(mark, "at bigint, bits bigint").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    out.bits[table.column("at").to_numpy()] = table.column("bits").to_numpy()
    return out


def listed(cascade: list[BloomFilter], keys: np.ndarray) -> np.ndarray:
    """Whether each key of the corpus is listed."""
    answer, open_ = np.zeros(len(keys), bool), np.arange(len(keys))
    for level, one in enumerate(cascade):
        has = one.has(keys[open_])
        answer[open_[~has]] = level % 2 == 1
        open_ = open_[has]
    answer[open_] = len(cascade) % 2 == 1
    return answer


def _passing(keys: DataFrame, one: BloomFilter) -> DataFrame:
    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(one.has(batch.column(0).to_numpy().astype(np.uint64))))

    return keys.mapInArrow(keep, keys.schema)


def build_cascade(universe: DataFrame, keys: DataFrame) -> list[BloomFilter]:
    """Filters that tell the listed ``keys`` from all others of the ``universe``; both have a ``key`` column."""
    inside = written(universe.join(keys, "key", "left_semi"), "listed-keys")
    outside, levels, cascade = universe.join(inside, "key", "left_anti"), 0, []
    while one := build_filter(inside, levels):
        cascade.append(one)
        inside, outside, levels = written(_passing(outside, one), "mistaken-keys"), inside, levels + 1
    return cascade


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host after the first ``://``, and the path up to ``?`` or ``#``; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def candidate_rules(host: Column, path: Column, labels: list[int], lengths: list[int]) -> Column:
    """Every rule text that would fit: host suffixes of so many labels with path beginnings of so many characters."""
    parts = F.split(host, r"\.")
    pairs = [F.when((F.size(parts) >= n) & (F.length(path) >= m) & (host != ""),
                    F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, m))) for n in labels for m in lengths]
    return F.array_compact(F.array(*pairs)) if pairs else F.array().cast("array<string>")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``; a rule is written as host and
    path together.  The longest that fits decides (of rules stated twice, the verdict
    first in the alphabet); without one ``rule`` is null and the verdict ``default``.
    A null URL or one without ``://`` has an empty host and path and fits no rule.
    Repeated rows are judged alike, an empty table stays empty, and columns with the
    names of added ones are replaced.
    """
    rules = written(rules.select(F.concat("host", "path").alias("rule"), "verdict", F.size(F.split("host", r"\.")).alias("labels"),
                                 F.length("path").alias("length")).withColumn("key", F.xxhash64("rule")), "url-rules")
    shape = rules.agg(F.sort_array(F.collect_set("labels")), F.sort_array(F.collect_set("length"))).first()
    added = ("host", "path", "rule", "verdict", "__keys")
    host, path = host_and_path(F.col(url))
    keyed = (pages.select(*[F.col(f"`{name}`") for name in pages.columns if name not in added], host.alias("host"), path.alias("path"))
             .withColumn("__keys", candidate_rules(F.col("host"), F.col("path"), *shape)))
    universe = written(keyed.select(F.explode("__keys").alias("rule")).select(F.xxhash64("rule").alias("key")).distinct(), "url-keys")
    verdicts = sorted((row["verdict"] for row in rules.select("verdict").distinct().collect()), reverse=True)
    lists = {one: build_cascade(universe, rules.filter(F.col("verdict") == one).select("key")) for one in verdicts}
    names = keyed.columns[:-1]

    def look_up(batches):
        for batch in batches:
            keys = batch.column("__hashes")
            flat = keys.flatten().to_numpy(zero_copy_only=False).astype(np.uint64)
            found = np.full(len(flat), None, object)
            for verdict, cascade in lists.items():
                found[listed(cascade, flat)] = verdict
            offsets = pa.array(np.concatenate([[0], np.cumsum(keys.value_lengths().to_numpy())]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(offsets, pa.array(found, pa.string()))],
                                             names=[*names, "__keys", "__verdicts"])

    hashed = keyed.withColumn("__hashes", F.transform("__keys", lambda key: F.xxhash64(key)))
    marked = hashed.mapInArrow(look_up, T.StructType([*keyed.schema, T.StructField("__verdicts", T.ArrayType(T.StringType()))]))
    fits = F.zip_with("__keys", "__verdicts", lambda key, verdict: F.when(
        verdict.isNotNull(), F.struct(F.length(key).alias("length"), key.alias("rule"), verdict.alias("verdict"))))
    return (marked.withColumn("__best", F.array_max(fits))
            .select(*[F.col(f"`{name}`") for name in names], F.col("__best.rule").alias("rule"),
                    F.coalesce("__best.verdict", F.lit(default)).alias("verdict")))
