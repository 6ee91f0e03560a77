"""A table that holds one row per key and is updated in place by version.

Rows are dealt into hash buckets by their key.  An upsert reads and writes only
the buckets it touches, in parallel, and then stores a small manifest that names
the current folder of every bucket, so a reader sees either all of an upsert or
none of it.  Versions are numbers that the caller chooses, such as micro-batch
ids: repeating an upsert replaces that version and changes nothing else.  Buckets
and manifests rotate through a few folders, so the table does not grow with time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Versions kept, and folders per bucket: the current one, the one before it, and one spare.
SLOTS = 3

_MANIFEST = "version BIGINT, bucket INT, folder INT, slot INT"


class KeyedTable:
    """A keyed table at ``path`` with the columns of ``schema``, of which ``keys`` identify a row (null equals null)."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], buckets: int = 16):
        self.spark, self.path, self.schema, self.keys, self.buckets = spark, path.rstrip("/"), schema, list(keys), buckets

    def _manifest(self) -> list[Row]:
        """The folder of each bucket in every version still known: at most one row per bucket and slot."""
        try:
            return self.spark.read.schema(_MANIFEST).parquet(f"{self.path}/manifest").collect()
        except Exception as err:  # no version written yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise

    @staticmethod
    def _folders(manifest: list[Row], version: int | None) -> dict[int, int]:
        return {r["bucket"]: r["folder"] for r in manifest if r["version"] == version and r["bucket"] >= 0}

    def latest_version(self) -> int | None:
        """The current version, or None before the first write."""
        return max((r["version"] for r in self._manifest()), default=None)

    def _rows(self, folders: Mapping[int, int]) -> DataFrame:
        paths = [f"{self.path}/rows/bucket={bucket}/folder={folder}" for bucket, folder in folders.items()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of ``version`` (default: the latest), or an empty table."""
        manifest = self._manifest()
        latest = max((r["version"] for r in manifest), default=None)
        return self._rows(self._folders(manifest, latest if version is None else version))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int").alias("bucket")

    def _store(self, rows: DataFrame, version: int, touched: Sequence[int], kept: Mapping[int, int], manifest: list[Row]) -> None:
        """Write the touched buckets to folders that no other version uses, then the manifest that makes them current."""
        used = {(r["bucket"], r["folder"]) for r in manifest if r["slot"] != version % SLOTS}
        after = {**kept, **{b: next(f for f in range(SLOTS) if (b, f) not in used) for b in touched}}
        if touched:
            folder = F.element_at(F.create_map(*[F.lit(v) for b in touched for v in (b, after[b])]), F.col("bucket"))
            (
                rows.select(*self.schema.names, self._bucket())
                .withColumn("folder", folder)
                .repartition("bucket")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("bucket", "folder")
                .parquet(f"{self.path}/rows")
            )
        # Bucket -1 stands for a version without rows.
        current = [(version, b, f, version % SLOTS) for b, f in (after or {-1: 0}).items()]
        (
            self.spark.createDataFrame(current, _MANIFEST)
            .coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("slot")
            .parquet(f"{self.path}/manifest")
        )

    def write(self, content: DataFrame, version: int) -> None:
        """Make ``content`` the whole table as ``version``."""
        touched = [r[0] for r in content.select(self._bucket()).distinct().collect()]
        self._store(content, version, touched, {}, self._manifest())

    def upsert(self, updates: DataFrame, version: int, merge: Mapping[str, Callable[[Column, Column], Column]] | None = None) -> None:
        """Apply ``updates``, at most one row per key, to the version before ``version``.

        A new key gains a row.  For a known key, ``merge`` gives each named column from
        its old and its new value; other columns take the new value.
        """
        merge = merge or {}
        manifest = self._manifest()
        before = self._folders(manifest, max((r["version"] for r in manifest if r["version"] < version), default=None))
        updates = updates.select(*self.schema.names).persist()
        touched = [r[0] for r in updates.select(self._bucket()).distinct().collect()]
        old = self._rows({b: before[b] for b in touched if b in before})
        same = reduce(and_, [F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in self.keys])
        is_new, is_old = F.col("new._is").isNotNull(), F.col("old._is").isNotNull()
        joined = old.withColumn("_is", F.lit(1)).alias("old").join(updates.withColumn("_is", F.lit(1)).alias("new"), same, "full_outer")

        def value(name: str) -> Column:
            was, now = F.col(f"old.{name}"), F.col(f"new.{name}")
            both = merge[name](was, now) if name in merge else now
            return F.when(is_new & is_old, both).when(is_new, now).otherwise(was).alias(name)

        self._store(joined.select(*[value(n) for n in self.schema.names]), version, touched, before, manifest)
        updates.unpersist()
