"""A merge-on-read Parquet table whose upsert and delete cost scales with the size of the change.

IDs are random, so any realistic batch touches every file, and an in-place merge would rewrite the
whole table. Instead, each merge adds a versioned folder containing only the changed keys, and
reads resolve each key to its latest version::

    orders/00000000-full/   orders/00000001-changes/   orders/00000002-changes/

A folder is committed once Spark writes its ``_SUCCESS`` marker, so partial writes are ignored.
Concurrent writers are not supported. Large folders are hash-bucketed on the first key column, so
a batch lookup reads only the buckets that contain its keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, zeroifnull
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from martsmith import storage
from martsmith.operators.frames import create_empty_df, union_by_name
from martsmith.operators.joins import semi_join
from martsmith.operators.sieve import split_by_bloom_filter
from martsmith.sinks.buckets import BUCKET_BYTES, find_bucket_paths, write_bucketed
from martsmith.workspace import materialize, scratch_scope

_VERSION = "_version"
_REMOVED = "_removed"
_METADATA_FIELDS = [
    StructField(_REMOVED, BooleanType()),
    StructField(_VERSION, LongType()),
]


class _Folder(NamedTuple):
    version: int
    is_full: bool
    path: str


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table that supports upserts and deletes by key.

    A key may have multiple rows, which are replaced together. Null is a valid key value.
    After ``compact_after`` merges, the next one compacts the table to keep reads cheap.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    compact_after: int = 64
    bucket_bytes: int = BUCKET_BYTES

    def exists(self) -> bool:
        return bool(self._folders())

    def next_version(self) -> int:
        return max((folder.version for folder in self._folders()), default=-1) + 1

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        If ``keys_of`` is given, return only rows whose first key column matches a non-null value
        in it. ``keys_of`` is evaluated more than once.
        """
        latest = self._newest(self._live_folders(before), keys_of)
        return latest.filter(~col(_REMOVED)).select(*self.schema.names)

    def log(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the change log: cheaper than ``read``, but includes tombstones and some old rows."""
        df = self._scan(self._paths(self._live_folders(before), keys_of))
        return self._narrowed(df, keys_of).select(*self.schema.names)

    def candidates(self, keys_of: DataFrame) -> DataFrame:
        """Return the ``log`` rows for ``keys_of``, plus any Bloom filter false positives.

        Intended for callers that join on the keys afterwards. No stored rows are shuffled.
        """
        df = self._scan(self._paths(self._live_folders(None), keys_of))
        candidates_df, _ = split_by_bloom_filter(df, keys_of, self.keys[0])
        return candidates_df.select(*self.schema.names)

    def merge(
        self,
        df: DataFrame,
        remove_when: Column | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert ``df``, replacing all rows of each key, or deleting where ``remove_when`` is true.

        Pass ``version``, such as a micro-batch ID, to make the merge idempotent: writing the
        latest version again overwrites the previous attempt.
        """
        version = self.next_version() if version is None else version
        if version < self.next_version() - 1:
            raise ValueError(f"{self.path} already holds versions after {version}")
        prior_folders = self._live_folders(before=version)
        changes = df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema),
            coalesce(lit(remove_when), lit(False)).alias(_REMOVED),
            lit(version).cast("long").alias(_VERSION),
        )
        kind = "changes" if prior_folders else "full"
        with scratch_scope(self.spark):
            if len(prior_folders) > self.compact_after:
                # Compaction reads the changes twice, but a micro-batch must be computed only once.
                changes = materialize(changes, self.spark)
                unchanged = self._not_replaced(self._newest(prior_folders), by=changes)
                changes, kind = unchanged.unionByName(changes), "full"
            folder = f"{self.path}/{version:08d}-{kind}"
            write_bucketed(changes, folder, self.keys[0], self.bucket_bytes, self.spark)

    def add(self, df: DataFrame, version: int) -> None:
        """Add the measures in ``df`` to each key's stored totals and upsert them as ``version``."""
        measures = [name for name in self.schema.names if name not in self.keys]
        sums = (zeroifnull(F.sum(measure)).alias(measure) for measure in measures)
        totals = (
            union_by_name(
                self.read(before=version), df.withColumn("_is_added", lit(True))
            )
            .groupBy(*self.keys)
            .agg(*sums, bool_or("_is_added").alias("_is_added"))
        )
        self.merge(totals.filter("_is_added"), version=version)

    def expired_folders(self) -> list[str]:
        """List folders that retention may delete because no read or merge retry needs them."""
        retained = self._live_folders(before=self.next_version() - 1)
        return [
            folder.path
            for folder in self._folders()
            if retained and folder < retained[0]
        ]

    def _folders(self) -> list[_Folder]:
        folders = []
        for marker in storage.glob(self.spark, f"{self.path}/[0-9]*-*/_SUCCESS"):
            path = marker.removesuffix("/_SUCCESS")
            version, kind = path.rsplit("/", 1)[1].split("-")
            folders.append(_Folder(int(version), kind == "full", path))
        return sorted(folders)

    def _live_folders(self, before: int | None) -> list[_Folder]:
        """Return the latest full snapshot folder and all subsequent change folders."""
        folders = [f for f in self._folders() if before is None or f.version < before]
        start = max(
            (i for i, folder in enumerate(folders) if folder.is_full), default=0
        )
        return folders[start:]

    def _paths(
        self, folders: list[_Folder], keys_of: DataFrame | None
    ) -> list[list[str]]:
        """Return the paths to scan in each folder, pruning buckets if ``keys_of`` is given."""
        if keys_of is None:
            return [[folder.path] for folder in folders]
        key = self.schema[self.keys[0]]
        lookup_keys = keys_of.select(col(key.name).cast(key.dataType))
        return find_bucket_paths([folder.path for folder in folders], lookup_keys)

    def _narrowed(self, df: DataFrame, keys_of: DataFrame | None) -> DataFrame:
        if keys_of is None:
            return df
        candidates_df, _ = split_by_bloom_filter(df, keys_of, self.keys[0])
        return semi_join(candidates_df, keys_of, self.keys[0])

    def _scan(self, paths: list[list[str]]) -> DataFrame:
        file_schema = StructType(self.schema.fields + _METADATA_FIELDS)
        if not any(paths):
            return create_empty_df(self.spark, file_schema)
        return self.spark.read.schema(file_schema).parquet(
            *chain(*paths), recursiveFileLookup=True
        )

    def _newest(
        self, folders: list[_Folder], keys_of: DataFrame | None = None
    ) -> DataFrame:
        paths = self._paths(folders, keys_of)
        df, changes = (
            self._narrowed(self._scan(subset), keys_of) for subset in (paths, paths[1:])
        )
        if not any(paths[1:]):
            return df
        if keys_of is not None:
            return self._not_replaced(df, by=changes)
        # Most keys never change, so use a Bloom filter to avoid shuffling their rows.
        candidates_df, unchanged = split_by_bloom_filter(df, changes, self.keys[0])
        return union_by_name(unchanged, self._not_replaced(candidates_df, by=changes))

    def _not_replaced(self, df: DataFrame, by: DataFrame) -> DataFrame:
        latest_versions = by.groupBy(*self.keys).agg(F.max(_VERSION).alias("_head"))
        latest_versions = latest_versions.select(
            struct(*self.keys).alias("_key"), "_head"
        )
        is_replaced = (struct(*self.keys) == col("_key")) & (
            col(_VERSION) < col("_head")
        )
        return df.join(latest_versions, is_replaced, "left_anti")


def create_lookup_table(df: DataFrame, path: str, key: str) -> KeyedTable:
    """Return a static table for batch lookups by ``key``, writing it if it does not exist."""
    table = KeyedTable(df.sparkSession, path, df.schema, [key])
    if not table.exists():
        table.merge(df)
    return table
