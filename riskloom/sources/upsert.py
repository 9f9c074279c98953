"""A keyed, merge-on-read Parquet table with atomic, crash-safe upserts.

An upsert writes only the changed rows to a new directory (a layer), then commits a small manifest listing the table's
layers. Readers load the latest manifest and take the latest row per key, so they never see a partial write. Only one
writer is supported at a time; a concurrent writer fails instead of overwriting the first one's rows.

Small layers are compacted together, which bounds the layer count and rarely rewrites a large base layer. Large layers
are hash-partitioned on the first key column, so a merge scans only the partitions that contain its keys.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from riskloom.operators.rows import top_row
from riskloom.schemas import SchemaError
from riskloom.sources import files
from riskloom.sources.parquet import write_table

DELETED = "_deleted"
_VERSION = "_version"
_PARTITION = "key_partition"
PARTITION_BYTES = 128 * 1024 * 1024


def count_retained_layers(sizes: Sequence[int], compaction_threshold: int) -> int:
    """Return how many leading layers to exclude from compaction, given their ``sizes`` from oldest to newest.

    With fewer than ``compaction_threshold`` layers, all are retained. Otherwise compaction starts at the oldest layer
    that is no larger than all newer layers combined. This keeps both write amplification and layer count logarithmic.
    """
    start_indices = (
        index
        for index, size in enumerate(sizes[:-1])
        if size <= sum(sizes[index + 1 :])
    )
    return (
        next(start_indices, len(sizes))
        if len(sizes) >= compaction_threshold
        else len(sizes)
    )


class UpsertTable:
    """A snapshot of the table at ``path`` taken when it is opened, plus any upserts made through this instance.

    ``keys`` is required only for the first write. If given later, it must match the table's stored keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        compact_from: int = 16,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.compact_from = compact_from
        manifests = files.list_folder(spark, f"{self.path}/manifests")
        self._manifest: dict[str, Any] = (
            files.read_json(spark, f"{self.path}/manifests/{manifests[-1]}")
            if manifests
            else {"version": 0, "keys": list(keys), "layers": [], "notes": {}}
        )
        self.keys: list[str] = self._manifest["keys"]
        if not self.keys:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        if keys and list(keys) != self.keys:
            raise SchemaError(
                f"the table at {self.path} is keyed by {self.keys}, not by {list(keys)}"
            )

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._manifest["version"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> Mapping[str, Any]:
        """Metadata committed together with the data, such as which deliveries have already been merged."""
        return self._manifest["notes"]

    def read(
        self, where: Column | None = None, keys_in: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally filtered by ``where`` and to the keys present in ``keys_in``.

        ``where`` is pushed down to the scan, before the latest row per key is selected. It must therefore hold for a
        key's latest row whenever it holds for an older one, as any predicate on the key columns does. ``keys_in`` may
        contain a subset of the key columns.
        """
        if not self.exists:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        layers = self._manifest["layers"]
        df = self._scan(self._folders(layers, keys_in))
        if where is not None:
            df = df.filter(where)
        if keys_in is not None:
            join_keys = [key for key in self.keys if key in keys_in.columns]
            df = df.join(keys_in.select(*join_keys).distinct(), join_keys, "left_semi")
        return (
            (self._newest(df) if len(layers) > 1 else df)
            .filter(f"NOT {DELETED}")
            .drop(_VERSION, DELETED)
        )

    def upsert(self, changes: DataFrame, **notes: Any) -> None:
        """Upsert ``changes``, which must have one row per key, and record ``notes`` in the same commit.

        A row whose optional ``DELETED`` column is true is a tombstone that deletes its key. Once there are
        ``compact_from`` layers, the newest are compacted as determined by ``count_retained_layers``.
        """
        self._commit(changes, self._manifest["layers"], notes)
        layers = self._manifest["layers"]
        num_retained = count_retained_layers(
            [layer["bytes"] for layer in layers], self.compact_from
        )
        if num_retained == 0:
            self.compact()
        elif num_retained < len(layers):
            # Keep tombstones, since they may mask rows in the retained layers.
            self._commit(
                self._newest(self._scan(self._folders(layers[num_retained:]))),
                layers[:num_retained],
                {},
            )

    def compact(self) -> None:
        """Rewrite the current rows as a single layer, which can be read without a shuffle."""
        self._commit(self.read(), [], {})

    @property
    def layer_count(self) -> int:
        return len(self._manifest["layers"])

    def unused_folders(self) -> list[str]:
        """List directories orphaned by compaction or interrupted writes, safe to delete once no reader needs them."""
        active_folders = {layer["folder"] for layer in self._manifest["layers"]}
        data_dir = f"{self.path}/data"
        return [
            f"{data_dir}/{name}"
            for name in files.list_folder(self.spark, data_dir)
            if name not in active_folders
        ]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        paths = [files.escape_glob(f"{self.path}/data/{folder}") for folder in folders]
        return self.spark.read.schema(
            StructType.fromJson(self._manifest["schema"])
        ).parquet(*paths)

    def _newest(self, df: DataFrame) -> DataFrame:
        return top_row(df, self.keys, [desc(_VERSION)])

    def _folders(
        self, layers: Sequence[dict], keys_in: DataFrame | None = None
    ) -> list[str]:
        """Prune ``layers`` to the directories that may contain ``keys_in``. Collects at most one ID per partition."""
        max_partitions, matched_ids = (
            max(layer.get("partitions", 1) for layer in layers),
            None,
        )
        if (
            max_partitions > 1
            and keys_in is not None
            and self.keys[0] in keys_in.columns
        ):
            key = col(self.keys[0]).cast(
                StructType.fromJson(self._manifest["schema"])[self.keys[0]].dataType
            )
            matched_ids = [
                row[0]
                for row in keys_in.select(_hash_partition(key, max_partitions))
                .distinct()
                .collect()
            ]
        folders = [layer["folder"] for layer in layers if "partitions" not in layer]
        for layer in (layer for layer in layers if "partitions" in layer):
            partition_ids = {
                i % layer["partitions"]
                for i in (range(max_partitions) if matched_ids is None else matched_ids)
            }
            folders += [
                f"{layer['folder']}/{_PARTITION}={i}"
                for i in partition_ids - {*layer["empty"]}
            ]
        return folders

    def _write_layer(
        self, df: DataFrame, version: int, num_partitions: int = 1
    ) -> dict:
        """Write a layer. Its size is only known after writing, so an oversized layer is rewritten with partitioning."""
        folder = f"{version:010d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.path}/data/{folder}"
        if num_partitions > 1:
            partitioned_df = df.withColumn(
                _PARTITION, _hash_partition(col(self.keys[0]), num_partitions)
            )
            partitioned_df.hint("rebalance", _PARTITION).write.partitionBy(
                _PARTITION
            ).parquet(path)
            written_names = set(files.list_folder(self.spark, path))
            size = files.get_size_bytes(self.spark, path)
            empty_partitions = [
                i
                for i in range(num_partitions)
                if f"{_PARTITION}={i}" not in written_names
            ]
            return {
                "folder": folder,
                "bytes": size,
                "partitions": num_partitions,
                "empty": empty_partitions,
            }
        stored_df = write_table(df, path, mode="error")
        size = files.get_size_bytes(self.spark, path)
        if size > PARTITION_BYTES:
            # Power-of-two partition counts divide each other, so one set of partition IDs can prune every layer.
            return self._write_layer(
                stored_df, version, 2 ** math.ceil(math.log2(size / PARTITION_BYTES))
            )
        return {"folder": folder, "bytes": size}

    def _commit(
        self, df: DataFrame, retained_layers: list[dict], notes: Mapping[str, Any]
    ) -> None:
        version = self.version + 1
        is_deleted = (
            coalesce(DELETED, lit(False)) if DELETED in df.columns else lit(False)
        )
        df = df.withColumns({DELETED: is_deleted, _VERSION: lit(version)})
        layer = self._write_layer(df, version)
        manifest = {
            "version": version,
            "keys": self.keys,
            "layers": [*retained_layers, layer],
            "schema": df.schema.jsonValue(),
            "notes": {**self.notes, **notes},
        }
        files.create_json(
            self.spark, f"{self.path}/manifests/{version:010d}.json", manifest
        )
        self._manifest = manifest


def _hash_partition(key: Column, num_partitions: int) -> Column:
    return pmod(xxhash64(key), lit(num_partitions))
