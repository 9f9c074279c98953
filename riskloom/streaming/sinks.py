"""Exactly-once sinks for streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.session import settings
from riskloom.sources import files
from riskloom.sources.upsert import UpsertTable

# Keep state on executor disks rather than on the JVM heap, and checkpoint only each micro-batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BATCH = "batch"

# Takes a cached micro-batch and the table as of the previous batch, and returns the rows to upsert.
MergeFunction = Callable[[DataFrame, UpsertTable], DataFrame]


@dataclass(frozen=True)
class Target:
    """A job's output table and checkpoint location. Both are on shared storage and must be retained together.

    ``every`` is the trigger interval, such as '1 minute'. If unset, the job processes all available data and stops.
    ``partitions`` overrides the session's shuffle partition count; the state keeps the count from the job's first run.
    """

    table: str
    checkpoint: str
    every: str | None = None
    partitions: int | None = None

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> StreamingQuery:
        """Append ``df`` to a Parquet table. Spark's file sink hides the files of uncommitted batches from readers."""
        return self._start(
            df.sparkSession,
            df.writeStream.format("parquet")
            .option("path", self.table)
            .partitionBy(*partition_by),
        )

    def append_batches(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> StreamingQuery:
        """Apply ``transform`` to each cached micro-batch and append the result to a Parquet table as a ``BATCH`` partition.

        A streaming plan is fixed when the query starts, whereas ``transform`` can inspect each batch, for example to
        detect hot keys. Partitions are published only once fully written, and a replayed batch is not written again.
        """
        spark = df.sparkSession
        self._require_checkpoint(spark, bool(files.list_folder(spark, self.table)))

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            partition_path = f"{self.table}/{BATCH}={batch_id}"
            staging_path = f"{self.table}/.{uuid.uuid4().hex}"
            try:
                # Every batch must be fully evaluated so that the query commits its state.
                batch_df.persist().count()
                if not files.exists(spark, partition_path):
                    transform(batch_df).write.parquet(staging_path)
                    files.publish_folder(spark, staging_path, partition_path)
            finally:
                batch_df.unpersist()

        return self._start(spark, df.writeStream.foreachBatch(write_batch))

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        merge: MergeFunction | None = None,
        mode: str = "update",
    ) -> StreamingQuery:
        """Upsert each micro-batch into an ``UpsertTable``, applying ``merge`` first if given.

        The batch ID is committed with the rows, so writes are idempotent when Spark replays a batch after a restart.
        """
        spark = df.sparkSession
        table = UpsertTable(spark, self.table, keys)
        self._require_checkpoint(spark, table.exists)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= table.notes.get("batch", -1):
                # A replayed batch must still be evaluated so that the query commits its state.
                batch_df.write.format("noop").mode("append").save()
            elif merge is None:
                table.upsert(batch_df, batch=batch_id)
            else:
                try:
                    table.upsert(merge(batch_df.persist(), table), batch=batch_id)
                finally:
                    batch_df.unpersist()

        return self._start(
            spark, df.writeStream.outputMode(mode).foreachBatch(write_batch)
        )

    def _require_checkpoint(self, spark: SparkSession, has_rows: bool) -> None:
        if has_rows and not files.exists(spark, self.checkpoint):
            raise FileNotFoundError(
                f"the table {self.table} cannot be continued without its checkpoint {self.checkpoint}"
            )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if self.every is None
            else {"processingTime": self.every}
        )
        # A query copies the session config when it starts. State store settings made by the caller take precedence.
        query_conf = {
            name: value
            for name, value in _STATE_STORE_CONF.items()
            if spark.conf.get(name, None) is None
        }
        if self.partitions is not None:
            query_conf["spark.sql.shuffle.partitions"] = str(self.partitions)
        with settings(spark, query_conf):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
