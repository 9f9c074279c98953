"""File-based streaming sources over landing directories."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.skew import HotKeys
from riskloom.schemas import to_ddl
from riskloom.sources.bank import TABLES, Bank
from riskloom.sources.workspace import new_temp_path


@dataclass(frozen=True)
class Feed:
    """A directory of Parquet files with the schema given by ``fields``.

    ``max_delay``, such as '60 days', is the watermark delay: how far a row may lag behind the newest one. It lets
    a job evict older state, and rows that arrive later may be dropped. If unset, all late data is processed.
    """

    spark: SparkSession
    folder: str
    fields: Mapping[str, str]
    files_per_batch: int = 1000
    max_delay: str | None = None

    def stream(self) -> DataFrame:
        # Raise maxFileAge: by default Spark skips files more than a week older than the newest one.
        reader = self.spark.readStream.schema(to_ddl(self.fields))
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            .option("maxFileAge", "36500d")
            .parquet(self.folder)
        )

    def thinned(self, id_col: str) -> DataFrame:
        """Return the stream for a job that deduplicates on ``id_col``, with map-side deduplication if it is skewed.

        Spark shuffles all duplicates of a row to the single task that holds its state. If the source has hot keys,
        each read task therefore first drops duplicates within each Arrow batch. The job must still drop the rest.
        """

        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.take(
                    np.unique(batch.column(id_col).to_numpy(), return_index=True)[1]
                )

        df = self.stream()
        hot_keys = HotKeys.unless_small(self.delivered(), [id_col])
        return df.mapInArrow(deduplicate_batches, df.schema) if hot_keys else df

    def delivered(self) -> DataFrame:
        """Read the directory's current contents as a batch DataFrame."""
        return self.spark.read.schema(to_ddl(self.fields)).parquet(self.folder)

    def watermarked(self, df: DataFrame, event_time_col: str) -> DataFrame:
        """Apply a watermark of ``max_delay`` on ``event_time_col``, or return ``df`` unchanged if it is unset."""
        return (
            df
            if self.max_delay is None
            else df.withWatermark(event_time_col, self.max_delay)
        )


def replay_table(bank: Bank, table: str, num_batches: int = 3) -> Feed:
    """Replay a stored table as a streaming source of about ``num_batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise it is first split into more files in the shared workspace.
    """
    source = Feed(bank.spark, bank.path(table), TABLES[table])
    df = source.delivered()
    if len(df.inputFiles()) < num_batches:
        source = replace(source, folder=new_temp_path(bank.spark, f"{table}-feed"))
        num_files = max(num_batches, bank.spark.sparkContext.defaultParallelism)
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
            source.folder
        )
    return replace(
        source,
        files_per_batch=max(
            1, round(len(source.delivered().inputFiles()) / num_batches)
        ),
    )
