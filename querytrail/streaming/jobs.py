"""Checkpointed ``foreachBatch`` jobs that can stop and resume at any point."""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from querytrail.session import configure_session
from querytrail.settings import Settings
from querytrail.sources import files
from querytrail.sources.stored_table import Batch, Transform, StoredTable, unchanged

BatchHandler = Callable[[DataFrame, Batch], None]
BatchGuard = Callable[[], AbstractContextManager]


@dataclass
class StreamJob:
    """A stream and its micro-batch handler.

    After a crash, the last batch is replayed with the same ``Batch``. The writer name is stored
    in the checkpoint, so batches from a new checkpoint never collide with those from an old one.
    Each batch runs inside the ``gate`` context manager, which may block before and after it.
    """

    stream: DataFrame
    handle: BatchHandler
    checkpoint: str
    output_mode: str = "append"
    interval_ms: int = Settings.flush_interval_ms
    gate: BatchGuard = nullcontext

    def start(self) -> StreamingQuery:
        """Start a query that processes new data once per interval until it is stopped."""
        return (
            self._writer()
            .trigger(processingTime=f"{self.interval_ms} milliseconds")
            .start()
        )

    def drain(self) -> None:
        """Process all available data, then stop."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    def _writer(self) -> DataStreamWriter:
        spark = configure_session(self.stream.sparkSession)
        writer_name = files.get_or_record_decision(
            spark, f"{self.checkpoint}/writer", files.unique_name()
        )

        def process_batch(df: DataFrame, batch_id: int) -> None:
            with self.gate():
                self.handle(df, Batch(writer_name, batch_id))

        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(process_batch)
        )


class LiveTable(StreamJob):
    """A stored table updated incrementally from a stream, at a cost proportional to batch size.

    ``write_batch`` appends a batch's changes. It passes the ``Batch`` to every table it writes, so
    each can skip batches it has already committed. ``resolve`` merges any set of changes into rows
    with the same schema, and runs on read and when small folders are compacted. ``shown`` is a
    filter applied on read.
    """

    def __init__(
        self,
        stream: DataFrame,
        table: StoredTable,
        write_batch: BatchHandler | None = None,
        resolve: Transform = unchanged,
        shown: Column | str = "true",
        output_mode: str = "append",
    ):
        def process_batch(df: DataFrame, batch: Batch) -> None:
            if table.holds(batch):
                # Stateful operators only save their state when their output is consumed.
                df.write.format("noop").mode("append").save()
            if write_batch:
                write_batch(df, batch)
            else:
                table.append(resolve(df), batch)
            table.compact(resolve)

        super().__init__(
            stream, process_batch, f"{table.path}/_checkpoint", output_mode
        )
        self.table = table
        self._resolve = resolve
        self._shown = shown

    def read(self) -> DataFrame:
        """Return the current table contents without the partition column."""
        df = self.table.own_columns(self._resolve(self.table.read())).filter(
            self._shown
        )
        return df.drop(*filter(None, [self.table.partition_by]))
