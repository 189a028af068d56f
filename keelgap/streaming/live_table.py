"""Base class and helpers for jobs that incrementally maintain a table from a stream of fixes."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keelgap.settings import DEFAULTS, Settings
from keelgap.storage.files import Folder
from keelgap.storage.versioned import VersionedTable
from keelgap.storage.workspace import scratch, create_local_table

_SETTINGS_FILE = "settings.txt"


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Set a processing-time trigger such as '1 minute', or an available-now trigger if None."""
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


class LiveTable(ABC):
    """A streaming result table stored under ``path``, together with its checkpoint and state.

    After a restart, Spark may replay the last batch with the same id. Every write is either
    idempotent or records that id, which gives exactly-once results.
    """

    output_mode = "append"
    result: VersionedTable

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.settings = settings

    @abstractmethod
    def prepare(self, fixes: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    def read(self) -> DataFrame:
        """Read the result as of the last completed batch."""
        return self.result.read()

    def start(self, fixes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream of typed fixes, resuming from the checkpoint if present."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch(self.spark):
                self.absorb(batch, batch_id)

        self._insist_on_same_settings()
        writer = (
            self.prepare(fixes)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(process_batch)
        )
        return with_trigger(writer, interval).start()

    def catch_up(self, fixes: DataFrame) -> None:
        """Process all available data, then stop. The result is created even if there is no input."""
        self.start(fixes).awaitTermination()
        if not self.result.exists():
            self.absorb(
                self.prepare(create_local_table(self.spark, [], fixes.schema)),
                batch_id=-1,
            )

    def _insist_on_same_settings(self) -> None:
        """Reject changed settings: they need a new table, as past batches can't be refiltered."""
        folder = Folder(self.spark, self.path)
        settings = repr(self.settings)
        if not folder.has(_SETTINGS_FILE):
            folder.publish_text(_SETTINGS_FILE, settings)
        elif (saved_settings := folder.read_text(_SETTINGS_FILE)) != settings:
            raise ValueError(
                f"{self.path} was built with other settings: {saved_settings}"
            )

    def _table(self, name: str, partition: Column | None = None) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/{name}", partition)


def is_batch_pending(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch is not yet committed to a table that records its ``batch_id``."""
    last_batch_id = table.version().notes.get("batch_id")
    return last_batch_id is None or last_batch_id < batch_id
