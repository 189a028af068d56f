"""Archive of the daily files, parsed once and partitioned by day so later jobs avoid reading CSV."""

import re
from collections.abc import Iterable, Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from keelgap.functions import clock
from keelgap.sources import daily_files
from keelgap.storage.versioned import VersionedTable, by_day

# The source file for a path. A file restored in parts is a directory of part files.
_SOURCE_FILE = "regexp_extract(path, '.*/file_name=[^/]*|.*', 0) AS source_file"
# The file name or, for a part of a restored file, the original file name and the part number.
_NAME = "regexp_extract(path, 'file_name=.*(?=/)|[^/]*$', 0)"


class DailyArchive:
    """Stores every ingested line, valid or not, partitioned by the UTC day of its timestamp.

    Files are identified by name and content checksum, so files with the same name from different
    networks are all loaded, while a copy in another directory is skipped. File metadata is
    committed atomically with the rows, so an interrupted load can be retried without losing or
    duplicating rows. A file must be complete the first time it is passed to ``load``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, by_day())

    def loaded_files(self) -> list[str]:
        """Return the names of the files that contributed rows to the archive."""
        return [
            unquote(name) for name, _ in self.table.version().notes.get("files", [])
        ]

    def load(self, pattern: str | Sequence[str], decimal_comma: bool = False) -> int:
        """Ingest matching files that are not yet archived and return the number of files added."""
        metadata = self.table.version().notes
        loaded_fingerprints = set(map(tuple, metadata.get("files", [])))
        seen_paths = set(metadata.get("paths", []))
        input_lines = daily_files.read_lines(self.table.spark, pattern)
        unseen_paths = set(input_lines.inputFiles()) - seen_paths
        if not unseen_paths and self.table.exists():
            return 0
        new_files = {
            fingerprint: path
            for path, fingerprint in self._marks(unseen_paths).items()
            if fingerprint not in loaded_fingerprints
        }
        lines = self._lines(new_files.values()) if new_files else input_lines.limit(0)
        cells = daily_files.with_cells(lines).selectExpr(
            _SOURCE_FILE, *daily_files.CELLS
        )
        self.table.append(
            daily_files.typed(cells, decimal_comma),
            files=sorted(loaded_fingerprints | new_files.keys()),
            paths=sorted(seen_paths | unseen_paths),
        )
        return len(new_files)

    def _lines(self, uris: Iterable[str]) -> DataFrame:
        return daily_files.read_lines(
            self.table.spark, [_escape_glob(unquote(uri)) for uri in uris]
        )

    def _marks(self, uris: set[str]) -> dict[str, tuple[str, str]]:
        """Map the path of each file that has rows to its (name, checksum) fingerprint."""
        if not uris:
            return {}
        checksum_expr = expr("string(sum(CAST(xxhash64(line) AS DECIMAL(28))))")
        files = (
            self._lines(uris).groupBy("path").agg(expr(_NAME), checksum_expr).collect()
        )
        return {path: (name, checksum) for path, name, checksum in sorted(files)}

    def reports(self, first_day: date, last_day: date) -> DataFrame:
        """Read the parsed rows for an inclusive range of UTC days, pruning all other partitions."""
        return self.table.read(
            range(clock.epoch_day(first_day), clock.epoch_day(last_day) + 1)
        )

    def contents(self) -> DataFrame:
        """Summarise the archive by day; rows without a timestamp are grouped under a null day."""
        source_stats = (
            self.table.read()
            .groupBy(clock.utc_day().alias("day"), "mmsi", "source_file")
            .agg(
                expr("count(*) AS n"), expr("min(ts) AS first"), expr("max(ts) AS last")
            )
        )
        return source_stats.groupBy("day").agg(
            expr("sum(n) AS n_rows"),
            expr("count(DISTINCT mmsi) AS n_vessels"),
            expr("count(DISTINCT source_file) AS n_files"),
            expr("min(first) AS first_ts"),
            expr("max(last) AS last_ts"),
        )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
