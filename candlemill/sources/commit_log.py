"""A table's commit log: one small manifest file per version, listing its active folders."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from candlemill.sources.paths import create_file_if_absent, exists, read_file


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits during a write. None of the failed write is committed."""


@dataclass(frozen=True)
class CommitLog:
    """An append-only log of immutable entries, numbered consecutively from 1."""

    spark: SparkSession
    folder: str

    def latest(self) -> tuple[int, list[str]]:
        """Return the latest version and its manifest, or `(0, [])` if the log is empty.

        Uses exponential search followed by binary search to avoid listing all versions.
        """
        low, high = 0, 1
        while exists(self.spark, f"{self.folder}/{high}"):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if exists(self.spark, f"{self.folder}/{mid}"):
                low = mid
            else:
                high = mid
        return low, read_file(self.spark, f"{self.folder}/{low}").split() if low else []

    def append(self, version: int, manifest: list[str]) -> None:
        """Commit `version`, or raise `ConcurrentWriteError` if it already exists."""
        if not create_file_if_absent(
            self.spark, f"{self.folder}/{version}", "\n".join(manifest)
        ):
            raise ConcurrentWriteError(
                f"another job wrote version {version} of {self.folder}"
            )
