"""Versioned output tables that are safe to rerun, with one numbered subfolder per commit.

    training_table/000001-full/            a full snapshot of the table
    history_features/000002-part-<label>/  appended rows

A write is committed once Spark adds `_SUCCESS` to its folder, so readers never see partial writes.
Nothing is overwritten or deleted. Each table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stopwise.sources import files
from stopwise.sources.literals import create_literal_df

log = logging.getLogger(__name__)

_COMMIT_FOLDER_PATTERN = re.compile(r"/(\d+)-(full|part)(?:-([\w-]+))?$")
_FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class Commit(NamedTuple):
    """Metadata for a single write to a table."""

    number: int
    is_full: bool
    label: str | None
    path: str


def _parse_commits(paths: Sequence[str]) -> list[Commit]:
    matches = filter(None, map(_COMMIT_FOLDER_PATTERN.search, paths))
    commits = (Commit(int(m[1]), m[2] == "full", m[3], m.string) for m in matches)
    return sorted(commits, key=lambda commit: commit.number)


class Table:
    """A table that supports atomic replace and append."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = schema
        self._format = file_format

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        success_markers = files.matching(self.spark, f"{self.path}/*/_SUCCESS")
        return _parse_commits(
            [marker.removesuffix("/_SUCCESS") for marker in success_markers]
        )

    def live_commits(self) -> list[Commit]:
        """Return the current version's commits: the latest full snapshot and later appends."""
        commits = self.commits()
        start = max(
            (index for index, commit in enumerate(commits) if commit.is_full), default=0
        )
        return commits[start:]

    def obsolete_folders(self) -> list[str]:
        """Return folders older than the latest full snapshot, safe to delete while no job runs."""
        min_live_number = min(
            (commit.number for commit in self.live_commits()), default=0
        )
        return [
            commit.path for commit in self._begun() if commit.number < min_live_number
        ]

    def exists(self) -> bool:
        return bool(self.commits())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return label in self.labels()

    def labels(self) -> list[str]:
        """Return the labels of completed commits, oldest first, skipping unlabeled commits."""
        return [commit.label for commit in self.commits() if commit.label]

    def last_label(self) -> str | None:
        return next(reversed(self.labels()), None)

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the current version of the table, or only the given commits.

        With no commits, return an empty DataFrame if the schema is known and raise otherwise.
        """
        commits = self.live_commits() if commits is None else commits
        if not commits and self._schema:
            return create_literal_df(self.spark, self._schema)
        if not commits:
            raise FileNotFoundError(f"No finished write in {self.path}")
        df = self.spark.read.load(
            [commit.path for commit in commits],
            self._format,
            self._schema,
            **_FORMAT_OPTIONS[self._format],
        )
        self._schema = self._schema or df.schema
        return df

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Write `df` as a new full snapshot and read it back."""
        return self.read([self._write(df, "full", label)])

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append `df`, unless a write with the same label has already been committed."""
        if label is None or not self.has(label):
            self._write(df, "part", label)

    def _begun(self) -> list[Commit]:
        return _parse_commits(files.matching(self.spark, f"{self.path}/*"))

    def _write(self, df: DataFrame, commit_type: str, label: str | None) -> Commit:
        started_commits = self._begun()
        commit_number = started_commits[-1].number + 1 if started_commits else 1
        path = f"{self.path}/{commit_number:06d}-{commit_type}" + (
            f"-{label}" if label else ""
        )
        if not _COMMIT_FOLDER_PATTERN.search(path):
            raise ValueError(
                f"A label holds only letters, digits, _ and -, unlike {label!r}"
            )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(path, self._format, **_FORMAT_OPTIONS[self._format])
        self._schema = self._schema or df.schema
        log.info("Wrote %s", path)
        return Commit(commit_number, commit_type == "full", label, path)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at `path` with `df` and read it back."""
    return Table(df.sparkSession, path).replace(df)


def get_or_create_table(
    spark: SparkSession, path: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at `path`, creating it from `build_fn` if it does not exist."""
    table = Table(spark, path)
    return table.read() if table.exists() else table.replace(build_fn())
