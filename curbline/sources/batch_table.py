"""A keyed Parquet table updated in named batches with exactly-once semantics."""

import uuid
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.names import literal
from curbline.operators.aggregates import latest_by, sum_by
from curbline.sources.folders import create_folder, create_marker, list_names

MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]

# Compaction interval. Part of the storage format: changing it makes existing tables unreadable.
MERGE_EVERY = 16


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the rows of a count table by summing all non-key columns per key."""
    return sum_by(rows, keys, [name for name in rows.columns if name not in keys])


def keep_latest(version_col: str) -> MergeFunction:
    """Return an upsert merge function that keeps the row with the highest ``version_col`` per key."""
    return partial(latest_by, order=[version_col])


class _Commit(NamedTuple):
    number: int
    write_id: str
    batch: str


class BatchTable:
    """A table at ``path`` whose batches are combined by ``merge`` into one row per value of ``keys``.

    Each batch is written to a new folder and committed with an empty marker file. A run that fails before creating the
    marker leaves the table unchanged. Write cost scales with batch size, not table size: ``merge``, which must be
    associative, is applied on read, and every 16 folders are compacted into one to keep reads fast.
    Without keys, batches are appended. Each folder is sorted by ``order`` so filters on those columns skip most files.

    Only one writer at a time is supported, and data is never deleted. The commit log is cached, so reopen the table
    to see later commits from another process.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        merge: MergeFunction = add_up,
        order: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = keys
        self._merge = merge
        self._order = order

    def batches(self) -> list[str]:
        """Return the committed batch names, oldest first."""
        return [commit.batch for commit in self._commits]

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later batches do not affect the returned DataFrame."""
        folders = self._current_folders(self._commits)
        return (
            self._merged(self._scan(folders))
            if len(folders) > 1
            else self._scan(folders)
        )

    def changes(self, batch: str | int | None = None) -> DataFrame:
        """Return the rows written by the given batch (default: all), with the batch name in the ``batch`` column."""
        folders = [
            self._folder(commit)
            for commit in self._commits
            if batch is None or commit.batch == str(batch)
        ]
        return self._spark.read.schema(f"{self._schema}, batch string").parquet(
            *folders
        )

    def apply(self, batch: str | int, rows: DataFrame) -> bool:
        """Merge ``rows`` into the table unless ``batch`` is already committed. Return whether it was applied."""
        committed = self.batches()
        if str(batch) in committed:
            return False
        commit = _Commit(len(committed) + 1, uuid.uuid4().hex, str(batch))
        batch_rows = self._merged(rows).selectExpr(
            "*", f"{literal(commit.batch)} AS batch"
        )
        self._sorted(batch_rows).write.parquet(self._folder(commit))
        self._commit(commit)
        return True

    def apply_each(self, batches: Sequence[str], rows: DataFrame) -> None:
        """Apply ``batches`` in order, assigning ``rows`` to them by the ``batch`` column.

        The input is read once for all batches, but each batch is committed separately.
        """
        committed = self.batches()
        write_id = uuid.uuid4().hex
        pending = [batch for batch in dict.fromkeys(batches) if batch not in committed]
        if not pending:
            return
        with_commit = self._merged(rows, "batch").selectExpr(
            "*",
            f"{len(committed)} + array_position(array({', '.join(map(literal, pending))}), batch) AS commit",
        )
        pending_rows = self._sorted(
            with_commit.filter(f"commit > {len(committed)}"), "commit"
        )
        pending_rows.write.parquet(
            f"{self._path}/data/{write_id}", partitionBy="commit"
        )
        for number, batch in enumerate(pending, start=len(committed) + 1):
            self._commit(_Commit(number, write_id, batch))

    def _commit(self, commit: _Commit) -> None:
        create_folder(self._spark, self._folder(commit))
        if _span(commit.number) > 1:
            folders_to_compact = self._current_folders(
                self._commits, after=commit.number - _span(commit.number)
            )
            compacted = self._merged(
                self._scan([*folders_to_compact, self._folder(commit)])
            )
            self._sorted(compacted).write.parquet(self._folder(commit, "merged"))
        marker_name = (
            f"{commit.number:010d}-{commit.write_id}-{quote(commit.batch, safe='')}"
        )
        create_marker(self._spark, f"{self._path}/commits/{marker_name}")
        self._commits.append(commit)

    @cached_property
    def _commits(self) -> list[_Commit]:
        markers = (
            name.split("-", 2)
            for name in list_names(self._spark, f"{self._path}/commits")
        )
        commits = [
            _Commit(int(number), write_id, unquote(batch))
            for number, write_id, batch in markers
        ]
        if [commit.number for commit in commits] != list(range(1, len(commits) + 1)):
            raise RuntimeError(
                f"The commits of {self._path} are not consecutive; it may have had two writers."
            )
        return commits

    def _current_folders(self, commits: list[_Commit], after: int = 0) -> list[str]:
        """Return the minimal set of folders covering all commits numbered higher than ``after``."""
        folders, number = [], len(commits)
        while number > after:
            folders.append(
                self._folder(
                    commits[number - 1], "merged" if _span(number) > 1 else "data"
                )
            )
            number -= _span(number)
        return folders

    def _folder(self, commit: _Commit, subdir: str = "data") -> str:
        return f"{self._path}/{subdir}/{commit.write_id}/commit={commit.number}"

    def _scan(self, folders: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*folders)

    def _merged(self, rows: DataFrame, *within: str) -> DataFrame:
        return self._merge(rows, [*within, *self._keys]) if self._keys else rows

    def _sorted(self, rows: DataFrame, *within: str) -> DataFrame:
        return rows.orderBy(*within, *self._order) if self._order else rows


def _span(number: int) -> int:
    """Return how many batches are compacted at commit ``number``, including its own. 1 means no compaction."""
    span = 1
    while number % (span * MERGE_EVERY) == 0:
        span *= MERGE_EVERY
    return span
