"""Parquet tables written in named, atomic commits.

Each commit is written to a hidden directory and then renamed into place. Readers never see a
partial commit, retries can detect a completed commit by name, and stored data is never overwritten
or deleted. Side tables, such as quarantine or audit tables, share the commit directory, so they
become visible with the data. Requires a file system with atomic directory renames, such as HDFS.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from filmloom import filesystem
from filmloom.operators.dedup import last_per_key
from filmloom.operators.shaping import to_arrow_table, create_small_dataframe

_COMMIT_PREFIX = "commit="
_SIDE_TABLES_DIR = "_attached"
_HISTORY_DIR = "_history"


class TableExistsError(FileExistsError):
    """Raised when creating a table that already exists."""


def write_atomically(df: DataFrame, path: str) -> None:
    """Atomically write `df` to `path` as a plain Parquet directory."""
    temp_path = filesystem.make_temp_sibling_path(path)
    df.write.parquet(temp_path)
    filesystem.move_into_place(df.sparkSession, temp_path, path)


@dataclass(frozen=True)
class Commit:
    """An in-progress commit."""

    spark: SparkSession
    folder: str

    def write(self, df: DataFrame, max_rows_per_file: int = 0) -> None:
        """Write the commit's data files."""
        df.write.option("maxRecordsPerFile", max_rows_per_file).parquet(
            self.folder, "append"
        )

    def attach(self, name: str, df: DataFrame) -> None:
        """Write a side table."""
        df.write.parquet(f"{self.folder}/{_SIDE_TABLES_DIR}/{name}")

    def attach_rows(self, name: str, rows: Iterable[Sequence], schema: str) -> None:
        """Write a small metadata side table from the driver, without triggering a Spark job."""
        buffer = pa.BufferOutputStream()
        pq.write_table(to_arrow_table(rows, schema), buffer)
        path = f"{self.folder}/{_SIDE_TABLES_DIR}/{name}/rows.parquet"
        filesystem.write_bytes(self.spark, path, buffer.getvalue().to_pybytes())


@dataclass(frozen=True)
class _Table:
    """A table stored as a directory of commits. Reading an empty table requires a `schema`."""

    spark: SparkSession
    path: str
    schema: str | None = None

    def commits(self) -> list[str]:
        """Return the sorted names of all completed commits."""
        return self._commits_in(self.path)

    def _commits_in(self, directory: str) -> list[str]:
        names = filesystem.list_names(self.spark, directory)
        return [
            n.removeprefix(_COMMIT_PREFIX)
            for n in names
            if n.startswith(_COMMIT_PREFIX)
        ]

    @contextmanager
    def _commit(self, name: str, staging_dir: str | None = None) -> Iterator[Commit]:
        if not re.fullmatch(r"[\w.-]+", name):
            raise ValueError(
                f"{name!r} may only hold letters, digits, '_', '.' and '-'"
            )
        commit = Commit(
            self.spark,
            staging_dir or filesystem.make_temp_sibling_path(self._folder(name)),
        )
        yield commit
        filesystem.move_into_place(self.spark, commit.folder, self._folder(name))

    def _folder(self, commit: str) -> str:
        return f"{self.path}/{_COMMIT_PREFIX}{commit}"

    def _read(
        self, commits: Sequence[str], schema: str | None, side_table: str = ""
    ) -> DataFrame:
        """Read the data or a side table from `commits`. The name '*' matches all commits."""
        subpath = f"/{_SIDE_TABLES_DIR}/{side_table}" if side_table else ""
        patterns = (self._folder(commit) + subpath for commit in commits)
        if paths := [
            path
            for pattern in patterns
            for path in filesystem.glob_paths(self.spark, pattern)
        ]:
            return (
                self.spark.read.schema(schema) if schema else self.spark.read
            ).parquet(*paths)
        if schema is None:
            raise FileNotFoundError(f"nothing to read in {self.path}")
        return create_small_dataframe(self.spark, [], schema)


class AppendTable(_Table):
    """An append-only table containing the rows of all its commits."""

    def append(
        self, name: str, staging_dir: str | None = None
    ) -> AbstractContextManager[Commit]:
        """Start a commit that is published when the block exits without an error.

        The commit starts empty unless `staging_dir` points to existing data to move into the table.
        """
        return self._commit(name, staging_dir)

    def has(self, commit: str) -> bool:
        """Return whether the commit exists. Unlike `commits`, this avoids a directory listing."""
        return filesystem.exists(self.spark, self._folder(commit))

    def read(self) -> DataFrame:
        """Read the rows of all commits."""
        return self._read(["*"], self.schema)

    def attached(
        self, name: str, schema: str | None = None, commit_glob: str = "*"
    ) -> DataFrame:
        """Read side table `name` from every commit that has it and matches `commit_glob`."""
        return self._read([commit_glob], schema, name)


class SnapshotTable(_Table):
    """A versioned table whose latest commit is the current snapshot.

    Older commits are archived in a hidden directory, so a plain Parquet read never mixes versions.
    Replacing the snapshot invalidates DataFrames read from it; they must be read again.
    """

    def commits(self) -> list[str]:
        """Return the commit names of all versions, oldest first."""
        return self._commits_in(f"{self.path}/{_HISTORY_DIR}") + self._commits_in(
            self.path
        )

    def labels(self) -> list[str]:
        """Return the labels of all versions, oldest first."""
        return [name.split("-", 1)[1] for name in self.commits()]

    def create(self) -> AbstractContextManager[Commit]:
        """Start the initial commit. Raise `TableExistsError` if the table exists."""
        if self.commits():
            raise TableExistsError(self.path)
        return self._commit(f"{0:010d}-created")

    @contextmanager
    def replace(self, label: str) -> Iterator[Commit]:
        """Start a commit that replaces the current version, if any."""
        commits = self.commits()
        next_version = int(commits[-1].split("-", 1)[0]) + 1 if commits else 0
        with self._commit(f"{next_version:010d}-{label}") as commit:
            yield commit
            for name in self._commits_in(self.path):
                filesystem.move_into_place(
                    self.spark, self._folder(name), self._retired(name)
                )

    def read(self, label: str | None = None) -> DataFrame:
        """Read the current version, or the latest version with the given `label`."""
        versions = [
            name for name in self.commits() if label in (None, name.split("-", 1)[1])
        ]
        return self._read(versions[-1:], self.schema)

    def attached(self, name: str, schema: str | None = None) -> DataFrame:
        """Read side table `name` from the current version."""
        return self._read(self.commits()[-1:], schema, name)

    def current_folder(self) -> str:
        """Return the directory of the current version."""
        return self._folder(self.commits()[-1])

    def _retired(self, commit: str) -> str:
        return f"{self.path}/{_HISTORY_DIR}/{_COMMIT_PREFIX}{commit}"

    def _folder(self, commit: str) -> str:
        archive_path = self._retired(commit)
        return (
            archive_path
            if filesystem.exists(self.spark, archive_path)
            else super()._folder(commit)
        )


@dataclass(frozen=True, kw_only=True)
class KeyedTable(_Table):
    """A merge-on-read table with one row per key and versioned upserts. Requires a `schema`.

    An upsert writes only the changed rows, and reads select the latest revision of each key. Every
    `compact_every` upserts, the table is compacted into a full snapshot to limit read amplification.
    """

    keys: Sequence[str]
    compact_every: int = 20

    def upsert(self, df: DataFrame, revision: int) -> bool:
        """Upsert `df` by key. Return False without writing if `revision` is stale or a repeat."""
        live_commits = self._live_commits()
        if live_commits and revision <= int(live_commits[-1].split("-")[0]):
            return False
        revision_df = df.withColumn("_revision", lit(revision).cast("bigint"))
        should_compact = len(live_commits) >= self.compact_every
        if should_compact:
            revision_df = self._latest(
                revision_df.unionByName(self._revisions(live_commits))
            )
        with self._commit(
            f"{revision:019d}-{'whole' if should_compact else 'changes'}"
        ) as commit:
            commit.write(revision_df)
        return True

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        live_commits = self._live_commits()
        revisions_df = self._revisions(live_commits)
        return (
            self._latest(revisions_df) if len(live_commits) > 1 else revisions_df
        ).drop("_revision")

    def _live_commits(self) -> list[str]:
        commits = self.commits()
        start = max(
            (i for i, name in enumerate(commits) if name.endswith("-whole")), default=0
        )
        return commits[start:]

    def _revisions(self, commits: Sequence[str]) -> DataFrame:
        return self._read(commits, f"{self.schema}, _revision bigint")

    def _latest(self, revisions_df: DataFrame) -> DataFrame:
        return last_per_key(revisions_df, self.keys, ["_revision"])
