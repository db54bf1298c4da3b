"""An incremental index of sparse suffix arrays (the logarithmic method of Bentley and Saxe, 1980).

Each batch of documents is sorted into its own suffix array, which is merge-joined with every
existing level. Levels of similar size are merged, so level sizes decrease geometrically. Both the
number of levels and the number of times a suffix is rewritten are therefore logarithmic.

Each level is a bucketed, sorted Parquet table, so scans and merges need not shuffle or sort it
again. Suffixes that are equal up to the sort depth share one entry, which prevents bucket skew
however often a passage occurs.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, inline, lit, struct, xxhash64

from filmloom import filesystem
from filmloom.llm.kernels import apply_kernel, text_bytes
from filmloom.llm.suffixes import Anchoring
from filmloom.llm.tables import document_key
from filmloom.operators.joins import lookup, plan_salting
from filmloom.operators.shaping import create_small_dataframe, stack
from filmloom.session import (
    SHUFFLE_PARTITIONS_SETTING,
    shuffle_partitions,
    temporary_settings,
)
from filmloom.workspace import eager_shuffle_cleanup, stage

# Two levels are merged unless the older one is larger by more than this factor.
LEVEL_GROWTH_FACTOR = 1.5

_OCCURRENCE_COLUMNS = ("doc_id", "text_hash", "position", "start", "end")
_OCCURRENCE_SCHEMA = ", ".join(f"`{name}` bigint" for name in _OCCURRENCE_COLUMNS)
_LEVEL_SCHEMA = f"prefix binary, n bigint, {_OCCURRENCE_SCHEMA}"
_MATCH_SCHEMA = f"seed bigint, {_OCCURRENCE_SCHEMA}, batch int"
_SUFFIXES_SCHEMA = (
    "array<struct<prefix: binary, position: bigint, start: bigint, end: bigint>>"
)
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class Level(NamedTuple):
    """An index level: the suffix array covering batches `first` through `last`."""

    first: int
    last: int


@dataclass(frozen=True)
class SuffixIndex:
    """A suffix index stored in a folder. Batches and merges are atomic; use a single writer."""

    spark: SparkSession
    folder: str
    anchoring: Anchoring
    n_buckets: int

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        folder: str,
        anchoring: Anchoring = Anchoring(),
        n_buckets: int | None = None,
    ) -> Self:
        """Create an empty index. Choose `n_buckets` for the expected final corpus size."""
        n_buckets = n_buckets or shuffle_partitions(spark)
        settings = json.dumps({"anchoring": asdict(anchoring), "n_buckets": n_buckets})
        filesystem.write_text(spark, f"{folder}/settings.json", settings)
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open the existing index in `folder`."""
        settings = json.loads(filesystem.read_text(spark, f"{folder}/settings.json"))
        folder = filesystem.qualify_path(spark, folder)
        return cls(
            spark, folder, Anchoring(**settings["anchoring"]), settings["n_buckets"]
        )

    def levels(self) -> list[Level]:
        """Return the active levels (those not superseded by a merge), oldest first."""
        names = filesystem.list_names(self.spark, f"{self.folder}/levels")
        stored_levels = [
            Level(*map(int, name.split("-"))) for name in names if name[0].isdigit()
        ]
        active_levels = []
        for level in sorted(
            stored_levels, key=lambda level: (level.first, -level.last)
        ):
            if not active_levels or level.first > active_levels[-1].last:
                active_levels.append(level)
        return active_levels

    def suffixes_of(self, docs: DataFrame) -> DataFrame:
        """Sample suffixes from `docs` (`doc_id`, `text`) in the schema `add_suffixes` expects."""
        sampled = apply_kernel(
            self.anchoring.sample_suffixes, _SUFFIXES_SCHEMA, text_bytes()
        )
        suffixes = docs.select(document_key().alias("doc"), "text").select(
            "doc", inline(sampled)
        )
        return suffixes.select("prefix", "doc.*", "position", "start", "end")

    def add(self, docs: DataFrame) -> int:
        """Index a batch of new documents, store its matches and return the batch ID."""
        return self.add_suffixes(stage(self.suffixes_of(docs), "suffixes"))

    def add_suffixes(self, suffixes: DataFrame) -> int:
        """Like `add`, but for suffixes that are already materialized."""
        bucket_conf = {
            SHUFFLE_PARTITIONS_SETTING: str(self.n_buckets),
            **_SORTED_BUCKET_SCAN_CONF,
        }
        with temporary_settings(self.spark, bucket_conf), eager_shuffle_cleanup(
            self.spark
        ):
            levels = self._merge_equal_levels()
            batch_id = levels[-1].last + 1 if levels else 0
            # An entry's occurrence columns are only meaningful when n = 1.
            entries = (
                suffixes.where("prefix IS NOT NULL")
                .groupBy("prefix")
                .agg(
                    count("*").alias("n"),
                    *(F.max(name).alias(name) for name in _OCCURRENCE_COLUMNS),
                )
            )
            with self._new_level(Level(batch_id, batch_id), entries) as folder:
                matches = self._scan(suffixes, self._read(folder), levels)
                matches.withColumn("batch", lit(batch_id)).write.parquet(
                    f"{folder}/matches"
                )
        return batch_id

    def matches(self, since: int = 0) -> DataFrame:
        """Return the suffixes that match another up to the sort depth and so share a `seed`.

        With `since`, return only seeds matched in that batch or a later one. A row with a null
        seed represents a periodic (self-repeating) span.
        """
        reader = self.spark.read.schema(_MATCH_SCHEMA)
        paths = filesystem.glob_paths(
            self.spark, f"{self.folder}/levels/[0-9]*/matches"
        )
        matches = (
            reader.parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], _MATCH_SCHEMA)
        )
        if since:
            recent = matches.where(f"batch >= {since}")
            earlier = matches.where(f"batch < {since}")
            matches = stack(
                recent, earlier.join(recent.select("seed").distinct(), "seed", "semi")
            )
        doc = struct("doc_id", "text_hash").alias("doc")
        return matches.select("seed", doc, "position", "start", "end")

    def _scan(
        self, suffixes: DataFrame, suffix_array: DataFrame, levels: list[Level]
    ) -> DataFrame:
        """Find both sides of matches within a batch and between its `suffix_array` and `levels`."""
        seed = xxhash64("prefix").alias("seed")
        repeated = suffix_array.where("n > 1").select(seed, "n")
        seeds = [repeated.select("seed")]
        matches = [
            suffixes.where("prefix IS NULL").select(
                lit(None).alias("seed"), *_OCCURRENCE_COLUMNS
            )
        ]
        if levels:
            older_levels = (self._read(self._folder(level)) for level in levels)
            matched_entries = stack(
                *(
                    level.join(suffix_array.hint("merge"), "prefix", "semi")
                    for level in older_levels
                )
            )
            matched_entries = stage(
                matched_entries.select(seed, "n", *_OCCURRENCE_COLUMNS), "met"
            )
            seeds.append(matched_entries.select("seed"))
            matches.append(matched_entries.where("n = 1").drop("n"))
        batch_suffixes = suffixes.where("prefix IS NOT NULL").select(
            seed, *_OCCURRENCE_COLUMNS
        )
        salting = plan_salting(repeated, _OCCURRENCE_COLUMNS)
        return stack(
            lookup(
                batch_suffixes, stack(*seeds).distinct(), ["seed"], "inner", salting
            ),
            *matches,
        )

    def _merge_equal_levels(self) -> list[Level]:
        """Merge levels of similar size. Deferred until the next batch, the first to benefit."""

        def get_size(level: Level) -> int:
            return filesystem.get_disk_usage(
                self.spark, f"{self._folder(level)}/suffixes"
            ).bytes

        levels = self.levels()
        while len(levels) > 1 and get_size(
            levels[-2]
        ) <= LEVEL_GROWTH_FACTOR * get_size(levels[-1]):
            older, newer = (self._read(self._folder(level)) for level in levels[-2:])
            entries = older.join(newer.hint("merge"), "prefix", "full").select(
                "prefix",
                (coalesce(older["n"], lit(0)) + coalesce(newer["n"], lit(0))).alias(
                    "n"
                ),
                *(
                    coalesce(older[name], newer[name]).alias(name)
                    for name in _OCCURRENCE_COLUMNS
                ),
            )
            with self._new_level(
                merged := Level(levels[-2].first, levels[-1].last), entries
            ):
                levels[-2:] = [merged]
        return levels

    def _folder(self, level: Level) -> str:
        return f"{self.folder}/levels/{level.first}-{level.last}"

    @contextmanager
    def _new_level(self, level: Level, entries: DataFrame) -> Iterator[str]:
        temp_path = filesystem.make_temp_sibling_path(self._folder(level))
        with self._table_name() as name:
            entries.write.bucketBy(self.n_buckets, "prefix").sortBy(
                "prefix"
            ).saveAsTable(
                name, "parquet", path=f"{temp_path}/suffixes", compression="zstd"
            )
        yield temp_path
        filesystem.move_into_place(self.spark, temp_path, self._folder(level))

    def _read(self, folder: str) -> DataFrame:
        location = repr(f"{folder}/suffixes")
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({_LEVEL_SCHEMA}) USING parquet CLUSTERED BY (prefix) "
                f"SORTED BY (prefix) INTO {self.n_buckets} BUCKETS LOCATION {location}"
            )
            return self.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only tracks bucketing in its catalog. Dropping an external table keeps its files.
        """
        name = f"suffixes_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
