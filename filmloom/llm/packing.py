"""Bin-pack whole documents into training sequences, minimizing their count with a genetic algorithm.

Pieces are sorted by length and assigned round-robin to pools of bounded size, so all pools have a
similar length distribution. Each pool is optimized with an island model spread across tasks. Between
epochs, a shuffle migrates each island's best packing to the next island in its pool. The search uses
only lengths; token IDs are shuffled once, at the end.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    desc,
    explode,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from filmloom.llm.evolution import Island
from filmloom.llm.tables import read_documents
from filmloom.llm.tokenizing import (
    SEQUENCE_TOKENS,
    load_tokenizer,
    tokenize_into_pieces,
)
from filmloom.operators.dedup import first_per_key
from filmloom.operators.ordering import with_row_number
from filmloom.session import shuffle_partitions
from filmloom.workspace import stage

_PACKINGS_SCHEMA = (
    "pool bigint, island int, lengths array<int>, bins array<int>, "
    "n_bins bigint, evenness bigint, is_elite boolean"
)


class SearchConfig(NamedTuple):
    """Genetic algorithm settings. Rounding up wastes less than one sequence per pool."""

    pool_pieces: int = 8_192
    islands: int = 4
    epochs: int = 3
    population: int = 6
    children_per_epoch: int = 24
    seed: int = 0


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Assign each row (`doc_id`, `piece`, `length`) a `sequence_id` and a contiguous `offset`.

    No pool uses more sequences than best-fit decreasing would. Every row is assigned exactly once,
    including duplicates and rows with a null ID. Ties in length are broken by `doc_id` and `piece`,
    so the result does not depend on partitioning. Other columns pass through, but existing
    `sequence_id` and `offset` columns are overwritten. Raises `ValueError` if any length is null
    or outside the range 1 to `capacity`.
    """
    # A surrogate key distinguishes duplicate rows. Materialize it before use so it stays stable.
    rows = pieces.select(
        monotonically_increasing_id().alias("key"), struct("*").alias("row")
    )
    rows = stage(rows, "pieces")
    sizes = rows.select(
        "key", "row.doc_id", "row.piece", col("row.length").alias("length")
    )
    n_pieces, n_valid = sizes.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )

    n_pools = max(math.ceil(n_pieces / config.pool_pieces), 1)
    item = struct("rank", "key", col("length").cast("int").alias("length"))
    pools = stage(
        with_row_number(sizes, "rank", [desc("length"), "doc_id", "piece", "key"])
        .groupBy((col("rank") % n_pools).alias("pool"))
        .agg(sort_array(collect_list(item)).alias("items")),
        "pools",
    )
    bin_assignments = (
        pools.join(_find_best_packings(pools, n_pools, capacity, config), "pool")
        .select("pool", inline(arrays_zip("items", "bins")))
        .select("pool", "bins", "items.*")
    )
    bin_window = Window.partitionBy("pool", "bins").orderBy("rank")
    positions = bin_assignments.select(
        "key",
        first("rank").over(bin_window).alias("sequence_id"),
        (F.sum("length").over(bin_window) - col("length")).alias("offset"),
    )
    row = col("row")
    for name in ("sequence_id", "offset"):
        row = row.withField(name, col(name))
    return (
        rows.join(stage(positions, "places"), "key")
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_best_packings(
    pools: DataFrame, n_pools: int, capacity: int, config: SearchConfig
) -> DataFrame:
    """Return the best bin assignment (`bins`) for each `pool` across all of its islands."""
    island = col("island")
    packings = pools.select(
        "pool",
        explode(lit(list(range(config.islands)))).alias("island"),
        col("items.length").alias("lengths"),
        lit(None).cast("array<int>").alias("bins"),
        lit(False).alias("is_elite"),
    )
    # Set the partition count explicitly; the data is so small it would be coalesced into one task.
    n_partitions = min(shuffle_partitions(pools.sparkSession), n_pools * config.islands)
    current_and_next = array(island, (island + 1) % config.islands)
    destinations = explode(
        when(col("is_elite"), current_and_next).otherwise(array(island))
    )
    for epoch in range(config.epochs):
        migrated = packings.select(
            "pool", destinations.alias("island"), "lengths", "bins"
        )
        islands = migrated.repartition(n_partitions, "pool", "island").groupBy(
            "pool", "island"
        )
        packings = islands.applyInArrow(
            _make_epoch_step(capacity, config, epoch), _PACKINGS_SCHEMA
        )
    elites = packings.where("is_elite").select(
        "pool", "island", "bins", "n_bins", "evenness"
    )
    return first_per_key(elites, ["pool"], ["n_bins", "evenness", "island"]).select(
        "pool", "bins"
    )


def _make_epoch_step(
    capacity: int, config: SearchConfig, epoch: int
) -> Callable[[pa.Table], pa.Table]:
    def evolve(population: pa.Table) -> pa.Table:
        seed = [
            config.seed,
            epoch,
            population["pool"][0].as_py(),
            population["island"][0].as_py(),
        ]
        lengths = population["lengths"][0].values.to_numpy().astype(np.int64)
        island = Island(lengths, capacity, np.random.default_rng(seed))
        packings = [bins.values.to_numpy() for bins in population["bins"].drop_null()]
        packings = island.evolve(packings, config.population, config.children_per_epoch)
        n_bins, evenness = zip(*map(island.cost, packings))
        return (
            population.select(["pool", "island", "lengths"])
            .take([0] * len(packings))
            .append_column("bins", pa.array(packings, population["lengths"].type))
            .append_column("n_bins", pa.array(n_bins))
            .append_column("evenness", pa.array(evenness))
            .append_column("is_elite", pa.array(np.arange(len(packings)) == 0))
        )

    return evolve


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces by `sequence_id` into their `doc_ids`, `lengths` and concatenated `ids`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            token_ids.alias("ids"),
        )
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences, with a checksum of each piece's token IDs."""
    pieces = tokenize_into_pieces(
        read_documents(spark, data_dir), load_tokenizer(tokenizer_file)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
