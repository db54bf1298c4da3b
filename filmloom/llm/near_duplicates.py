"""Near-duplicate grouping with MinHash LSH, a sequential Bayesian test and exact verification.

Candidate pairs are never materialized. Documents that share buckets form a *candidate group*. A task
compares them and emits only enough edges to connect the matches. Three optimizations limit the cost
of large buckets:

- Documents with identical shingle sets are deduplicated to a single representative.
- Near-duplicates share many bands, so each document can skip its largest buckets without missing a
  match. Those are the buckets created by boilerplate that unrelated documents share.
- A large candidate group is split into blocks, and its most representative member (the hub) is
  replicated to each one. Only members outside the largest component are compared further, and only
  where their shingles make a match possible; see `filmloom.llm.strays`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from filmloom.llm.kernels import apply_kernel, map_groups, sanitize_text
from filmloom.llm.minhash import MinHash
from filmloom.llm.strays import flag_outliers, build_outlier_tiles
from filmloom.llm.tables import read_documents
from filmloom.operators.components import connected_components, extend_components
from filmloom.operators.joins import lookup, plan_salting
from filmloom.workspace import stage

# Block size in shingles. Each member also adds a fixed overhead for its signature.
BLOCK_SHINGLES = 200_000
_MEMBER_OVERHEAD = 256

_SKETCH_SCHEMA = "struct<n_shingles: bigint, digest: string, buckets: array<bigint>>"
_EDGES_SCHEMA = "a bigint, b bigint"


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row of `docs`.

    `component_id` is the smallest ID in the connected component of `minhash` matches, and that
    document is kept. Null texts and texts without words match nothing. Rows with a null `doc_id`
    also match nothing; they get a null component and are kept. Duplicate rows get identical
    results, and different texts with the same ID share their edges. Columns other than `doc_id`
    and `text` are ignored.
    """
    docs = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    sketch = apply_kernel(minhash.sketch, _SKETCH_SCHEMA, col("text")).alias("sketch")
    sketches = stage(
        docs.select("doc_id", sketch).select("doc_id", "sketch.*"), "sketches"
    )
    shingle_sets = stage(
        sketches.where("doc_id IS NOT NULL")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("n_copies"),
            first("buckets").alias("buckets"),
        ),
        "shingle-sets",
    )
    members = _build_candidate_groups(
        shingle_sets.where("n_shingles > 0"), minhash.min_shared_bands
    )
    components = _find_components(docs, members, minhash, block_shingles).toDF(
        "doc_id", "component"
    )

    component_stats = components.groupBy("component").agg(count("*"), F.min("doc_id"))
    component_stats = stage(
        component_stats.toDF("component", "size", "smallest"), "components"
    )
    salting = plan_salting(component_stats.select("component", "size"), ["doc_id"])
    components = lookup(components, component_stats, ["component"], "inner", salting)
    min_id_by_digest = shingle_sets.join(components, "doc_id", "left").select(
        "digest",
        when(col("n_shingles") > 0, coalesce("smallest", "doc_id")).alias("smallest"),
    )
    salting = plan_salting(shingle_sets.select("digest", "n_copies"), ["doc_id"])
    component_id = when(col("doc_id").isNotNull(), coalesce("smallest", "doc_id"))
    return lookup(sketches, min_id_by_digest, ["digest"], salting=salting).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row of `docs`, with all its columns, per group from `find_near_duplicate_groups`.

    Among rows that share a `doc_id`, only the one whose text sorts first can be kept.
    """
    flags = (
        find_near_duplicate_groups(docs, minhash)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    flags = flags.agg(bool_or("kept").alias("kept"), (count("*") > 1).alias("repeated"))
    duplicates = stage(flags.where("repeated OR NOT kept"), "near-duplicates")
    rows = docs.select(
        "doc_id", sanitize_text().alias("text"), struct("*").alias("row")
    )
    deduplicated = rows.join(duplicates, "doc_id", "anti").select("row")
    if not (repeated_ids := duplicates.where("kept")).isEmpty():
        rows_by_id = rows.join(repeated_ids, "doc_id", "semi").groupBy("doc_id")
        deduplicated = deduplicated.union(
            rows_by_id.agg(min_by("row", "text")).drop("doc_id")
        )
    return deduplicated.select("row.*")


def _build_candidate_groups(
    shingle_sets: DataFrame, min_shared_bands: int
) -> DataFrame:
    """Assign documents to groups so that every candidate pair shares at least one group.

    Returns `home` (the group ID), `doc_id`, `weight` and `n_buckets`. If two documents share m
    buckets, the smallest of those is not among the m - 1 largest of either document. Buckets with
    the same minimum `doc_id` are merged into one group, so each text is shuffled to few tasks.
    """
    weight = (col("n_shingles") + _MEMBER_OVERHEAD).alias("weight")
    doc_buckets = shingle_sets.select(
        "doc_id", weight, explode("buckets").alias("bucket")
    )
    bucket_stats = doc_buckets.groupBy("bucket").agg(count("*"), F.min("doc_id"))
    bucket_stats = stage(
        bucket_stats.toDF("bucket", "size", "home").where("size > 1"), "buckets"
    )
    salting = plan_salting(bucket_stats.select("bucket", "size"), ["doc_id"])
    groups_by_bucket_size = sort_array(collect_list(struct("size", "bucket", "home")))[
        "home"
    ]
    required_groups = F.slice("homes", 1, size("homes") - (min_shared_bands - 1))
    members = (
        lookup(doc_buckets, bucket_stats, ["bucket"], "inner", salting)
        .groupBy("doc_id")
        .agg(F.max("weight").alias("weight"), groups_by_bucket_size.alias("homes"))
        .where(size("homes") >= min_shared_bands)
        .withColumn("home", explode(array_distinct(required_groups)))
        .select("home", "doc_id", "weight", size("homes").alias("n_buckets"))
    )
    return stage(members, "neighbourhoods")


def _find_components(
    docs: DataFrame, members: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Compute connected components from the verified edges of all candidate groups."""
    # Cap the weight so that even the longest texts can share a block.
    members = members.withColumn("weight", least("weight", lit(block_shingles // 2)))
    group_stats = members.groupBy("home").agg(
        count("*").alias("size"),
        ceil(F.sum("weight") / block_shingles).alias("n_blocks"),
        max_by("doc_id", struct("n_buckets", "doc_id")).alias("hub"),
    )
    group_stats = stage(group_stats.where("size > 1"), "homes")
    salting = plan_salting(group_stats.select("home", "size"), ["doc_id"])
    members = lookup(members, group_stats, ["home"], "inner", salting)
    members = members.join(docs, "doc_id").distinct()
    members = stage(
        members.withColumn("member", xxhash64("doc_id", "text")), "candidates"
    )

    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    assigned_block = array(pmod(xxhash64("doc_id"), "n_blocks"))
    blocks = when(col("doc_id") == col("hub"), all_blocks).otherwise(assigned_block)
    block_members = members.withColumn("block", explode(blocks)).withColumns(
        {
            "group": xxhash64("home", "block"),
            "is_probe": lit(True),
            "is_target": lit(True),
        }
    )
    components = stage(
        connected_components(_verify_candidate_pairs(block_members, minhash)),
        "linked-in-blocks",
    )

    if group_stats.where("n_blocks > 1").isEmpty():
        return components
    large_group_members = members.where("n_blocks > 1")
    flagged_members = stage(
        flag_outliers(large_group_members, components, salting), "crowds"
    )
    if flagged_members.isEmpty():
        return components
    texts = large_group_members.select("home", "member", "text")
    tiles = build_outlier_tiles(
        flagged_members, texts, minhash, salting, block_shingles
    )
    cross_block_edges = stage(
        _verify_candidate_pairs(tiles, minhash), "linked-across-blocks"
    )
    if cross_block_edges.isEmpty():
        return components
    return extend_components(components, cross_block_edges)


def _verify_candidate_pairs(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Return verified edges between probes and targets in each `group`. A document may be both."""
    rows = tiles.select("group", "doc_id", "text", "is_probe", "is_target")
    return map_groups(rows, minhash.link, _EDGES_SCHEMA).where("a != b")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.85."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), MinHash(threshold=0.85)
    )
