"""Candidate generation for outliers: members of an oversized bucket outside its largest component.

An outlier is usually a copy with too many edits. Its unique shingles cannot contribute to any
overlap, which bounds the size of the texts it can match. See the length and positional filters of
Xiao et al., "Efficient similarity joins for near duplicate detection" (2008). Outliers are ordered
by that bound and candidates by size, and only tiles that could contain a match are generated.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    max_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from filmloom.llm.kernels import apply_kernel
from filmloom.llm.minhash import MinHash
from filmloom.operators.joins import Salting, lookup
from filmloom.operators.shaping import explode_rows
from filmloom.workspace import stage


def flag_outliers(
    members: DataFrame, components: DataFrame, salting: Salting
) -> DataFrame:
    """Flag members outside the largest connected component of their bucket (`home`).

    Returns `home`, `member`, `doc_id`, `weight` and `is_stray`, only for buckets with outliers.
    """
    labelled = members.join(components.toDF("doc_id", "component"), "doc_id", "left")
    labelled = labelled.withColumn("component", coalesce("component", "doc_id"))
    multi_component_buckets = (
        labelled.groupBy("home", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("home")
        .agg(
            max_by("component", struct("weight", "component")).alias("largest"),
            count("*").alias("n_components"),
        )
        .where("n_components > 1")
    )
    return lookup(
        labelled, multi_component_buckets, ["home"], "inner", salting
    ).selectExpr(
        "home", "member", "doc_id", "weight", "component != largest AS is_stray"
    )


def compute_match_size_bounds(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each `member`'s shingle count (`size`) and the largest size it can match (`reach`).

    At threshold t, sets of sizes a and b match only if they share (a + b) * t / (1 + t) shingles.
    Members that cannot match any of `texts` are dropped. Hash collisions only overestimate overlap.
    """
    hashes = apply_kernel(minhash.shingle_hashes, "array<bigint>", col("text"))
    shingle_sets = stage(
        texts.select("member", hashes.alias("hashes")), "crowd-shingles"
    )
    unique_shingle_counts = (
        shingle_sets.select("member", explode("hashes").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("n_members"), F.min("member").alias("member"))
        .where("n_members = 1")
        .groupBy("member")
        .agg(count("*").alias("n_private"))
    )
    numerator, denominator = minhash.exact_threshold.as_integer_ratio()
    max_overlap = "(size - coalesce(n_private, 0))"
    return (
        shingle_sets.selectExpr("member", "bigint(size(hashes)) AS size")
        .join(unique_shingle_counts, "member", "left")
        .selectExpr(
            "member",
            "size",
            f"{max_overlap} * {numerator + denominator} DIV {numerator} - size AS reach",
        )
        .where(f"reach * {denominator} >= size * {numerator}")
    )


def build_outlier_tiles(
    flagged_members: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    salting: Salting,
    block_shingles: int,
) -> DataFrame:
    """Build comparison tiles that pair each outlier with every member it could match.

    `flagged_members` comes from `flag_outliers`, and `texts` has `home`, `member` and `text`. Two
    outliers that each require a smaller text cannot match, so such outliers are only probes.
    """
    distinct_members = flagged_members.groupBy("member").agg(
        F.min("home").alias("home")
    )
    bounds = compute_match_size_bounds(
        texts.join(distinct_members, ["home", "member"]), minhash
    )
    size = col("size")
    max_match_size = col("reach")
    is_outlier = col("is_stray")
    roles = explode_rows(
        [
            {"is_probe": True, "level": max_match_size, "applies": is_outlier},
            {
                "is_probe": False,
                "level": size,
                "applies": ~is_outlier | (max_match_size >= size),
            },
        ]
    )
    candidates = flagged_members.join(bounds, "member").select(
        "home", "member", "doc_id", "weight", roles
    )
    candidates = stage(
        candidates.where("applies").drop("applies"), "strays-and-partners"
    )

    block = col("block")
    other_block = col("facing")
    tile = when(col("is_probe"), array(block, other_block)).otherwise(
        array(other_block, block)
    )
    return (
        _assign_blocks_by_level(candidates, salting, block_shingles)
        .join(texts, ["home", "member"])
        .withColumn("facing", explode(sequence(lit(0), "last_facing")))
        .withColumns({"group": xxhash64("home", tile), "is_target": ~col("is_probe")})
    )


def _assign_blocks_by_level(
    candidates: DataFrame, salting: Salting, block_shingles: int
) -> DataFrame:
    """Assign each row its `block` and the last block on the other side with a possible match.

    Targets are ordered by ascending `level` and probes by descending `level`, so a row's candidates
    come first on the other side. The windows hold one row per text size, however large the bucket.
    """
    ascending_window = Window.partitionBy("home").orderBy("level")
    descending_window = Window.partitionBy("home").orderBy(desc("level"))
    level_offsets = (
        candidates.groupBy("home", "level")
        .agg(
            expr("sum(if(is_probe, weight, 0)) AS probes"),
            expr("sum(if(is_probe, 0, weight)) AS targets"),
        )
        .withColumn("probes_end", F.sum("probes").over(descending_window))
        .withColumn("targets_end", F.sum("targets").over(ascending_window))
        .where("probes_end > 0 AND targets_end > 0")
    )
    offset_from_end = "pmod(member, if(is_probe, probes, targets)) + 1"
    return lookup(
        candidates, level_offsets, ["home", "level"], "inner", salting
    ).selectExpr(
        "home",
        "member",
        "doc_id",
        "is_probe",
        f"(if(is_probe, probes_end, targets_end) - ({offset_from_end})) DIV {block_shingles} AS block",
        f"(if(is_probe, targets_end, probes_end) - 1) DIV {block_shingles} AS last_facing",
    )
