"""Find similarity edges between sets that share a key, avoiding an all-pairs self-join on hot keys.

A set's hub is the smallest node it shares a key with, and sets with the same hub form a cluster (the `family` column).
Clusters are partitioned into blocks of bounded size, and only blocks that share a key are compared.

Near-duplicates of a text usually have the same hub and are similar to it. Sets that match their hub (`is_tied`) are
already connected through it, so finding connected components does not require comparing them with each other: a
million near-duplicates cost a million comparisons. All other sets are compared with every block they share a key
with, so connectivity is preserved.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from furrow.llm.verification import BLOCK_PAIR_KEY, JaccardVerifier
from furrow.operators.skew import lookup_join_with_counts, with_group_aggregates
from furrow.sources.workspace import stage

# Approximate block size limits, in shingles and in sets. Whichever is reached first applies.
BLOCK_SHINGLES = 400_000
BLOCK_SETS = 800
# Smaller blocks are replicated to more block pairs, but these are compared only once, with the hub, so can be small.
_SPOKES_PER_BLOCK = 64
# Minimum number of sets matching their hub to justify dedicated blocks.
MIN_TIED_SETS = 64

_BLOCK_KEY = ["family", "part"]


def find_all_edges(sets: DataFrame, verifier: JaccardVerifier) -> DataFrame:
    """Return one edge (`a`, `b`) per similar pair. `sets` is a staged table of `node`, `size`, `shingles`, `keys`."""
    postings, members = _build_candidate_clusters(sets)
    unmatched_members = members.withColumn("is_tied", lit(False))
    return _find_cross_block_edges(
        sets, postings, unmatched_members, verifier, every_link=True
    )


def find_spanning_edges(sets: DataFrame, verifier: JaccardVerifier) -> DataFrame:
    """Return a sparse set of edges (`a`, `b`) with the same connected components as `find_all_edges`."""
    postings, members = _build_candidate_clusters(sets)
    hub_edges = stage(_find_hub_edges(sets, members, verifier))
    flagged = members.join(
        hub_edges.selectExpr("a AS node", "true AS has_spoke"), "node", "left"
    ).selectExpr(*members.columns, "node = hub OR has_spoke IS NOT NULL AS is_tied")
    return hub_edges.unionByName(
        _find_cross_block_edges(
            sets, postings, stage(flagged), verifier, every_link=False
        )
    )


def _build_candidate_clusters(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the postings (`key`, `node`) of shared keys and the (`node`, `hub`, `size`) of the sets that have them."""
    postings = sets.select("node", "size", explode("keys").alias("key"))
    key_stats = postings.groupBy("key").agg(
        count("*").alias("n_rows"), F.min("node").alias("hub")
    )
    shared_postings = stage(
        lookup_join_with_counts(postings, key_stats.filter("n_rows > 1"), ["key"]).drop(
            "n_rows"
        )
    )
    members = shared_postings.groupBy("node", "size").agg(F.min("hub").alias("hub"))
    return shared_postings.select("key", "node"), stage(members)


def _assign_blocks(members: DataFrame, sets_per_block: int) -> DataFrame:
    """Hash-partition each cluster into blocks, returning each member's `node`, `label`, `family` and `part`."""
    weight = greatest(col("size") / BLOCK_SHINGLES, lit(1 / sets_per_block))
    with_counts = with_group_aggregates(
        members, ["family"], n_parts=ceil(F.sum(weight))
    )
    return stage(
        with_counts.select(
            "node", "label", "family", pmod(xxhash64("node"), "n_parts").alias("part")
        )
    )


def _find_hub_edges(
    sets: DataFrame, members: DataFrame, verifier: JaccardVerifier
) -> DataFrame:
    """Return an edge for each set `a` that is similar to its hub `b`."""
    non_hub_members = members.filter("node != hub").selectExpr(
        "node", "size", "node AS label", "hub AS family"
    )
    blocks = _assign_blocks(non_hub_members, _SPOKES_PER_BLOCK)
    hubs = blocks.selectExpr(
        "family AS node", "family AS label", *_BLOCK_KEY
    ).distinct()
    assignments = blocks.withColumn("is_other", lit(False)).unionByName(
        hubs.withColumn("is_other", lit(True))
    )
    return _verify(
        sets,
        assignments.selectExpr("*", "family AS other_family", "-1L AS other_part"),
        verifier,
        True,
    )


def _find_cross_block_edges(
    sets: DataFrame,
    postings: DataFrame,
    members: DataFrame,
    verifier: JaccardVerifier,
    every_link: bool,
) -> DataFrame:
    blocks = _assign_blocks(_reassign_clusters(members), BLOCK_SETS)
    block_postings = stage(
        postings.join(blocks, "node").select("key", *_BLOCK_KEY).distinct()
    )
    pair_sides = _candidate_block_pairs(block_postings).selectExpr(
        *BLOCK_PAIR_KEY,
        "stack(2, false, family, part, true, other_family, other_part) AS (is_other, own_family, own_part)",
    )
    block_members = blocks.withColumnsRenamed(
        {"family": "own_family", "part": "own_part"}
    )
    return _verify(
        sets,
        pair_sides.join(block_members, ["own_family", "own_part"]),
        verifier,
        every_link,
    )


def _reassign_clusters(members: DataFrame) -> DataFrame:
    """Assign each member a `label` (its hub if `is_tied`, else its node) and a cluster (`family`) for block comparison.

    Sets matching a hub keep their cluster if there are enough of them. The rest are grouped by their hub's hub, under a
    negative id. This merges the small clusters around a large one, which would otherwise each replicate its blocks.
    """
    cluster_stats = members.groupBy("hub").agg(
        count("*").alias("n_rows"), count_if("is_tied").alias("n_tied")
    )
    parent_hubs = members.selectExpr("node AS hub", "hub AS upper_hub")
    return lookup_join_with_counts(
        members, cluster_stats.join(parent_hubs, "hub"), ["hub"]
    ).selectExpr(
        "node",
        "size",
        "IF(is_tied, hub, node) AS label",
        f"IF(is_tied AND n_tied >= {MIN_TIED_SETS}, hub, ~upper_hub) AS family",
    )


def _candidate_block_pairs(block_postings: DataFrame) -> DataFrame:
    """Return block pairs that share a key. Clusters are paired first to avoid self-joining a hub-matched cluster."""
    other_postings = block_postings.selectExpr(
        "key", "family AS other_family", "part AS other_part"
    )
    return (
        block_postings.join(other_postings.drop("other_part").distinct(), "key")
        .filter("family < other_family OR (family = other_family AND family < 0)")
        .join(other_postings, ["key", "other_family"])
        .filter("family != other_family OR part <= other_part")
        .select(*BLOCK_PAIR_KEY)
        .distinct()
    )


def _verify(
    sets: DataFrame, seats: DataFrame, verifier: JaccardVerifier, every_link: bool
) -> DataFrame:
    members = seats.join(sets, "node").select(
        *BLOCK_PAIR_KEY, "is_other", "label", "shingles", "keys"
    )
    return verifier.links(members, every_link)
