"""Count how often two items occur in the same group, i.e. multiply a sparse matrix by its transpose.

Each item is joined with at most one block of items per task, and every task pre-aggregates its counts before
the shuffle. Four optimizations keep a very large group from causing quadratic work in a single task:

* Groups with identical item sets are deduplicated and weighted by their number of copies.
* Items too rare to reach ``min_count`` are filtered out first.
* A group larger than the block size is split into blocks, which go to different tasks.
* When at least two shared groups are required, each item skips its largest multi-block group, since a qualifying
  pair must also co-occur elsewhere. This deferred group is only checked for candidate pairs (prefix filtering).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    max_by,
    nullif,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from firmpulse.operators.joins import join_materialized, lookup_join
from firmpulse.sources.scratch import materialize

BLOCK_SIZE = 256


def count_cooccurrences(
    members: DataFrame, min_count: int = 1, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that share at least ``min_count`` groups.

    ``members`` has one row per ``group`` and ``item``. ``n_both`` counts the shared groups and
    ``n_either`` the groups containing at least one of the two items. Any other column is treated as a
    group attribute and is aggregated to its maximum over the shared groups.
    """
    attr_cols = [name for name in members.columns if name not in ("group", "item")]
    members = materialize(deduplicate_groups(materialize(members), attr_cols))
    group_sizes = members.groupBy("group").agg(
        ceil(count("*") / block_size).alias("n_blocks")
    )
    large_groups = materialize(group_sizes.filter(col("n_blocks") > 1))
    use_prefix_filter = min_count > 1 and not large_groups.isEmpty()

    sized = join_materialized(members, large_groups, ["group"], "left")
    can_defer = lit(use_prefix_filter) & isnotnull("n_blocks") & (col("weight") == 1)
    deferred_group = max_by("group", when(can_defer, struct("n_blocks", "group")))
    item_stats = sized.groupBy("item").agg(
        F.sum("weight").alias("n"), deferred_group.alias("held_back")
    )
    item_stats = materialize(item_stats.filter(col("n") >= min_count))
    if min_count > 1:
        sized = join_materialized(sized, item_stats, ["item"]).filter(
            ~col("held_back").eqNullSafe(col("group"))
        )

    pairs = _count_blockwise(sized.fillna({"n_blocks": 1}), attr_cols).filter(
        col("n_both") + int(use_prefix_filter) >= min_count
    )
    for side in "ab":
        side_stats = item_stats.toDF(*(f"{name}_{side}" for name in item_stats.columns))
        pairs = join_materialized(pairs, side_stats, [f"item_{side}"], costly=True)
    if use_prefix_filter:
        pairs = _add_deferred_counts(
            pairs,
            materialize(join_materialized(members, large_groups, ["group"])),
            attr_cols,
        )

    n_either = (col("n_a") + col("n_b") - col("n_both")).alias("n_either")
    return pairs.filter(col("n_both") >= min_count).select(
        "item_a", "item_b", "n_both", n_either, *attr_cols
    )


def deduplicate_groups(members: DataFrame, attr_cols: list[str]) -> DataFrame:
    """Keep the members of one group per distinct item set, with the number of identical groups as ``weight``."""
    fingerprint = struct(
        count("*"), *(bit_xor(xxhash64(lit(seed), "item")) for seed in range(2))
    ).alias("items")
    max_attrs = [F.max(name).alias(name) for name in attr_cols]
    by_item_set = members.groupBy("group").agg(fingerprint, *max_attrs).groupBy("items")
    canonical = by_item_set.agg(
        F.min("group").alias("group"), count("*").alias("weight"), *max_attrs
    ).drop("items")
    return lookup_join(members.select("group", "item"), canonical, ["group"])


def _count_blockwise(members: DataFrame, attr_cols: list[str]) -> DataFrame:
    all_blocks = explode(sequence(lit(0), col("n_blocks") - 1))
    item_block = pmod(xxhash64("item"), "n_blocks")
    return (
        members.select(
            "group",
            all_blocks.alias("block"),
            col("item").alias("item_a"),
            "weight",
            *attr_cols,
        )
        .join(
            members.select(
                "group", item_block.alias("block"), col("item").alias("item_b")
            ),
            ["group", "block"],
        )
        .filter(col("item_a") < col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(
            F.sum("weight").alias("n_both"),
            *(F.max(name).alias(name) for name in attr_cols),
        )
    )


def _add_deferred_counts(
    pairs: DataFrame, large_members: DataFrame, attr_cols: list[str]
) -> DataFrame:
    """Add each item's deferred group to the pair's count if the other item is also in that group."""
    membership = struct("group", *attr_cols).alias("shared")
    # If both items deferred the same group, count it only once.
    for group, other_item in (
        (col("held_back_a"), "item_b"),
        (nullif("held_back_b", "held_back_a"), "item_a"),
    ):
        lookup = large_members.select(
            "group", col("item").alias(other_item), membership
        )
        pairs = (
            join_materialized(
                pairs.withColumn("group", group),
                lookup,
                ["group", other_item],
                "left",
                costly=True,
            )
            .withColumn("n_both", col("n_both") + isnotnull("shared").cast("int"))
            .withColumns({name: greatest(name, f"shared.{name}") for name in attr_cols})
            .drop("shared")
        )
    return pairs
