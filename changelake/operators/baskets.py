"""Co-occurrence analysis of items in baskets, such as products in orders.

Generating all pairs in a basket is quadratic, so one huge basket would dominate the job. Each item's
largest basket is therefore its *anchor*, and no pairs are generated for an item within its anchor: the
anchor's contribution comes from a lookup instead. This is the prefix filter of set-similarity joins
(Chaudhuri, Ganti and Kaushik, 2006), and it keeps all results exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from changelake.functions.per_table import union_all
from changelake.operators.lookup import lookup_join, null_safe_join
from changelake.session import materialize, scratch_tables

# Large baskets are split into blocks of about this many items, which are distributed across tasks.
BLOCK_SIZE = 256


class Baskets:
    """Distinct basket-item memberships. Rows with a null in either column are dropped.

    ``members`` has ``basket``, ``item`` and the basket's ``size``. ``items`` has one row per ``item`` with its number
    of ``baskets``, its ``anchor`` (size and basket) and its ``weight`` (total co-occurrence count).
    """

    def __init__(
        self, df: DataFrame, basket: str, item: str, block_size: int = BLOCK_SIZE
    ):
        memberships = (
            df.select(col(basket).alias("basket"), col(item).alias("item"))
            .dropna()
            .distinct()
        )
        basket_sizes = memberships.groupBy("basket").agg(F.count("item").alias("size"))
        self.block_size = block_size
        self.members = materialize(
            null_safe_join(memberships, basket_sizes, ["basket"])
        )
        self.items = materialize(
            self.members.groupBy("item").agg(
                F.count("*").alias("baskets"),
                F.max(struct("size", "basket")).alias("anchor"),
                F.sum(col("size") - 1).alias("weight"),
            )
        )

    def repeated_pairs(self) -> DataFrame:
        """Return the pairs (``item`` < ``other``) that co-occur in at least two baskets, with the count in ``shared``.

        Such a pair must share a basket that is neither item's anchor, so candidates come from those baskets only.
        The pair can share at most one additional basket: the smaller of its two anchors.
        """
        non_anchor_members = self._outside_anchor()
        smaller_anchor = least("anchor", "other_anchor")["basket"].alias("basket")
        probe_item = expr("if(anchor < other_anchor, other, item)").alias("sought")
        candidate_pairs = (
            self._companions(
                non_anchor_members,
                non_anchor_members.withColumnsRenamed(
                    {"item": "other", "anchor": "other_anchor"}
                ),
            )
            .filter(col("item") < col("other"))
            .groupBy("item", "other", smaller_anchor, probe_item)
            .agg(F.count("*").alias("shared"))
        )
        membership_lookup = self.members.select(
            "basket", col("item").alias("sought"), lit(1).alias("present")
        )
        return (
            candidate_pairs.join(membership_lookup, ["basket", "sought"], "left")
            .select(
                "item", "other", (col("shared") + zeroifnull("present")).alias("shared")
            )
            .filter("shared >= 2")
        )

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct other items that share a basket with each ``item``.

        Item pairs are only generated for baskets that fit in one block. Items in the same set of larger baskets share
        a signature (``kind``) and have the same neighbours in those baskets, so these are counted once per signature.
        """
        small_baskets = self.members.filter(col("size") <= self.block_size)
        large_baskets = self.members.filter(col("size") > self.block_size)
        signature = struct(
            *[
                bit_xor(xxhash64(lit(seed), "basket")).alias(f"hash_{seed}")
                for seed in range(2)
            ]
        )
        signatures = materialize(
            large_baskets.groupBy("item").agg(signature.alias("kind"))
        )
        signature_pairs = materialize(
            self._kinds_that_meet(lookup_join(large_baskets, signatures, "item"))
        )
        neighbour_groups = lookup_join(
            signature_pairs,
            signatures.groupBy(col("kind").alias("other_kind")).count(),
            "other_kind",
        )
        large_counts = lookup_join(
            signatures,
            neighbour_groups.groupBy("kind").agg((F.sum("count") - 1).alias("count")),
            "kind",
        )

        small_pairs = self._companions(
            small_baskets, small_baskets.withColumnRenamed("item", "other")
        ).filter("item <> other")
        small_pairs = materialize(small_pairs.select("item", "other").distinct())
        with_signatures = lookup_join(
            lookup_join(small_pairs, signatures, "item"),
            signatures.toDF("other", "other_kind"),
            "other",
        )
        double_counted = lookup_join(
            with_signatures, signature_pairs, ["kind", "other_kind"], "left_semi"
        )
        terms = [
            (self.items, lit(0)),
            (large_counts, col("count")),
            (small_pairs, lit(1)),
            (double_counted, lit(-1)),
        ]
        partial_counts = union_all(
            df.select("item", count.alias("count")) for df, count in terms
        )
        return partial_counts.groupBy("item").agg(
            F.sum("count").alias("neighbour_count")
        )

    def page_rank(self, iterations: int, damping: float) -> DataFrame:
        """Compute the PageRank ``score`` of each ``item``, with edges weighted by the number of shared baskets.

        No item pairs are generated. Each item contributes ``score / weight`` to each of its baskets and receives
        the other items' contributions. Isolated items (dangling nodes) distribute their score uniformly; since
        they all have the same score, it is tracked as a single scalar.
        """
        is_isolated = col("weight") == 0
        in_large_basket = col("anchor.size") > self.block_size
        n_items, n_isolated, has_large_baskets = self.items.agg(
            F.count("*"), count_if(is_isolated), bool_or(in_large_basket)
        ).first()
        uniform_score = 1 / max(n_items, 1)
        isolated_score = uniform_score
        scores = self.items.select("item", "weight", lit(uniform_score).alias("score"))
        with scratch_tables(scores.sparkSession) as checkpoint:
            for iteration in range(iterations):
                scores = checkpoint(scores) if iteration else scores
                isolated_score = (
                    1 - damping + damping * n_isolated * isolated_score
                ) * uniform_score
                contribution = coalesce(try_divide("score", "weight"), lit(0.0))
                contributions = lookup_join(
                    self.members,
                    scores.select("item", "weight", contribution.alias("stake")),
                    "item",
                )
                score = (
                    isolated_score + damping * F.sum(col("pot") - col("stake"))
                ).alias("score")
                scores = (
                    self._with_pots(contributions, has_large_baskets)
                    .groupBy("item", "weight")
                    .agg(score)
                )
            return materialize(scores.drop("weight"))

    def _with_pots(
        self, contributions: DataFrame, has_large_baskets: bool
    ) -> DataFrame:
        """Add each basket's total contribution as ``pot``. To avoid skew, only single-block baskets use a window."""
        fits_block = col("size") <= self.block_size
        small_baskets = contributions.filter(fits_block).withColumn(
            "pot", F.sum("stake").over(Window.partitionBy("basket"))
        )
        if not has_large_baskets:
            return small_baskets
        large_baskets = contributions.filter(~fits_block)
        return small_baskets.unionByName(
            lookup_join(
                large_baskets,
                large_baskets.groupBy("basket").agg(F.sum("stake").alias("pot")),
                "basket",
            )
        )

    def _kinds_that_meet(self, members: DataFrame) -> DataFrame:
        """Return the signature pairs (``kind``, ``other_kind``) that share a basket, including self-pairs."""
        basket_signatures = members.select(
            "basket", col("kind").alias("item")
        ).distinct()
        basket_signatures = lookup_join(
            basket_signatures,
            basket_signatures.groupBy("basket").agg(F.count("*").alias("size")),
            "basket",
        )
        pairs = self._companions(
            basket_signatures, basket_signatures.withColumnRenamed("item", "other")
        )
        return pairs.select("item", "other").distinct().toDF("kind", "other_kind")

    def _outside_anchor(self) -> DataFrame:
        with_anchors = lookup_join(
            self.members, self.items.select("item", "anchor"), "item"
        )
        return with_anchors.filter(col("basket") != col("anchor.basket"))

    def _companions(self, items: DataFrame, others: DataFrame) -> DataFrame:
        """Join memberships on basket, salting by block to distribute large baskets across tasks."""
        n_blocks = ceil(col("size") / self.block_size)
        replicated = items.withColumn(
            "block", explode(sequence(lit(0), n_blocks - 1))
        ).drop("size")
        salted = others.withColumn("block", pmod(xxhash64("other"), n_blocks)).drop(
            "size"
        )
        return replicated.join(salted, ["basket", "block"])
