"""Mix sources to target weights: allocate a token budget hierarchically, then sample by epoch."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from backtrail.llm.documents import (
    WORD_PATTERN,
    join_results,
    sanitized_text,
    document_key,
)
from backtrail.operators.skew import LookupTable
from backtrail.session import materialize
from backtrail.sources.tables import require_columns

LEVELS = ("domain", "lang", "source")
_DRAW_BITS = 62


@dataclass(frozen=True)
class MixingRecipe:
    """Configuration for sampling a data mixture from a corpus.

    ``weights`` sets the relative weights of siblings at each level, e.g. ``{"lang": {"en": 3}}``.
    Unlisted names and nulls default to 1; a weight of 0 excludes the branch. The budget is
    ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count. Each leaf is
    sampled for at most ``max_epochs`` epochs.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if unknown := self.weights.keys() - set(LEVELS):
            raise ValueError(
                f"weights are given per level of {LEVELS}, not for {sorted(unknown)}"
            )
        weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        amounts = [*weights, self.total_tokens or 0, self.corpus_share]
        if self.max_epochs < 1 or not all(0 <= amount < math.inf for amount in amounts):
            raise ValueError(
                f"amounts must be finite and not negative, epochs at least 1: {self}"
            )

    def weight(self, level: str) -> Column:
        return lookup_by_name(col(level), self.weights.get(level, {}), 1.0)


def lookup_by_name(
    name: Column, values: Mapping[str, object], default: object
) -> Column:
    """Look up ``name`` in ``values``, falling back to ``default``."""
    entries = create_map(*(lit(part) for entry in values.items() for part in entry))
    return (
        coalesce(try_element_at(entries, name), lit(default))
        if values
        else lit(default)
    )


def mix_sources(
    docs: DataFrame, recipe: MixingRecipe, token_count: Column | None = None
) -> DataFrame:
    """Return each row once per epoch it is sampled in, adding ``n_tokens``, ``epoch`` and ``draw``.

    ``docs`` must also have ``domain``, ``lang`` and ``source``; nulls form their own group.
    ``token_count`` defaults to the row's word count; null and negative counts are treated as 0.

    Each leaf's documents repeat across epochs, ordered within an epoch by the seeded ``draw``. The
    shortest prefix that meets the leaf's budget (see :func:`allocate_leaf_budgets`) is selected, so
    a leaf exceeds its budget by less than its last document. Duplicate rows tie and are sampled
    together. Rows with zero tokens do not count toward a budget and are never sampled.
    """
    require_columns(docs, ("doc_id", "text", *LEVELS))
    token_count = (
        regexp_count(sanitized_text(), lit(WORD_PATTERN))
        if token_count is None
        else token_count
    )
    docs_with_counts = docs.withColumn(
        "n_tokens", greatest(token_count.cast("long"), lit(0))
    )
    leaf_key = struct(*(col(level).cast("string").alias(level) for level in LEVELS))
    doc_sizes = materialize(
        docs_with_counts.select(
            leaf_key.alias("leaf"), document_key().alias("key"), "n_tokens"
        )
    )
    leaf_totals = doc_sizes.groupBy("leaf").agg(
        F.sum("n_tokens").alias("n_tokens"), count("*").alias("n_docs")
    )
    budgets = allocate_leaf_budgets(
        materialize(leaf_totals.select("leaf.*", "n_tokens", "n_docs")), recipe
    )

    # Reuse the output column name "draw" for the cutoff to avoid overwriting another column.
    cutoffs = _find_budget_cutoffs(doc_sizes, budgets, recipe.seed).toDF("key", "draw")
    cutoff = col("draw")
    in_last_epoch = (
        _random_draw(document_key(), cutoff["epoch"], recipe.seed) <= cutoff["draw"]
    )
    last_epoch = cutoff["epoch"] - when(in_last_epoch, 0).otherwise(1)
    is_sampled = (last_epoch >= 0) & (col("n_tokens") > 0)
    return (
        join_results(docs_with_counts, cutoffs, "inner", key=leaf_key)
        .withColumn("epoch", explode(when(is_sampled, sequence(lit(0), last_epoch))))
        .withColumn("draw", _random_draw(document_key(), col("epoch"), recipe.seed))
    )


def allocate_leaf_budgets(leaf_totals: DataFrame, recipe: MixingRecipe) -> DataFrame:
    """Return eligible rows of ``leaf_totals`` (level columns and ``n_tokens``) with a ``budget``.

    A node's capacity is the total capacity of its leaves. Its budget is split among its children
    by weight, and any excess over a child's capacity is redistributed to its siblings. A shortfall
    therefore propagates up a level only when all siblings are at capacity.
    """
    total_budget = recipe.total_tokens
    if total_budget is None:
        total_budget = (
            leaf_totals.agg(F.sum("n_tokens")).first()[0] or 0
        ) * recipe.corpus_share
    leaves = leaf_totals.filter(least("n_tokens", *map(recipe.weight, LEVELS)) > 0)

    allocations = None
    for depth, level in enumerate(LEVELS):
        children = leaves.groupBy(
            (struct(*LEVELS[:depth]) if depth else lit("root")).alias("parent"),
            struct(*LEVELS[: depth + 1]).alias("node"),
            recipe.weight(level).alias("weight"),
        ).agg((F.sum("n_tokens") * recipe.max_epochs).alias("capacity"))
        if allocations is None:
            children = children.withColumn("budget", lit(float(total_budget)))
        else:
            children = children.join(allocations.toDF("parent", "budget"), "parent")
        allocations = children.select("node", _fair_share().alias("budget"))
    return leaves.join(allocations, struct(*LEVELS) == col("node")).select(
        *leaf_totals.columns, F.round("budget").cast("long").alias("budget")
    )


def _fair_share() -> Column:
    """Allocate by water-filling: equal tokens per unit weight, capped at each child's capacity.

    For each child, assuming that exactly the preceding children are saturated gives a lower bound
    on that rate. One of these assumptions holds, so the rate is the maximum of the bounds.
    """
    capacity = col("capacity")
    weight = col("weight")
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(capacity / weight, "node")
    desc_window = sibling_window.orderBy((capacity / weight).desc(), desc("node"))
    remaining_budget = col("budget") - (F.sum(capacity).over(asc_window) - capacity)
    rate = F.max(remaining_budget / F.sum(weight).over(desc_window)).over(
        sibling_window
    )
    return least(capacity, rate * weight)


def _random_draw(key: Column, epoch: Column, seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), epoch.cast("long"), key), 64 - _DRAW_BITS
    )


def _find_budget_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return the ``epoch`` and ``draw`` of the document at which each leaf reaches its budget.

    To avoid sorting a whole leaf, its n draws are split into sqrt(n) range buckets. The bucket
    totals locate the cutoff bucket, and only the draws in that bucket are sorted.
    """
    leaves = budgets.filter(col("budget") > 0).select(
        struct(*LEVELS).alias("leaf"),
        expr("(budget - 1) div n_tokens").cast("int").alias("epoch"),
        ((col("budget") - 1) % col("n_tokens") + 1).alias("wanted"),
        ceil(2.0**_DRAW_BITS / sqrt("n_docs")).alias("width"),
    )
    draws = (
        LookupTable(materialize(leaves), ["leaf"])
        .join_to(doc_sizes)
        .withColumn("draw", _random_draw(col("key"), col("epoch"), seed))
        .withColumn("range_no", expr("draw div width"))
    )
    cutoff_buckets = LookupTable(
        materialize(_find_cutoff_step(draws, "range_no")), ["leaf", "range_no"]
    )
    cutoff_bucket_draws = cutoff_buckets.join_to(
        draws.drop("epoch", "wanted"), few_match=True
    )
    return _find_cutoff_step(cutoff_bucket_draws, "draw").select(
        "leaf", struct("epoch", "draw")
    )


def _find_cutoff_step(draws: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each leaf's running token total reaches ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed from the rows with that value.
    """
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    )
    return (
        draws.groupBy("leaf", "epoch", order_col, "wanted")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("wanted", col("wanted") - (running_total - col("n_tokens")))
        .filter(col("wanted").between(1, col("n_tokens")))
        .drop("n_tokens")
    )
