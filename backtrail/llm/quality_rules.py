"""Quality rules with cutoffs calibrated to bound the false rejection rate.

All rules share a sequence of strictness levels that is fixed before any label is seen, so every
labelled document is holdout data. For each stratum and level, an exact binomial test checks whether
the false rejection rate could exceed the limit (Learn then Test, Angelopoulos et al., 2021). Levels
are tested in a fixed sequence from mildest to strictest, with a Bonferroni correction across
strata. The guarantee therefore holds for all passing levels simultaneously, so the one with the
fewest classification errors can be selected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    ln,
    log1p,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from backtrail.llm.documents import join_results, document_key, keyed_texts
from backtrail.llm.text_measures import compute_text_metrics
from backtrail.operators.sieve import split_by_bloom_filter
from backtrail.operators.skew import LookupTable
from backtrail.session import materialize
from backtrail.sources.tables import require_columns

NUM_STRICTNESS_LEVELS = 41


@dataclass(frozen=True)
class Rule:
    """A threshold on the ratio of two text metrics, ``count / per``.

    The cutoff is interpolated geometrically from ``mildest`` to ``strictest``. A decreasing cutoff
    is an upper bound, and an increasing one is a lower bound.
    """

    name: str
    count: str
    per: str
    mildest: float
    strictest: float

    def cutoff(self, level: Column) -> Column:
        return self.mildest * F.pow(
            self.strictest / self.mildest, level / (NUM_STRICTNESS_LEVELS - 1)
        )

    def rejects(self, level: Column) -> Column:
        ratio = try_divide(col(self.count), col(self.per))
        cutoff = self.cutoff(level)
        violates_cutoff = (
            ratio > cutoff if self.strictest < self.mildest else ratio < cutoff
        )
        return coalesce(violates_cutoff, lit(False))


RULES = (
    Rule("symbols", "n_symbols", "n_words", 2.0, 0.01),
    Rule("capitals", "n_capitals", "word_chars", 0.9, 0.08),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.9, 0.2),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.5, 0.15),
    Rule("long_words", "word_chars", "n_words", 20.0, 7.0),
    Rule("short_words", "word_chars", "n_words", 1.5, 4.0),
)


@dataclass(frozen=True)
class QualitySettings:
    """Settings for the quality rules and their calibration.

    With probability ``confidence``, every stratum's false rejection rate is at most
    ``max_false_rejection``, measured over good documents that pass the two fixed base rules. This
    assumes the labelled documents are a random sample of their stratum.
    """

    strata: tuple[str, ...] = ("lang",)
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    min_words: int = 50
    max_repeat_percent: int = 50
    rules: tuple[Rule, ...] = RULES

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "max_false_rejection and confidence must lie between 0 and 1"
            )
        if not self.strata or not self.rules:
            raise ValueError("at least one stratum column and one rule are needed")


class QualityRules:
    """Filter documents using cutoffs calibrated on ``labels`` (``doc_id, quality``).

    Quality 1 is good and 0 is bad; other values and labels without a document are ignored. An id
    with conflicting labels counts as good, and duplicate rows count as one observation. Null is
    treated as a regular value in stratum columns. If a stratum has no labels, or too few to validate
    any level, only the base rules apply. Texts without words fail the base rules.

    Metrics are computed once per document and materialized only for documents that may have a
    label. All others are evaluated map-side, without a shuffle.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> None:
        require_columns(docs, ("doc_id", "text", *settings.strata))
        require_columns(labels, ("doc_id", "quality"))
        self._settings = settings
        self._stratum = struct(*settings.strata).alias("stratum")
        doc_id = col("doc_id").cast("long")
        doc_labels = materialize(
            labels.filter(col("quality").isin(0, 1))
            .groupBy(doc_id.alias("doc_id"))
            .agg((F.max("quality") == 1).alias("good"))
        )
        ids = doc_labels.select("doc_id")
        self._labelled, self._unlabelled = split_by_bloom_filter(
            docs, [doc_id], ids, ids.count()
        )
        self._holdout = materialize(self._measure(self._labelled).drop("row"))
        self._levels = materialize(
            _choose_levels(self._count_rejections(doc_labels), settings)
        )

    def cutoffs(self) -> DataFrame:
        """Return the level, test statistics and rule cutoffs for each calibrated stratum."""
        cutoffs = (
            rule.cutoff(col("level")).alias(rule.name) for rule in self._settings.rules
        )
        return self._levels.select("*", *cutoffs)

    def verdicts(self) -> DataFrame:
        """Return each row's ``doc_id``, text metrics, ``base_failed``, ``kept``, stratum ``level``
        (null if uncalibrated) and ``failed_rules``, the calibrated rules it violates.
        """
        evaluated = self._judge(
            self._holdout.union(self._measure(self._unlabelled).drop("row"))
        )
        return evaluated.select("key.doc_id", *evaluated.drop("key", "stratum").columns)

    def kept(self) -> DataFrame:
        """Return the rows that pass every rule."""
        failed = self._judge(self._holdout).filter(~col("kept"))
        rejected_keys = failed.select(struct("key", "stratum").alias("key")).distinct()
        join_key = struct(document_key().alias("key"), self._stratum)
        passing_unlabelled = (
            self._judge(self._measure(self._unlabelled)).filter("kept").select("row.*")
        )
        return join_results(self._labelled, rejected_keys, "left_anti", join_key).union(
            passing_unlabelled
        )

    def _measure(self, docs: DataFrame) -> DataFrame:
        n_words = col("n_words")
        n_repeat_words = col("n_repeat_words")
        too_repetitive = (
            100 * n_repeat_words > self._settings.max_repeat_percent * n_words
        )
        return (
            keyed_texts(docs, self._stratum, struct("*").alias("row"))
            .select(
                "key",
                "stratum",
                "row",
                inline(array(compute_text_metrics(col("text")))),
            )
            .withColumn(
                "base_failed", (n_words < self._settings.min_words) | too_repetitive
            )
        )

    def _failed_rules(self, level: Column) -> Column:
        names = (when(rule.rejects(level), rule.name) for rule in self._settings.rules)
        return array_compact(array(*names))

    def _judge(self, metrics: DataFrame) -> DataFrame:
        failed_rules = self._failed_rules(col("level"))
        return (
            LookupTable(self._levels.select("stratum", "level"), ["stratum"])
            .join_to(metrics, "left")
            .select(
                *metrics.columns,
                (~col("base_failed") & (size(failed_rules) == 0)).alias("kept"),
                "level",
                failed_rules.alias("failed_rules"),
            )
        )

    def _count_rejections(self, doc_labels: DataFrame) -> DataFrame:
        """Count good documents, false rejections and false acceptances per stratum and level."""
        holdout = self._holdout.filter(
            ~col("base_failed") & col("key.doc_id").isNotNull()
        )
        is_good = col("good")
        is_rejected = size(self._failed_rules(col("level"))) > 0
        return materialize(
            holdout.distinct()
            .join(doc_labels, col("key.doc_id") == col("doc_id"))
            .withColumn(
                "level", explode(sequence(lit(0), lit(NUM_STRICTNESS_LEVELS - 1)))
            )
            .groupBy("stratum", "level")
            .agg(
                count_if(is_good).alias("good"),
                count_if(is_good & is_rejected).alias("good_rejected"),
                count_if(~is_good & ~is_rejected).alias("bad_kept"),
            )
        )


def _choose_levels(counts: DataFrame, settings: QualitySettings) -> DataFrame:
    """Select each stratum's passing level with the fewest errors, taking the median level on ties.

    Stricter levels reject more, so p-values increase with the level and the passing levels are
    exactly those before the first failed test.
    """
    num_strata = max(counts.filter(col("level") == 0).count(), 1)
    max_false_rejection = settings.max_false_rejection
    errors = col("good_rejected") + col("bad_kept")
    stratum_window = Window.partitionBy("stratum")
    tied_levels = sort_array(
        collect_list(struct("level", "good", "good_rejected", "bad_kept", "p_value"))
    )
    return (
        counts.withColumn(
            "p_value",
            binomial_cdf(col("good_rejected"), col("good"), max_false_rejection),
        )
        .filter(col("p_value") <= (1 - settings.confidence) / num_strata)
        .withColumn("is_best", errors == F.min(errors).over(stratum_window))
        .filter("is_best")
        .groupBy("stratum")
        .agg(get(tied_levels, shiftright(size(tied_levels) - 1, 1)).alias("chosen"))
        .select("stratum", "chosen.*")
    )


def binomial_cdf(successes: Column, trials: Column, p: float) -> Column:
    """Return the probability of at most ``successes`` successes, summing the terms in log space.

    By Bernstein's inequality, counts more than 40 standard deviations plus 500 from the mean have
    a total probability below the smallest double. Only the remaining terms are summed, each relative
    to the first, so the cost grows with the square root of ``trials``.
    """

    def make_state(log_term: Column, log_total: Column, log_tail: Column) -> Column:
        return struct(
            log_term.alias("term"), log_total.alias("total"), log_tail.alias("tail")
        )

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc["term"] + ln((trials - k + 1) / k) + math.log(p / (1 - p))
        log_total = greatest(log_term, acc["total"]) + log1p(
            exp(-F.abs(log_term - acc["total"]))
        )
        return make_state(
            log_term, log_total, when(k <= successes, log_total).otherwise(acc["tail"])
        )

    mean = trials * p
    margin = 40 * sqrt(trials * p * (1 - p)) + 500
    min_k = greatest(floor(mean - margin), lit(0))
    k_values = array_remove(sequence(min_k, least(ceil(mean + margin), trials)), min_k)
    initial = make_state(
        lit(0.0), lit(0.0), when(min_k <= successes, 0.0).otherwise(-math.inf)
    )
    return aggregate(
        k_values, initial, add_term, lambda acc: exp(acc["tail"] - acc["total"])
    )
