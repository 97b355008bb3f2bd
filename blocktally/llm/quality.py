"""Quality filters with cutoffs calibrated to bound the false rejection rate on good documents.

Implements Learn then Test (Angelopoulos, Bates, Candès, Jordan and Lei, 2021). In each stratum, a third of the
labelled documents is used as a training set to propose a cutoff for each rule. On the remaining holdout set, the rules
are tightened together, step by step, while the exact binomial bound on their joint false rejection rate stays under
the limit. The steps are nested, so this fixed-sequence test needs no multiple testing correction; a Bonferroni
correction is applied across strata.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocktally.functions.binomial import binomial_log_cdf, clopper_pearson_upper_bound
from blocktally.llm.columns import pack_columns, deterministic_uniform, unpack_columns
from blocktally.llm.text_statistics import with_text_statistics
from blocktally.operators.joins import Lookup
from blocktally.storage import checkpoint

# Rejects documents that are too short or too repetitive, regardless of the labels.
BASE_RULE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

TRAIN_FRACTION = 1 / 3


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects a document when ``signal``, a SQL expression over the text statistics, crosses a cutoff.

    ``cutoffs`` lists two or more increasingly strict steps. Descending cutoffs reject values above them, and
    ascending cutoffs reject values below them. A null signal never causes a rejection.
    """

    name: str
    signal: str
    cutoffs: tuple[float, ...]

    def __post_init__(self) -> None:
        ascending = sorted(set(self.cutoffs))
        if len(ascending) < 2 or list(self.cutoffs) not in (ascending, ascending[::-1]):
            raise ValueError(
                f"rule {self.name} needs two or more cutoffs that all rise or all fall"
            )

    def first_failed_step(self) -> Column:
        """Return the first step (1-based) that rejects a document, or null if it passes every step."""
        signal = F.expr(self.signal)
        is_ascending = self.cutoffs[0] < self.cutoffs[1]
        fail_conditions = (
            signal < cutoff if is_ascending else signal > cutoff
            for cutoff in self.cutoffs
        )
        return F.coalesce(
            *(
                F.when(condition, step)
                for step, condition in enumerate(fail_conditions, start=1)
            )
        )


QUALITY_RULES = (
    QualityRule(
        "symbols", "try_divide(n_symbols, n_words)", (1.0, 0.5, 0.3, 0.2, 0.1, 0.05)
    ),
    QualityRule(
        "shouting",
        "try_divide(shouted_chars, word_chars + n_words)",
        (0.9, 0.8, 0.7, 0.6, 0.5, 0.3),
    ),
    QualityRule(
        "duplicate_lines",
        "try_divide(n_dup_lines, n_lines)",
        (0.8, 0.6, 0.5, 0.4, 0.3, 0.2),
    ),
    QualityRule(
        "repeated_words",
        "try_divide(n_repeat_words, n_words)",
        (0.28, 0.25, 0.2, 0.15, 0.1, 0.05),
    ),
    QualityRule("long_words", "try_divide(word_chars, n_words)", (20, 14, 10, 9, 8, 7)),
    QualityRule(
        "short_words", "try_divide(word_chars, n_words)", (1.5, 2, 2.5, 3, 3.5, 4)
    ),
)


@dataclass(frozen=True)
class Thresholds:
    """The result of ``calibrate_thresholds``: the step selected for each rule per stratum, or 0 if it is disabled."""

    rules: Sequence[QualityRule]
    stratum_column: str
    steps: Lookup

    def report(self) -> DataFrame:
        """Return each ``stratum`` with active rules, their ``cutoffs``, and the holdout counts and ``risk_bound``."""
        cutoffs = F.map_from_arrays(
            F.lit([rule.name for rule in self.rules]),
            F.array(
                *(
                    F.get(F.lit(list(rule.cutoffs)), F.col("steps")[i] - 1)
                    for i, rule in enumerate(self.rules)
                )
            ),
        )
        active_cutoffs = F.map_filter(
            cutoffs, lambda _, cutoff: cutoff.isNotNull()
        ).alias("cutoffs")
        return self.steps.rows.select(
            "stratum.stratum",
            active_cutoffs,
            "good_documents",
            "false_rejections",
            "risk_bound",
        )

    def judge(self, doc_stats: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``failed_rules`` (rule names) and ``kept`` to rows with text statistics."""
        evaluated = self.steps.select("stratum", "steps").join(
            _evaluate_rules(doc_stats, self.rules, self.stratum_column),
            ["stratum"],
            "left",
        )
        failed_names = (
            F.when(F.expr(f"fails_at[{i}] <= steps[{i}]"), rule.name)
            for i, rule in enumerate(self.rules)
        )
        evaluated = evaluated.withColumn(
            "failed_rules", F.array_compact(F.array(*failed_names))
        )
        evaluated = evaluated.withColumn(
            "kept", F.expr("NOT base_failed AND size(failed_rules) = 0")
        )
        return unpack_columns(evaluated, "base_failed", "kept", "failed_rules")


def calibrate_thresholds(
    doc_stats: DataFrame,
    labels: DataFrame,
    *,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stratum_column: str = "lang",
    id_column: str = "doc_id",
    label_column: str = "quality",
) -> Thresholds:
    """Calibrate cutoffs on all rows of ``with_text_statistics`` output that ``labels`` marks as good (1) or bad (0).

    With probability ``confidence``, in all strata simultaneously, the rules reject at most a ``max_false_rejection``
    fraction of the good documents that pass ``BASE_RULE``, provided the labelled documents are a random sample.

    A stratum with no labels, or too few to establish this bound, uses only the base rule. Null is treated as a regular
    stratum. Labels with a null id or value are ignored, and a document with conflicting labels counts as good.
    Duplicate documents are counted once per occurrence. Ties between steps resolve to the least strict one.
    """
    if not (0 < max_false_rejection < 1 and 0.5 <= confidence < 1 and rules):
        raise ValueError(
            "there must be a rule, max_false_rejection must lie in (0, 1) and confidence in [0.5, 1)"
        )
    valid_labels = labels.select(
        F.col(id_column).alias("id"),
        (F.col(label_column).cast("int") != 0).alias("good"),
    ).dropna()
    label_lookup = Lookup(valid_labels.groupBy("id").agg(F.max("good").alias("good")))
    evaluated = (
        _evaluate_rules(doc_stats, rules, stratum_column, id=F.col(id_column))
        .filter("NOT base_failed")
        .drop("row")
    )
    examples = checkpoint(
        label_lookup.join(checkpoint(label_lookup.prefilter(evaluated, ["id"])), ["id"])
    )

    is_train = deterministic_uniform(0, "id") < TRAIN_FRACTION
    proposals = Lookup(_propose_thresholds(examples.filter(is_train), len(rules)))
    holdout = proposals.join(examples.filter(~is_train & F.col("good")), ["stratum"])
    alpha = (1 - confidence) / max(proposals.row_count, 1)
    validated = _validate_thresholds(
        holdout, max(len(rule.cutoffs) for rule in rules), max_false_rejection, alpha
    )
    return Thresholds(rules, stratum_column, Lookup(validated))


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    text_column: str = "text",
    stratum_column: str = "lang",
    id_column: str = "doc_id",
    **options: object,
) -> DataFrame:
    """Return the documents that pass the base rule and the rules as calibrated by ``calibrate_thresholds``.

    Columns are unchanged. Null and empty texts fail the base rule. Duplicate rows are kept or dropped together.
    Empty input returns an empty DataFrame.
    """
    packed = pack_columns(
        documents,
        id=F.col(id_column),
        stratum=F.col(stratum_column),
        text=F.col(text_column),
    )
    labels = labels.withColumn("id", F.col(id_column))
    labelled = Lookup(labels.select("id"), stored=True).prefilter(
        packed.drop("row"), ["id"]
    )
    thresholds = calibrate_thresholds(
        with_text_statistics(labelled),
        labels,
        stratum_column="stratum",
        id_column="id",
        **options,
    )
    return unpack_columns(
        thresholds.judge(with_text_statistics(packed).drop("text")).filter("kept")
    )


def _evaluate_rules(
    doc_stats: DataFrame,
    rules: Sequence[QualityRule],
    stratum_column: str,
    **extra_columns: Column,
) -> DataFrame:
    return pack_columns(
        doc_stats,
        stratum=F.struct(F.col(stratum_column).cast("string").alias("stratum")),
        base_failed=F.expr(BASE_RULE),
        fails_at=F.array(*(rule.first_failed_step() for rule in rules)),
        **extra_columns,
    )


def _propose_thresholds(examples: DataFrame, rule_count: int) -> DataFrame:
    """Return each rule's ``proposed`` step per stratum: the one that maximizes true minus false rejections."""
    cumulative_window = Window.partitionBy("stratum", "rule").orderBy("step")
    best_step_exprs = (
        f"coalesce(max_by(step, if(rule = {rule}, struct(gain, -step), NULL)), 0)"
        for rule in range(rule_count)
    )
    return (
        examples.select(
            "stratum", "good", F.posexplode("fails_at").alias("rule", "step")
        )
        .filter("step IS NOT NULL")
        .groupBy("stratum", "rule", "step")
        .agg(F.expr("sum(if(good, -1, 1)) AS gain"))
        .withColumn("gain", F.sum("gain").over(cumulative_window))
        .filter("gain > 0")
        .groupBy("stratum")
        .agg(F.array(*map(F.expr, best_step_exprs)).alias("proposed"))
    )


def _validate_thresholds(
    holdout: DataFrame, max_step: int, limit: float, alpha: float
) -> DataFrame:
    """Cap each stratum's proposal at the strictest step whose false rejection bound is within ``limit``."""
    first_failure = F.array_min(
        F.zip_with(
            "fails_at",
            "proposed",
            lambda step, proposed: F.when(step <= proposed, step),
        )
    )
    rejections = F.array(
        *(F.count_if(F.col("first_failure") <= step) for step in range(1, max_step + 1))
    )
    counts = F.col("false_rejections"), F.col("good_documents")
    # The upper bound is within the limit iff the one-sided binomial p-value at the limit is at most alpha.
    within_limit = (counts[0] < limit * counts[1]) & (
        binomial_log_cdf(*counts, F.lit(limit)) <= math.log(alpha)
    )
    return (
        holdout.withColumn("first_failure", first_failure)
        .groupBy("stratum", "proposed")
        .agg(F.count("*").alias("good_documents"), rejections.alias("rejections"))
        .select("*", F.posexplode("rejections").alias("place", "false_rejections"))
        .filter(within_limit)
        .withColumn(
            "steps",
            F.transform(
                "proposed", lambda proposed: F.least(proposed, F.col("place") + 1)
            ),
        )
        .groupBy("stratum")
        .agg(
            F.max_by(
                F.struct("steps", "good_documents", "false_rejections"), "place"
            ).alias("last")
        )
        .select("stratum", "last.*")
        .withColumn("risk_bound", clopper_pearson_upper_bound(*counts, alpha))
    )
