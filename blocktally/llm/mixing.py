"""Mix sources to target weights using Pareto order sampling (Rosén, "On sampling with probability proportional to
size", 1997).

Each source is first replicated in full as many times as fit in its target. The remainder is a fixed-size sample in
which longer documents have higher inclusion probabilities. Documents with probability 1 are always selected. The
others are ranked by their random odds divided by their inclusion odds, and the lowest ranks are selected.

Fixing the number of documents does not fix the number of words. Each source is therefore stratified into narrow
length bands, whose sample sizes are chosen before sampling so that their word counts add up to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocktally.llm.columns import (
    pack_columns,
    deterministic_uniform,
    unpack_columns,
    word_count,
)
from blocktally.operators.joins import Lookup
from blocktally.operators.ranking import with_positions
from blocktally.storage import checkpoint, checkpoint_with_metrics

# Document sizes within a band differ by a factor of less than 2 ** (1 / 3).
BANDS_PER_DOUBLING = 3


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = documents.select(F.col(source_column).alias("source")).distinct()
    ranked_sources = with_positions(sources, [], [F.asc_nulls_last("source")])
    cycle_index = ((F.col("position") - 1) % len(cycle)).cast("int")
    return ranked_sources.select(
        "source",
        F.get(F.lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def allocate_copies(
    documents: DataFrame, weights: DataFrame, **options: object
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its ``copies`` in the mix.

    ``weights`` has the columns source and weight. The options are:

    * ``share`` (1.0): the size of the mix, as a multiple of the total size of all documents.
    * ``max_copies`` (3): the maximum copies per document. It caps targets; the excess is redistributed by weight.
    * ``size`` (the word count of ``text``): an expression for a document's size, such as a token count.
    * ``size_power`` (0.5): inclusion probabilities are proportional to this power of the size; 0 makes them uniform.
    * ``seed`` (0), ``id_column`` and ``source_column``. The random draw depends only on seed, id and size.

    Null is treated as a regular source. Sources without a positive weight get no copies, and the weights of a source
    listed more than once are summed. Zero-size documents, such as null or empty texts, are never selected. A document
    that is large relative to its source's target can make the mix miss that target by up to about half its size.
    Rows with the same id (including null) and the same size get the same random value and are selected together.
    Empty input returns an empty DataFrame.
    """
    return unpack_columns(
        _allocate(documents, weights, **options),
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, **options: object
) -> DataFrame:
    """Return each row, unchanged, once per copy that ``allocate_copies`` assigns it under the same options."""
    allocated = _allocate(documents, weights, **options)
    return unpack_columns(
        allocated.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    )


def _allocate(
    documents: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    size_power: float = 0.5,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Compute ``copies`` per document. The sample is stored as a rank cutoff per band to avoid shuffling documents."""
    if share < 0 or max_copies < 1 or size_power < 0:
        raise ValueError(
            "share and size_power must not be negative, and max_copies must be 1 or more"
        )
    size = F.greatest(
        word_count("text") if size is None else size.cast("bigint"), F.lit(0)
    )
    packed = pack_columns(
        documents,
        origin=_null_safe_source_key(source_column),
        id=F.col(id_column),
        size=size,
    )
    doc_sizes = checkpoint(packed.drop("row"))
    sampling_weight = F.pow("size", size_power)
    band = F.floor(F.log2("size") * BANDS_PER_DOUBLING)

    targets = Lookup(_compute_source_targets(doc_sizes, weights, share, max_copies))
    size_counts = checkpoint(
        _with_sampling_scale(doc_sizes, targets, sampling_weight).withColumn(
            "band", band
        )
    )
    scales = Lookup(size_counts.select("origin", "scale").distinct())
    inclusion_prob = F.least(F.col("scale") * sampling_weight, F.lit(1.0))
    quotas = Lookup(
        _compute_band_quotas(size_counts.withColumn("chance", inclusion_prob))
    )

    def with_rank(df: DataFrame) -> DataFrame:
        uniform = deterministic_uniform(seed, "id", "size")
        rank = F.try_divide(
            uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob
        )
        return scales.join(df, ["origin"], "left").withColumns(
            {"band": band, "rank": rank}
        )

    candidates = (
        with_rank(doc_sizes)
        .filter("size > 0 AND rank > 0")
        .select("origin", "band", "rank")
    )
    ranked = quotas.join(
        with_positions(candidates, ["origin", "band"], ["rank"]), ["origin", "band"]
    )
    rank_cutoffs = Lookup(
        ranked.filter("position = quota").selectExpr(
            "origin", "band", "rank AS last_rank"
        )
    )
    packed = rank_cutoffs.join(
        with_rank(targets.join(packed, ["origin"], "left")), ["origin", "band"], "left"
    )
    sampled_expr = "if(rank <= coalesce(last_rank, 0), 1, 0)"
    return packed.withColumn(
        "copies", F.expr(f"if(size > 0, int(whole_copies) + {sampled_expr}, 0)")
    )


def _null_safe_source_key(source_column: str) -> Column:
    """Wrap the source in a struct to get a null-safe join key: nulls compare equal inside a struct."""
    return F.struct(F.col(source_column).cast("string").alias("source"))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target`` and ``whole_copies``, raising the size per weight until the mix size is met."""
    positive_weights = weights.filter("weight > 0").select(
        _null_safe_source_key("source").alias("origin"), F.col("weight").cast("double")
    )
    sources, metrics = checkpoint_with_metrics(
        doc_sizes.unionByName(positive_weights, allowMissingColumns=True)
        .groupBy("origin")
        .agg(
            F.sum("size").alias("source_size"),
            F.expr("coalesce(sum(weight), 0) AS weight"),
        )
        .filter("source_size IS NOT NULL"),
        total=F.expr("coalesce(sum(source_size), 0)"),
    )
    cap = F.col("source_size") * max_copies
    size_per_weight = 0.0
    prev_capped_count = None
    while True:
        is_capped = F.col("weight") * size_per_weight >= cap
        capped_count, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            break
        size_per_weight = max(
            size_per_weight, (share * metrics.total - capped_size) / uncapped_weight
        )
        prev_capped_count = capped_count
    targets = sources.select(
        "origin",
        "source_size",
        F.least(F.col("weight") * size_per_weight, cap).alias("target"),
    )
    return targets.withColumn(
        "whole_copies", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )


def _with_sampling_scale(
    doc_sizes: DataFrame, targets: Lookup, sampling_weight: Column
) -> DataFrame:
    """Return the ``count`` per source and size, with the ``scale`` that converts ``sampling_weight`` to probabilities.

    Each size yields a candidate scale that would meet the target if only the larger documents had probability 1; the
    maximum is the correct one. A source of n words has fewer than sqrt(2n) distinct sizes, which bounds the window.
    """
    size_counts = targets.join(
        doc_sizes.filter("size > 0").groupBy("origin", "size").count(), ["origin"]
    )
    source_window = Window.partitionBy("origin")
    cumulative_window = source_window.orderBy("size")
    words = F.col("count") * F.col("size")
    larger_doc_words = F.col("source_size") - F.sum(words).over(cumulative_window)
    candidate_scale = (
        F.expr("target - whole_copies * source_size") - larger_doc_words
    ) / F.sum(words * sampling_weight).over(cumulative_window)
    return size_counts.withColumn("proposal", candidate_scale).select(
        "origin",
        "size",
        "count",
        F.greatest(F.max("proposal").over(source_window), F.lit(0.0)).alias("scale"),
    )


def _compute_band_quotas(size_counts: DataFrame) -> DataFrame:
    """Compute the sample size of each band, carrying the rounding error in words over to the shorter bands."""

    def append_quota(acc: Column, band: Column) -> Column:
        target_words = acc["owed"] + band["words"]
        mean_size = band["words"] / band["draws"]
        quota = F.least(
            F.greatest(F.floor(target_words / mean_size + 0.5), F.lit(0)),
            band["documents"],
        )
        quotas = F.array_append(
            acc["quotas"], F.struct(band["band"].alias("band"), quota.alias("quota"))
        )
        return F.struct(
            (target_words - quota * mean_size).alias("owed"), quotas.alias("quotas")
        )

    initial_acc = F.expr(
        "struct(0D AS owed, cast(array() AS array<struct<band: bigint, quota: bigint>>) AS quotas)"
    )
    return (
        size_counts.filter("chance > 0 AND chance < 1")
        .groupBy("origin", "band")
        .agg(
            F.sum("count").alias("documents"),
            F.expr("sum(count * chance) AS draws"),
            F.expr("sum(count * chance * size) AS words"),
        )
        .groupBy("origin")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(band, documents, draws, words)), false) AS bands"
            )
        )
        .select(
            "origin",
            F.inline(F.aggregate("bands", initial_acc, append_quota)["quotas"]),
        )
    )
