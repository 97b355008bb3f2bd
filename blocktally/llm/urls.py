"""URL classification using allow and block rules, with a fallback to gradient-boosted trees on lexical features."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktally.llm.columns import (
    lower_ascii,
    pack_columns,
    null_to_empty,
    deterministic_uniform,
    unpack_columns,
)
from blocktally.operators.joins import Lookup
from blocktally.storage import checkpoint, checkpoint_with_metrics

VERDICTS = ("allow", "block")

# Suffixes used for target encoding: the last one and two labels of the host, and the path's file extension.
SUFFIX_EXPRESSIONS = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": r"lower(regexp_extract(path, r'\.([A-Za-z0-9]{1,8})\z'))",
}

# Suffix statistics are computed out of fold, so a URL's own label cannot leak into its features.
NUM_FOLDS = 5

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlModel:
    """Gradient-boosted trees over lexical features and the statistics in the ``suffixes`` lookup table.

    If the training data had fewer than two classes, ``trees`` is None and every URL scores ``block_share``.
    """

    suffixes: Lookup
    block_share: float
    trees: GBTClassificationModel | None = None

    def score(self, urls: DataFrame, url_column: str = "url") -> DataFrame:
        """Add ``host``, ``path`` and ``block_score``, the probability that the URL should be blocked.

        The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs
        from there to ``?`` or ``#``. Both are empty if there is no ``://``. A null URL is scored as an empty string.
        """
        df = _parsed(pack_columns(urls, url=null_to_empty(url_column)))
        score = F.lit(self.block_share)
        if self.trees is not None:
            df = self.trees.transform(_with_features(df, self))
            score = vector_to_array("probability")[1]
        return unpack_columns(
            df.withColumn("block_score", score), "host", "path", "block_score"
        )


def fit_url_model(
    labelled: DataFrame,
    *,
    max_examples: int = 50_000,
    trees: int = 20,
    depth: int = 4,
    url_column: str = "url",
    label_column: str = "blocked",
) -> UrlModel:
    """Train a model on URLs labelled as blocked (1) or allowed (0). Rows with a null label are ignored.

    Suffix statistics use all labelled rows, including duplicates. The trees are trained on a deterministic random
    sample of at most ``max_examples`` distinct rows. A model trained on no examples blocks nothing.
    """
    label = (F.col(label_column).cast("int") != 0).cast("int").alias("label")
    examples, metrics = checkpoint_with_metrics(
        _parsed(
            labelled.select(null_to_empty(url_column).alias("url"), label).dropna()
        ),
        size=F.count("*"),
        block_share=F.expr("coalesce(avg(label), 0D)"),
    )
    model = UrlModel(
        Lookup(_compute_suffix_statistics(examples)), float(metrics.block_share)
    )
    sampling_key = deterministic_uniform(1, "url")
    candidates = examples.filter(
        sampling_key * metrics.size < 2 * max_examples
    ).distinct()
    sample, sample_metrics = checkpoint_with_metrics(
        _with_features(candidates, model)
        .orderBy(sampling_key, "label")
        .limit(max_examples)
        .select("features", "label"),
        has_both_labels=F.min("label") < F.max("label"),
    )
    if not sample_metrics.has_both_labels:
        return model
    classifier = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=0)
    return UrlModel(model.suffixes, model.block_share, classifier.fit(sample))


def classify_urls(
    urls: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str],
    *,
    cutoff: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Add the ``UrlModel.score`` columns, the matching ``rule`` if any, and the ``verdict`` (allow or block).

    ``rules`` maps entries like ``example.com/docs/`` to verdicts. A rule matches URLs on its host or any subdomain
    whose path starts with the rule's path. The longest rule takes precedence, with ties broken by the longer host. If
    no rule matches, a URL is blocked when its score is at least ``cutoff``. Rows are classified independently on the
    full URL, including duplicates. Empty input produces an empty result.
    """
    if not set(rules.values()) <= set(VERDICTS):
        raise ValueError(f"the verdict of a rule must be one of {VERDICTS}")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    )
    matches = (
        F.when(_matches_rule(rule), F.lit([rule, rules[rule]])) for rule in sorted_rules
    )
    best_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    prediction = F.when(F.col("block_score") >= cutoff, "block").otherwise("allow")
    return model.score(urls, url_column).withColumns(
        {"rule": best_match[0], "verdict": F.coalesce(best_match[1], prediction)}
    )


def _matches_rule(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    in_domain = F.concat(F.lit("."), "host").endswith(lower_ascii(F.lit(f".{host}")))
    return in_domain & F.col("path").startswith(slash + path)


def _parsed(df: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    fold = F.pmod(F.xxhash64("url"), F.lit(NUM_FOLDS)).cast("int")
    return df.withColumns({"host": lower_ascii(host), "path": path, "fold": fold})


def _suffix_hash(kind: str) -> Column:
    return F.xxhash64(F.lit(kind), F.expr(SUFFIX_EXPRESSIONS[kind]))


def _compute_suffix_statistics(examples: DataFrame) -> DataFrame:
    """Return the out-of-fold ``seen`` and ``blocked`` counts for each ``suffix``, as arrays indexed by fold."""
    out_of_fold = [F.col("fold") != fold for fold in range(NUM_FOLDS)]
    return (
        examples.select(
            "fold",
            "label",
            F.explode(F.array(*map(_suffix_hash, SUFFIX_EXPRESSIONS))).alias("suffix"),
        )
        .groupBy("suffix")
        .agg(
            F.array(*map(F.count_if, out_of_fold)).alias("seen"),
            F.array(
                *(
                    F.count_if(condition & (F.col("label") == 1))
                    for condition in out_of_fold
                )
            ).alias("blocked"),
        )
    )


def _with_features(df: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``features``: lexical features plus each suffix's log count and block rate, smoothed to the global rate."""
    seen, blocked = (
        F.coalesce(F.get(column, F.col("fold")), F.lit(0))
        for column in ("seen", "blocked")
    )
    suffix_features = F.array(F.log1p(seen), (blocked + model.block_share) / (seen + 1))
    for kind in SUFFIX_EXPRESSIONS:
        joined = model.suffixes.join(
            df.withColumn("suffix", _suffix_hash(kind)), ["suffix"], "left"
        )
        df = joined.withColumn(kind, suffix_features).drop("suffix", "seen", "blocked")
    query = F.regexp_extract("url", r"^[^?#]*\?([^#]*)", 1)
    lexical_features = F.array(
        *map(F.length, ("url", "host", "path", query)),
        F.regexp_count("host", F.lit(r"[^.]+")),
        F.regexp_count("path", F.lit(r"[^/]+")),
        F.regexp_count(query, F.lit(r"[^&;]+")),
        F.regexp_count("host", F.lit("-")),
        *(
            feature_fn(F.col(column))
            for feature_fn in (_digit_ratio, _entropy)
            for column in ("url", "host")
        ),
    )
    return df.withColumn(
        "features", array_to_vector(F.concat(lexical_features, *SUFFIX_EXPRESSIONS))
    )


def _digit_ratio(text: Column) -> Column:
    return F.length(F.regexp_replace(text, "[^0-9]+", "")) / F.greatest(
        F.length(text), F.lit(1)
    )


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of the text's characters, in bits."""
    length = F.length(text)
    distinct_chars = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    probs = F.transform(
        distinct_chars, lambda char: 1 - F.length(F.replace(text, char)) / length
    )
    return F.aggregate(
        probs, F.lit(0.0), lambda acc, p: acc - F.coalesce(p * F.log2(p), F.lit(0.0))
    )
