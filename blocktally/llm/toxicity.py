"""Document- and sentence-level toxicity detection using multiple-instance learning.

Each sentence gets a logistic score, and a document is toxic if any of its sentences is (noisy-OR). Labels exist only
at the document level, so training has to infer which sentences of a toxic document are toxic.

A sentence's features are its words and their stems. Weights are sparse and non-negative, so non-toxic words neither
accumulate into a false positive in a long text nor cancel out a toxic word.
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from blocktally.llm.batches import (
    Kernel,
    lengths_to_offsets,
    segment_sums,
    split_words,
    to_list,
    sanitize_utf8,
    with_kernel_column,
)
from blocktally.llm.columns import pack_columns, deterministic_uniform, unpack_columns
from blocktally.operators.joins import salted_join
from blocktally.storage import checkpoint, checkpoint_with_metrics

# A sentence ends at a terminator, a line break, or the first space after 400 characters. Matches cover the whole text.
_SENTENCE_TERMINATORS = ".!?。！？"
SENTENCE_PATTERN = re.compile(
    rf"[^{_SENTENCE_TERMINATORS}\n]{{1,400}}[^{_SENTENCE_TERMINATORS}\s]*[{_SENTENCE_TERMINATORS}\s]*|[{_SENTENCE_TERMINATORS}\s]+"
)

# Lengths of the word prefixes used as stems, so that inflected forms share features.
STEM_LENGTHS = (4, 5, 6, 7)

_PUNCTUATION = string.punctuation + "¡«»¿‘’“”„…" + _SENTENCE_TERMINATORS
_PREDICTION_SCHEMA = "struct<score: double, offending: array<struct<start: bigint, end: bigint, score: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model with a ``bias`` and log-odds ``weights`` per word or stem (written ``stem-``)."""

    bias: float
    weights: Mapping[str, float]

    def score(
        self,
        documents: DataFrame,
        *,
        sentence_cutoff: float = 0.3,
        text_column: str = "text",
    ) -> DataFrame:
        """Add ``score``, the probability that the document is toxic, and its ``offending`` sentences.

        ``offending`` lists, in order, the sentences that score at least ``sentence_cutoff``, each with its score and
        zero-based code point range ``[start, end)``. Null or empty text scores 0 and has no offending sentences.
        Rows are scored independently, so duplicates get the same result and no shuffle is needed.
        """
        df = pack_columns(documents, text=sanitize_utf8(text_column))
        df = with_kernel_column(
            df,
            "verdict",
            _PREDICTION_SCHEMA,
            lambda: self._kernel(sentence_cutoff),
            F.col("text"),
        )
        return unpack_columns(df.select("row", "verdict.*"), "score", "offending")

    def _kernel(self, cutoff: float) -> Kernel:
        vocabulary = pa.array(self.weights.keys(), pa.string())
        weights = pa.array(self.weights.values(), pa.float64())

        def predict(texts: pa.Array) -> pa.Array:
            bags = _Bags(texts)
            hazards = bags.hazards(
                self.bias,
                weights.take(pc.index_in(bags.features, vocabulary))
                .fill_null(0)
                .to_numpy(),
            )
            probs = -np.expm1(-hazards)
            is_offending = probs >= cutoff
            char_offsets = lengths_to_offsets(bags.lengths)
            ends = char_offsets[1:] - np.repeat(
                char_offsets[bags.sentence_offsets[:-1]], np.diff(bags.sentence_offsets)
            )
            columns = [
                (ends - bags.lengths)[is_offending],
                ends[is_offending],
                probs[is_offending],
            ]
            spans = pa.StructArray.from_arrays(columns, ["start", "end", "score"])
            offending = pa.ListArray.from_arrays(
                lengths_to_offsets(is_offending)[bags.sentence_offsets], spans
            )
            scores = np.abs(np.expm1(-segment_sums(hazards, bags.sentence_offsets)))
            return pa.StructArray.from_arrays(
                [scores, offending], ["score", "offending"]
            )

        return predict


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 10_000,
    max_bytes: int = 12 * 2**20,
    penalty: float = 2.0,
    iterations: int = 60,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks as toxic (1) or non-toxic (0).

    Training uses a deterministic random sample of at most ``max_documents`` untruncated texts and ``max_bytes`` in
    total. The sample is class-balanced as far as the data allows, then reweighted to the true class proportions.
    ``penalty`` sets the elastic-net regularization strength.

    Labels with a null id or value are ignored, and a document with conflicting labels counts as toxic. Texts that are
    null, empty or larger than ``max_bytes`` are skipped. Texts are deduplicated to avoid overfitting to incidental
    words in repeated documents. With no toxic examples, including on empty input, every score is near 0.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    valid_labels = labels.select(
        F.col(id_column).alias("id"),
        (F.col(label_column).cast("int") != 0).alias("toxic"),
    ).dropna()
    texts = documents.select(
        F.col(id_column).alias("id"), sanitize_utf8(text_column).alias("text")
    )
    sample = _sample_training_data(
        texts,
        valid_labels.groupBy("id").agg(F.max("toxic").alias("toxic")),
        max_documents,
        max_bytes,
    )
    toxic = sample["toxic"].to_numpy()
    if not toxic.any():
        return ToxicityModel(bias=-30.0, weights={})
    sample_weights = sample["class_size"].to_numpy() / np.where(
        toxic, toxic.sum(), (~toxic).sum()
    )
    bags = _Bags(sample["text"].combine_chunks())
    bias, weights = _fit_noisy_or(
        bags, toxic, sample_weights / sample_weights[toxic][0], penalty, iterations
    )
    return ToxicityModel(
        bias,
        dict(
            zip(
                to_list(bags.features.filter(weights > 0)),
                weights[weights > 0].tolist(),
            )
        ),
    )


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Draw a stratified sample within the limits, taking the lowest sampling keys (``lot``) in each class.

    Only the sampled texts are shuffled and collected.
    """
    texts = texts.withColumn("lot", deterministic_uniform(0, "text"))
    sizes = checkpoint(texts.select("id", "lot", F.octet_length("text").alias("bytes")))
    eligible, class_counts = checkpoint_with_metrics(
        salted_join(
            sizes.filter(F.col("bytes").between(1, max_bytes)),
            checkpoint(labels),
            ["id"],
        ),
        toxic=F.count_if("toxic"),
        harmless=F.count_if(~F.col("toxic")),
    )
    # Sampling keys are uniform, so this prefilter bounds the window input to about 2 * max_documents rows per class.
    eligible = eligible.withColumn(
        "class_size",
        F.when(F.col("toxic"), class_counts.toxic).otherwise(class_counts.harmless),
    )
    candidates = (
        eligible.filter(F.col("lot") * F.col("class_size") < 2 * max_documents)
        .drop("id")
        .distinct()
    )

    def budget_used(window: WindowSpec) -> Column:
        return F.greatest(
            F.row_number().over(window) / max_documents,
            F.sum("bytes").over(window) / max_bytes,
        )

    ranked = candidates.withColumn(
        "turn", budget_used(Window.partitionBy("toxic").orderBy("lot"))
    )
    within_budget = ranked.withColumn(
        "used", budget_used(Window.orderBy("turn", "toxic"))
    ).filter("used <= 1")
    sampled = texts.join(F.broadcast(within_budget), "lot")
    return (
        sampled.select("lot", "toxic", "class_size", "text")
        .distinct()
        .toArrow()
        .sort_by("lot")
    )


class _Bags:
    """Represents each text as a bag of sentences, and each sentence as a bag of features."""

    def __init__(self, texts: pa.Array):
        sentences = pa.array(
            map(SENTENCE_PATTERN.findall, to_list(texts)), pa.list_(pa.string())
        )
        self.sentence_offsets = sentences.offsets.to_numpy()
        self.lengths = pc.utf8_length(sentences.values).to_numpy()
        words, self._word_offsets = split_words(sentences.values)
        encoded = words.dictionary_encode()
        self._words = encoded.indices.to_numpy().astype(np.intp)
        normalized = pc.utf8_lower(pc.utf8_trim(encoded.dictionary, _PUNCTUATION))
        word_indices = [np.arange(len(normalized))]
        feature_names = [normalized]
        for length in STEM_LENGTHS:
            word_indices.append(
                np.flatnonzero(pc.utf8_length(normalized).to_numpy() >= length)
            )
            feature_names.append(
                pc.utf8_replace_slice(
                    normalized.take(word_indices[-1]), length, 2**31 - 1, "-"
                )
            )
        features = pa.concat_arrays(feature_names).dictionary_encode()
        self.features = features.dictionary
        self._owners = np.concatenate(word_indices)
        self._owned = features.indices.to_numpy().astype(np.intp)

    def hazards(self, bias: float, weights: np.ndarray) -> np.ndarray:
        """Return ``-log(1 - p)`` for each sentence's probability p. These terms are additive under noisy-OR."""
        word_weights = np.bincount(self._owners, weights[self._owned]).astype(float)
        return np.logaddexp(
            0, bias + segment_sums(word_weights[self._words], self._word_offsets)
        )

    def feature_sums(self, sentence_values: np.ndarray) -> np.ndarray:
        """Sum ``sentence_values`` over the occurrences of each feature."""
        word_sums = np.bincount(
            self._words, np.repeat(sentence_values, np.diff(self._word_offsets))
        )
        return np.bincount(self._owned, word_sums[self._owners])


def _fit_noisy_or(
    bags: _Bags, toxic: np.ndarray, counts: np.ndarray, penalty: float, iterations: int
) -> tuple[float, np.ndarray]:
    """Maximize the penalized noisy-OR likelihood with Rprop (Riedmiller and Braun, 1993).

    A weight's gradient is a positive term from toxic documents minus a negative term from non-toxic documents and the
    penalty. The update is their relative difference times a step size that grows while the sign is unchanged, which
    works for both rare and frequent words. ``counts`` holds the per-document sample weights.
    """
    num_sentences = np.diff(bags.sentence_offsets)
    penalties = (
        penalty / _compute_log_count_ratios(bags, np.repeat(toxic, num_sentences)) ** 4
    )
    # params[0] is the bias, initialized from the toxic documents per sentence. A 0.5 pseudocount keeps it finite.
    params = np.append(
        np.log(counts @ toxic / (counts @ num_sentences + 1)),
        np.zeros(len(bags.features)),
    )
    step_sizes = np.full(len(params), 0.1)
    prev_update = 0
    for _ in range(iterations):
        hazards = bags.hazards(params[0], params[1:])
        probs = -np.expm1(-hazards)
        inverse_odds = 1 / np.expm1(
            np.clip(segment_sums(hazards, bags.sentence_offsets), 1e-30, 50)
        )
        pos_terms, neg_terms = (
            probs * np.repeat(counts * factor, num_sentences)
            for factor in (toxic * inverse_odds, ~toxic)
        )
        pos_grad = np.append(pos_terms.sum() + 0.5, bags.feature_sums(pos_terms))
        neg_grad = np.append(
            neg_terms.sum(), bags.feature_sums(neg_terms) + penalties * (1 + params[1:])
        )
        update = (pos_grad - neg_grad) / (pos_grad + neg_grad)
        step_sizes = np.clip(
            step_sizes * np.where(update * prev_update >= 0, 1.2, 0.5), 0.01, 1
        )
        params = params + step_sizes * update
        prev_update = update
        params[1:] = np.maximum(params[1:], 0)
    return float(params[0]), params[1:]


def _compute_log_count_ratios(bags: _Bags, in_toxic_doc: np.ndarray) -> np.ndarray:
    """Return each feature's smoothed log-count ratio between toxic and non-toxic documents (Wang and Manning, 2012).

    Features with a high ratio are penalized less, so a toxic word gets a weight even if it only co-occurs with others.
    """
    expected = (
        bags.feature_sums(~in_toxic_doc)
        * in_toxic_doc.sum()
        / max((~in_toxic_doc).sum(), 1)
    )
    return np.maximum(
        np.log((bags.feature_sums(in_toxic_doc) + 1) / (expected + 1)), 0.01
    )
