"""Line-level quality classification with a linear-chain conditional random field (CRF).

Each line is labeled good or bad. Its emission score depends on its own surface features and those of adjacent lines,
and a transition score links it to the previous line's label. Forward-backward gives each line's marginal probability
of being good, and a document's quality is the mean of these probabilities, weighted by line length.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.arrays import (
    to_byte_buffer,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
    segment_sums,
)
from tablegate.llm.chains import forward_backward
from tablegate.llm.execution import select_keyed_texts, map_slices, apply_text_udf
from tablegate.llm.lines import Lines, first_occurrence_mask

_CHARACTER_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "spaces": b" \t\r",
}
FEATURES = (
    *_CHARACTER_CLASSES,
    *(
        "length",
        "word_length",
        "short_words",
        "distinct_words",
        "doubled_words",
        "ends_sentence",
        "repeats_line",
    ),
)
# Features of the current, previous and next lines, plus two flags for whether the previous and next lines exist.
_INPUT_DIM = 3 * len(FEATURES) + 2
# Training splits documents into chains of at most this many lines to bound the sample size.
_MAX_CHAIN_LINES = 32
# Confidence the per-line model must exceed to override the label a line inherits from its document.
_OVERRIDE_THRESHOLD = 0.95


def extract_line_features(lines: Lines) -> np.ndarray:
    """Return one feature row per line. The features are non-lexical, so they transfer across languages."""
    data, offsets = to_byte_buffer(lines.texts)
    words, n_bytes = lines.words, np.diff(offsets)
    n_words = np.maximum(words.counts, 1)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    line_word_keys = words.owners * len(words.distinct) + words.codes
    class_masks = [
        np.isin(np.arange(256), list(chars))[data]
        for chars in _CHARACTER_CLASSES.values()
    ]
    feature_columns = [
        *(segment_sums(mask, offsets) / np.maximum(n_bytes, 1) for mask in class_masks),
        np.log1p(n_bytes),
        np.log1p(words.totals(word_lengths) / n_words),
        words.totals(word_lengths <= 3) / n_words,
        segment_sums(first_occurrence_mask(line_word_keys), words.offsets) / n_words,
        segment_sums(np.diff(line_word_keys, prepend=-1) == 0, words.offsets) / n_words,
        np.asarray(pc.match_substring_regex(lines.texts, r"[.!?。][\"')]?\s*$")),
        lines.is_repeat,
    ]
    features = np.column_stack([*feature_columns, np.ones(len(n_bytes))]).astype(
        np.float32
    )
    return np.hstack(
        [features[:, :-1], lines.previous(features), lines.following(features)]
    )


@dataclass(frozen=True)
class LineModel:
    """Two-state CRF. ``weights`` and ``bias`` give the emission score of state 1 (good); state 0 (bad) scores 0."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def infer(
        self, inputs: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        emissions = inputs @ self.weights + self.bias
        return forward_backward(
            np.column_stack([np.zeros_like(emissions), emissions]),
            self.transitions,
            offsets,
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        lines = Lines(texts)
        good_probs = self.infer(extract_line_features(lines), lines.offsets)[0][
            :, 1
        ].clip(0, 1)
        lengths = pc.utf8_length(lines.texts).to_numpy() * (lines.words.counts > 0)
        score = segment_sums(good_probs * lengths, lines.offsets) / np.maximum(
            segment_sums(lengths, lines.offsets), 1
        )
        return struct_array(
            score=score.clip(0, 1),
            lines=list_array(good_probs.astype(np.float32), lines.offsets),
        )


def fit_crf(
    inputs: np.ndarray, labels: np.ndarray, offsets: np.ndarray, l2_penalty: float = 1.0
) -> LineModel:
    """Fit a CRF by maximizing the labels' conditional log-likelihood minus ``l2_penalty * ||params||^2 / 2``."""
    mean = inputs.mean(axis=0, dtype=np.float64)
    std = inputs.std(axis=0, dtype=np.float64) + 0.01
    scaled = (inputs - mean) / std
    non_start_indices = np.setdiff1d(np.arange(len(labels)), offsets)
    transition_counts = np.bincount(
        2 * labels[non_start_indices - 1] + labels[non_start_indices], minlength=4
    )
    observed = np.concatenate([labels @ scaled, [labels.sum()], transition_counts])

    def build_model(params: np.ndarray) -> LineModel:
        return LineModel(params[:-5], params[-5], params[-4:].reshape(2, 2))

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, transitions, log_partition = build_model(params).infer(
            scaled, offsets
        )
        expected = np.concatenate(
            [marginals[:, 1] @ scaled, [marginals[:, 1].sum()], transitions.ravel()]
        )
        loss = (
            log_partition.sum() - params @ observed + l2_penalty * params @ params / 2
        )
        return loss, expected - observed + l2_penalty * params

    fitted = build_model(_minimise(compute_loss, np.zeros(len(observed))))
    return LineModel(
        fitted.weights / std,
        fitted.bias - fitted.weights @ (mean / std),
        fitted.transitions,
    )


def _minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 150,
) -> np.ndarray:
    """Run BFGS with backtracking line search. ``loss_fn`` must be strictly convex and return (loss, gradient)."""
    loss, gradient = loss_fn(params)
    identity = np.eye(len(params))
    inv_hessian = identity / max(np.linalg.norm(gradient), 1)
    for _ in range(max_iter):
        step = -inv_hessian @ gradient
        if -gradient @ step < 1e-6:
            break
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        grad_delta = trial[1] - gradient
        correction = identity - np.outer(step, grad_delta) / (grad_delta @ step)
        inv_hessian = correction @ inv_hessian @ correction.T + np.outer(step, step) / (
            grad_delta @ step
        )
        params, (loss, gradient) = params + step, trial
    return params


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_size: int = 5000,
    seed: int = 0,
) -> LineModel:
    """Fit on at most ``sample_size`` chains of up to 32 lines, sampled from at most that many labeled documents.

    ``labels`` has ``doc_id`` and ``label_col`` (1 for good, 0 for bad). Nulls are ignored, and multiple labels for an
    id are resolved by majority vote, with ties counting as good. Lines inherit their document's label unless a
    per-line model fitted on those labels confidently disagrees, which lets the CRF learn about good lines in bad
    documents. With no labeled text, the model predicts 0.5 for every line.
    """
    labels_by_doc = (
        labels.select("doc_id", F.col(label_col).cast("double").alias("good"))
        .dropna()
        .groupBy("doc_id")
    )
    majority_labels = labels_by_doc.agg(
        (F.avg("good") >= 0.5).cast("int").alias("good")
    )
    sampled_labels = majority_labels.orderBy(
        F.xxhash64("doc_id", F.lit(seed)), "doc_id"
    ).limit(sample_size)
    texts = (
        select_keyed_texts(docs)
        .select("key.*", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
    )

    def split_into_chains(batch: pa.RecordBatch) -> dict:
        lines = Lines(batch["text"])
        n_chains = -(-np.diff(lines.offsets) // _MAX_CHAIN_LINES)
        doc_indices = np.repeat(np.arange(len(batch)), n_chains)
        chain_indices = concat_ranges(np.zeros_like(n_chains), n_chains)
        offsets = np.append(
            lines.offsets[doc_indices] + chain_indices * _MAX_CHAIN_LINES,
            lines.offsets[-1],
        )
        doc_columns = {
            name: batch[name].take(doc_indices)
            for name in ("doc_id", "content", "good")
        }
        return doc_columns | {
            "part": chain_indices,
            "inputs": list_array(
                extract_line_features(lines).ravel(), offsets * _INPUT_DIM
            ),
        }

    chains = map_slices(
        texts,
        split_into_chains,
        "doc_id long, content long, part int, good int, inputs array<float>",
    )
    sample = (
        chains.orderBy(F.xxhash64("doc_id", "content", "part", F.lit(seed)))
        .limit(sample_size)
        .toArrow()
    )
    if not len(sample):
        return LineModel(np.zeros(_INPUT_DIM), 0.0, np.zeros((2, 2)))
    lengths = pc.list_value_length(sample["inputs"]).to_numpy() // _INPUT_DIM
    inputs = pc.list_flatten(sample["inputs"]).to_numpy().reshape(-1, _INPUT_DIM)
    weak_labels = np.repeat(sample["good"].to_numpy(), lengths)
    per_line_offsets = np.arange(len(inputs) + 1)
    line_probs = fit_crf(inputs, weak_labels, per_line_offsets).infer(
        inputs, per_line_offsets
    )[0]
    refined_labels = np.where(
        line_probs.max(axis=1) > _OVERRIDE_THRESHOLD,
        line_probs.argmax(axis=1),
        weak_labels,
    )
    return fit_crf(inputs, refined_labels, lengths_to_offsets(lengths))


def with_line_quality(
    docs: DataFrame, model: LineModel, into: str = "quality"
) -> DataFrame:
    """Add a struct column with the document's ``score`` and each line's probability of being good (``lines``).

    The result depends only on the full text and needs no shuffle. Blank lines have zero weight, and a text that is
    null or has no words scores 0.
    """
    return docs.withColumn(
        into,
        apply_text_udf(model.predict, "struct<score: double, lines: array<float>>"),
    )
