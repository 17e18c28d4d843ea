"""Score document quality with a linear-chain conditional random field (CRF) over lines.

Each non-blank line is labelled good or bad. Its emission score comes from its own shape features
and those of the previous and next lines, and transition weights couple adjacent labels. A
document's score is the length-weighted mean of its lines' marginal probabilities of being good.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, posexplode, xxhash64

from plotseek.llm.arrays import Words, lengths_to_offsets, find_run_offsets
from plotseek.llm.frames import Columns, map_texts, with_struct_fields
from plotseek.llm.optimizer import minimize, sigmoid
from plotseek.operators.scaling import Lookup

_PROSE_MARKS = ".,;:'\"()-"
_BYTE_CLASSES = [
    bytes(chr(byte) in chars for byte in range(256))
    for chars in (
        string.ascii_uppercase,
        string.digits,
        _PROSE_MARKS,
        set(string.punctuation) - set(_PROSE_MARKS),
    )
]
# Three features per byte class: its fraction of the line, and flags for the first and last byte.
_OWN_FEATURES = 3 * len(_BYTE_CLASSES) + 7
_FEATURES = 3 * _OWN_FEATURES
_TRAINING_CHAIN_LINES = 32


@dataclass(frozen=True)
class LineModel:
    """CRF feature weights (log-odds of a good line) and label transition scores (0 bad, 1 good)."""

    weights: np.ndarray
    transitions: np.ndarray

    def score(self, texts: list[bytes]) -> Columns:
        """Return each text's quality score and its per-line marginal probabilities."""
        features, lengths, offsets = _extract_line_features(texts)
        emissions = np.einsum("lf,f->l", features, self.weights)
        forward, backward = forward_backward(emissions, self.transitions, offsets)
        marginals = sigmoid(forward + emissions + backward)
        doc_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        totals = np.bincount(doc_indices, lengths, len(texts))
        scores = np.bincount(doc_indices, lengths * marginals, len(texts)) / np.maximum(
            totals, 1
        )
        return {
            "score": scores,
            "line_scores": pa.ListArray.from_arrays(offsets, marginals),
        }


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_lines: int = 100_000,
) -> LineModel:
    """Train the CRF on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality), where 1 is good.

    The sample is the ``max_documents`` labelled documents with the smallest id hashes, capped at
    ``max_lines`` lines in total. Each line inherits its document's label. Training sequences cross
    document boundaries, since the model would otherwise never see a label change.

    Labels other than 0 and 1, null ids and ids with conflicting labels are dropped, and rows are
    deduplicated. If there are no labelled lines, the model scores every line 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    label_lookup = Lookup.measured(valid_labels.orderBy(sort_keys).limit(max_documents))
    texts = label_lookup.join_to(
        docs.select("doc_id", "text"), ["doc_id"], "text"
    ).distinct()
    lines = map_texts(_line_features, "lines array<array<float>>", col("text"))["lines"]
    version = xxhash64("text").alias("version")
    rows = texts.select(
        "doc_id", version, "quality", posexplode(lines).alias("line", "features")
    )
    table = rows.orderBy(*sort_keys, "version", "line").limit(max_lines).toArrow()
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, _FEATURES)
    )
    return _fit_crf(features, table["quality"].to_numpy().astype(np.int64))


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``line_scores``, one for each non-blank line of ``text``.

    Each row is scored on its full text alone, so ids may be null or duplicated and identical texts
    score the same. Null, empty and blank texts have no lines and score 0. Empty input returns no
    rows.
    """
    schema = "score double, line_scores array<double>"
    return with_struct_fields(docs, map_texts(model.score, schema, col("text")))


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the forward and backward messages for each line, as log-odds.

    With two labels, each message is a scalar. Each step is vectorized across all the sequences
    delimited by ``offsets``.
    """

    def propagate(log_odds: np.ndarray, scores: np.ndarray) -> np.ndarray:
        good_score = np.logaddexp(scores[0, 1], log_odds + scores[1, 1])
        return good_score - np.logaddexp(scores[0, 0], log_odds + scores[1, 0])

    forward = np.zeros(len(emissions))
    backward = np.zeros(len(emissions))
    first_idx = offsets[:-1]
    last_idx = offsets[1:] - 1
    for step in range((last_idx - first_idx).max(initial=0)):
        is_active = last_idx - first_idx > step
        first_idx = first_idx[is_active]
        last_idx = last_idx[is_active]
        fwd_idx = first_idx + step
        bwd_idx = last_idx - step
        forward[fwd_idx + 1] = propagate(
            forward[fwd_idx] + emissions[fwd_idx], transitions
        )
        backward[bwd_idx - 1] = propagate(
            backward[bwd_idx] + emissions[bwd_idx], transitions.T
        )
    return forward, backward


def _fit_crf(features: np.ndarray, labels: np.ndarray) -> LineModel:
    """Maximize the conditional likelihood of the label sequences under a standard normal prior."""
    weights = np.zeros(_FEATURES)
    transitions = np.zeros((2, 2))
    offsets = find_run_offsets(np.arange(len(labels)) // _TRAINING_CHAIN_LINES)
    next_idx = np.flatnonzero(np.arange(len(labels)) % _TRAINING_CHAIN_LINES)
    observed_counts = np.bincount(
        2 * labels[next_idx - 1] + labels[next_idx], minlength=4
    )

    def compute_gradients() -> list[np.ndarray]:
        emissions = features @ weights.astype(np.float32)
        forward, backward = forward_backward(emissions, transitions, offsets)
        errors = sigmoid(forward + emissions + backward) - labels
        left = sigmoid(forward + emissions)[next_idx - 1]
        right = sigmoid(emissions + backward)[next_idx]
        pair_potentials = np.array([1 - left, left])[:, None] * np.array(
            [1 - right, right]
        )
        pair_potentials *= np.exp(transitions)[:, :, None]
        expected_counts = (pair_potentials / pair_potentials.sum(axis=(0, 1))).sum(
            axis=2
        )
        return [
            errors.astype(np.float32) @ features + weights,
            expected_counts - observed_counts.reshape(2, 2) + transitions,
        ]

    minimize([weights, transitions], compute_gradients, steps=200, rate=0.3)
    return LineModel(weights, transitions)


def _line_features(texts: list[bytes]) -> Columns:
    features, _, offsets = _extract_line_features(texts)
    rows = pa.ListArray.from_arrays(
        _FEATURES * np.arange(len(features) + 1), features.ravel()
    )
    return {"lines": pa.ListArray.from_arrays(offsets, rows)}


def _extract_line_features(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return line features (current, previous, next), line lengths and per-text line offsets."""
    lines_by_doc = [
        list(filter(None, map(bytes.strip, text.split(b"\n")))) for text in texts
    ]
    lines = [line for doc_lines in lines_by_doc for line in doc_lines]
    offsets = lengths_to_offsets([len(doc_lines) for doc_lines in lines_by_doc])
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    first_seen: dict[tuple, int] = {}
    indexed_keys = enumerate(zip(doc_indices.tolist(), lines))
    is_duplicate = [
        first_seen.setdefault(key, index) < index for index, key in indexed_keys
    ]
    lengths = np.array([len(line) for line in lines], np.int64)
    current = np.column_stack(
        [*_compute_shape_features(Words(lines), lengths), is_duplicate]
    ).astype(np.float32)
    previous = np.zeros_like(current)
    following = np.zeros_like(current)
    is_same_doc = (doc_indices[1:] == doc_indices[:-1])[:, None]
    previous[1:], following[:-1] = current[:-1] * is_same_doc, current[1:] * is_same_doc
    return np.hstack([current, previous, following]), lengths, offsets


def _compute_shape_features(words: Words, lengths: np.ndarray) -> list[np.ndarray]:
    """Compute features that distinguish prose from lists, all-caps text, symbols and repetition.

    Values are scaled to roughly [0, 1].
    """
    first_word_idx = words.bounds[:-1]
    counts = words.counts
    starts = words.starts[first_word_idx]
    features = []
    for byte_class in _BYTE_CLASSES:
        mask = np.frombuffer(words.data.translate(byte_class), bool)
        class_counts = np.diff(
            np.flatnonzero(mask).searchsorted(np.append(starts, len(mask)))
        )
        features += [
            np.sqrt(class_counts / lengths),
            mask[starts],
            mask[starts + lengths - 1],
        ]
    line_idx = np.repeat(np.arange(len(counts)), counts)
    word_keys = line_idx.astype(np.uint64) << 32 | words.hashes >> 32
    for keys in (word_keys, np.sort(word_keys)):
        repeat_counts = np.bincount(
            line_idx[1:][keys[1:] == keys[:-1]], minlength=len(counts)
        )
        features.append(repeat_counts / counts)
    log_lens = [
        np.log(np.minimum(lengths, 4096)) / 8,
        np.log(np.minimum(lengths / counts, 64)) / 4,
    ]
    return [*features, *log_lens, 1 / counts, np.ones(len(counts))]
