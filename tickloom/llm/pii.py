"""Weakly supervised PII detection that needs no hand-labelled text.

1. Regex patterns generate candidate spans. Regex, gazetteer and context labelers each vote yes, no or abstain.
2. Spark counts each combination of votes across the corpus. From that small aggregate,
   expectation-maximisation (EM) estimates each labeler's reliability (Dawid and Skene, 1979).
3. The reliabilities convert votes to soft labels for training a logistic classifier. Its features also include
   the span's shape and context words, so it can learn signals that no labeler covers.

Base spans are always reported. The classifier decides which other candidates to include.
"""

import re
import zlib
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    count,
    inline,
    transform,
    xxhash64,
)

from tickloom.llm.pii_labelers import KINDS, LABELERS, NO, YES, Candidate, candidates
from tickloom.llm.tasks import with_text_results
from tickloom.session import materialize

TRAINING_SPANS_PER_KIND = 1000
MIN_PROBABILITY = 0.5

_NUM_FEATURES = 1 << 16
_SPANS_TYPE = "array<struct<kind string, start int, end int, is_base boolean, probability double>>"

# Priors: a span with no votes is unlikely to be PII, and labelers are usually correct.
# The reliability prior acts as a few pseudo-votes, so a tiny corpus cannot override it.
_PRIOR_LOG_ODDS = -1.0
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.9, 10
_EM_ROUNDS = 100
_DESCENT_STEPS = 300
_PENALTY = 1.0


@dataclass(frozen=True)
class PiiModel:
    """Each labeler's accuracy when it does not abstain, plus classifier weights for votes and hashed features."""

    reliabilities: dict[str, float]
    vote_weights: np.ndarray
    feature_weights: np.ndarray

    def probability(self, candidate: Candidate) -> float:
        """Return the predicted probability that a candidate span is PII."""
        score = (
            self.vote_weights @ _get_labeler_votes(candidate)
            + self.feature_weights[_extract_features(candidate)].sum()
        )
        return float(_sigmoid(_PRIOR_LOG_ODDS + score))


def train_pii_model(
    docs: DataFrame, spans_per_kind: int = TRAINING_SPANS_PER_KIND
) -> PiiModel:
    """Estimate labeler reliabilities from all spans in the full `text` of every row, then fit the classifier.

    The classifier trains on at most `spans_per_kind` distinct spans per kind, sampled by hash. If the
    corpus has no spans, all labelers get the same reliability.
    """
    schema = (
        "spans array<struct<kind string, votes array<tinyint>, features array<int>>>"
    )
    featurized = with_text_results(
        docs.select("text"), _featurize_texts, schema
    ).select(inline("spans"))
    spans = materialize(featurized.groupBy("kind", "votes", "features").count())
    # Safe to collect: at most 3 ** len(LABELERS) rows.
    vote_counts = sorted(
        spans.groupBy("votes").agg(F.sum("count").alias("count")).collect()
    )
    reliabilities = estimate_reliabilities(
        _build_vote_matrix(vote_counts), np.array([row["count"] for row in vote_counts])
    )

    sample = sample_training_spans(spans, spans_per_kind)
    weights = _fit_classifier(
        _build_vote_matrix(sample),
        [row.features for row in sample],
        _logit(reliabilities),
    )
    return PiiModel(dict(zip(LABELERS, reliabilities.tolist())), *weights)


def find_pii(
    docs: DataFrame, model: PiiModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add a `pii` column of spans in the full `text`, with `kind`, `start`, `end`, `is_base` and `probability`.

    Spans are sorted by kind and start, with offsets in code points. Base spans of different kinds may
    overlap. Other spans never overlap; conflicts are resolved by highest probability, then earliest start. Null or
    empty text yields no spans. Rows are processed independently, and an existing `pii` column is replaced.
    """

    def detect_batch(texts: pa.Array) -> dict:
        return {
            "pii": [
                _detect_spans(model, min_probability, text)
                for text in texts.to_pylist()
            ]
        }

    return with_text_results(docs, detect_batch, f"pii {_SPANS_TYPE}")


def redact(
    docs: DataFrame, model: PiiModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Replace each `find_pii` span with a placeholder for its kind, such as `[EMAIL]`. Null text becomes empty."""
    return with_text_results(
        docs, partial(_redact_texts, model, min_probability), "text string"
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    texts = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(texts, ",")


def sample_training_spans(spans: DataFrame, per_kind: int) -> list[Row]:
    """Sample up to `per_kind` rows per kind, by lowest hash, from distinct (`kind`, `votes`, `features`) rows.

    A hash threshold based on each kind's count keeps about twice the target, plus a margin for small samples.
    This avoids sorting a whole kind in one task and keeps the collected size independent of corpus size.
    """
    # Small enough to broadcast: one row per entry in `KINDS`.
    kind_counts = broadcast(spans.groupBy("kind").agg(count("*").alias("size")))
    hashed = spans.select(
        "kind", xxhash64("votes", "features").alias("draw"), "votes", "features"
    ).join(kind_counts, "kind")
    oversampled = hashed.filter(
        col("draw") / 2.0**64 + 0.5 <= (2 * per_kind + 50) / col("size")
    )
    by_kind = groupby(sorted(oversampled.collect()), lambda row: row.kind)
    return [row for _, rows in by_kind for row in islice(rows, per_kind)]


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by EM from distinct vote rows and their counts, with a floor of 0.5."""
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_EM_ROUNDS):
        # Use a uniform class prior for spans with votes. Otherwise a labeler would be penalized for being the only voter.
        pii_probs = _sigmoid(votes @ _logit(reliabilities))[:, None]
        expected_correct = counts @ (
            (votes == YES) * pii_probs + (votes == NO) * (1 - pii_probs)
        )
        reliabilities = (expected_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            counts @ np.abs(votes) + _PRIOR_VOTES
        )
        reliabilities = reliabilities.clip(0.5, 0.999)
    return reliabilities


def _fit_classifier(
    votes: np.ndarray, features: list[list[int]], prior_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit logistic regression to the soft labels by gradient descent, with step sizes adapted to feature frequency.

    Each span is duplicated with its votes masked, so the shape and context features must also predict
    the label. The L2 penalty shrinks vote weights toward `prior_weights` and all other weights toward zero.
    """
    labels = np.tile(_sigmoid(_PRIOR_LOG_ODDS + votes @ prior_weights), 2)
    votes, features = np.concatenate([votes, np.zeros_like(votes)]), features * 2
    sizes = np.array([len(row) for row in features], np.int64)
    rows = np.arange(len(features)).repeat(sizes)
    feature_ids, columns = np.unique(
        np.array([feature for row in features for feature in row], np.int64),
        return_inverse=True,
    )
    curvature = (sizes + np.abs(votes).sum(axis=1)) / 4
    vote_step_sizes = 1 / (curvature @ np.abs(votes) + _PENALTY)
    step_sizes = 1 / (np.bincount(columns, curvature[rows]) + _PENALTY)
    vote_weights = prior_weights.copy()
    weights = np.zeros(len(feature_ids))
    for _ in range(_DESCENT_STEPS):
        scores = votes @ vote_weights + np.bincount(rows, weights[columns], len(labels))
        errors = _sigmoid(_PRIOR_LOG_ODDS + scores) - labels
        vote_weights -= vote_step_sizes * (
            errors @ votes + _PENALTY * (vote_weights - prior_weights)
        )
        weights -= step_sizes * (
            np.bincount(columns, errors[rows]) + _PENALTY * weights
        )
    return vote_weights, np.bincount(feature_ids, weights, _NUM_FEATURES)


def _detect_spans(model: PiiModel, min_probability: float, text: str) -> list[dict]:
    scored = [
        (candidate, model.probability(candidate)) for candidate in candidates(text)
    ]
    scored.sort(key=lambda entry: (-entry[1], entry[0].span.start))
    accepted, covered = [], bytearray(len(text))
    for candidate, probability in scored:
        _, start, end = candidate.span
        if (
            candidate.is_base
            or probability >= min_probability
            and covered.find(1, start, end) < 0
        ):
            covered[start:end] = b"\1" * (end - start)
            accepted.append(
                {
                    **candidate.span._asdict(),
                    "is_base": candidate.is_base,
                    "probability": probability,
                }
            )
    return sorted(accepted, key=lambda span: (KINDS.index(span["kind"]), span["start"]))


def _redact_texts(model: PiiModel, min_probability: float, texts: pa.Array) -> dict:
    redacted = []
    for text in texts.to_pylist():
        parts, offset = [], 0
        for span in sorted(
            _detect_spans(model, min_probability, text), key=lambda span: span["start"]
        ):
            if span["start"] >= offset:
                parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
            offset = max(offset, span["end"])
        redacted.append("".join(parts) + text[offset:])
    return {"text": redacted}


def _featurize_texts(texts: pa.Array) -> dict:
    candidate_groups = map(candidates, texts.to_pylist())
    return {
        "spans": [
            [(c.span.kind, _get_labeler_votes(c), _extract_features(c)) for c in group]
            for group in candidate_groups
        ]
    }


def _get_labeler_votes(candidate: Candidate) -> list[int]:
    return [labeler(candidate) for labeler in LABELERS.values()]


def _extract_features(candidate: Candidate) -> list[int]:
    """Return hashed features for a span's shape, length and context words, each crossed with its kind."""
    shape = re.sub(r"[^\W0-9]+", "a", re.sub("[0-9]+", "9", candidate.text))
    names = [f"shape {shape}", f"length {len(candidate.text)}"]
    names += [f"before {word}" for word in candidate.before] + [
        f"after {word}" for word in candidate.after
    ]
    return [
        zlib.crc32(f"{candidate.span.kind} {name}".encode()) % _NUM_FEATURES
        for name in names
    ]


def _build_vote_matrix(rows: list) -> np.ndarray:
    return np.array([row.votes for row in rows], float).reshape(-1, len(LABELERS))


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
