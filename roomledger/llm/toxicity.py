"""A positive-unlabelled (PU) toxicity classifier, trained on confirmed toxic examples without any clean ones.

The corpus is modelled as a mixture of toxic and clean text, weighted by a class prior. The loss on clean text can
therefore be estimated as the corpus loss minus the prior times the loss on the positive examples. The estimate is
constrained to be non-negative, since going below zero would only reward memorizing the positives (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The features are *cues*: terms that are significantly more frequent in the positive examples than in the corpus.
They are not normalized by length, so a long text does not dilute an insult. The corpus is hash-partitioned into
shards, a NumPy classifier is trained on each, and their weights are averaged.

A group of exact or near duplicates counts as one text in the examples, the corpus and the prior, so duplication
doesn't bias the model. In the corpus, that weight is split evenly across the rows of the group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.llm.arrays import chunk_slices, flatten_lists
from roomledger.llm.simhash import find_near_duplicate_groups
from roomledger.llm.terms import extract_terms
from roomledger.llm.training import THRESHOLD, Adam, sample_by_id, sigmoid
from roomledger.llm.words import prepare_udf_text
from roomledger.operators.joins import skew_safe_join
from roomledger.sources.scratch import checkpoint_to_parquet

# Minimum log-likelihood ratio for a cue's overrepresentation in the positive examples. Rarely reached by chance.
MIN_CUE_EVIDENCE = 5.0
# One word may share a prefix with an insult by chance, so a cue counts once per distinct word, up to this limit.
MAX_CUE_FORMS = 3
MAX_EXAMPLES = 5_000
SHARD_DOCUMENTS = 200_000
# Fallback class prior. It is below the threshold, so no text is rejected without a cue.
DEFAULT_PRIOR = 0.25

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.2
# L1 and L2 regularization favour a few general cues over one cue per example.
# The L1 penalty applies in full at MIN_CUE_EVIDENCE and decreases as the evidence for a cue increases.
_L1_PENALTY = 2e-4
_L2_PENALTY = 5e-5


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model fitted with class ``prior``. A text's logit is ``bias`` plus the ``weights`` of its ``cues``."""

    cues: list[str]
    weights: np.ndarray
    bias: float
    prior: float


def estimate_class_prior(labels: DataFrame) -> float | None:
    """Estimate the toxic fraction from the mean binary ``label`` per ``group``, smoothed towards ``DEFAULT_PRIOR``.

    Return None if no row is labelled clean, since positive examples alone don't indicate prevalence.
    """
    groups = (
        labels.where("label IN (0, 1)")
        .groupBy("group")
        .agg(F.avg("label").alias("share"))
    )
    ((toxic, clean),) = groups.select(
        _deterministic_sum(F.col("share")), _deterministic_sum(1 - F.col("share"))
    ).collect()
    return (toxic + DEFAULT_PRIOR) / (toxic + clean + 1) if clean else None


def fit_toxicity(
    documents: DataFrame,
    positive_ids: DataFrame,
    prior: float | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on the ``text`` of all ``documents``, labelling those with a ``doc_id`` in ``positive_ids`` toxic.

    ``prior`` is the toxic fraction of the deduplicated texts, and is estimated from the cues if omitted. Up to
    ``max_examples`` positive texts are sampled, one per duplicate group, and their cues are sent to every task.
    If there are too few examples to select a cue, every text scores the prior, capped at ``DEFAULT_PRIOR``.
    """
    return _fit(
        documents,
        positive_ids.select("doc_id", F.lit(1).alias("label")),
        prior,
        max_examples,
    )


def fit_excluding_holdout(
    documents: DataFrame, labels: DataFrame, held_out: Column
) -> ToxicityModel:
    """Fit as in ``fit_toxicity``, excluding ``held_out`` rows. A ``label`` of 0 is only used to estimate the prior."""
    return _fit(
        documents.where(~held_out),
        labels.where(~held_out).select("doc_id", "label"),
        None,
        MAX_EXAMPLES,
    )


def _fit(
    documents: DataFrame, labels: DataFrame, prior: float | None, max_examples: int
) -> ToxicityModel:
    texts = documents.select(
        "doc_id", prepare_udf_text("text").alias("text")
    ).withColumn("content", F.xxhash64("text"))
    group_members = _find_duplicate_groups(texts)
    labelled = skew_safe_join(group_members, labels.distinct(), "doc_id")
    duplicate_weights = _compute_duplicate_weights(group_members)
    examples, prior = _sample_positive_examples(
        texts, labelled.where("label = 1"), max_examples
    ), prior or estimate_class_prior(labelled)
    ((n_documents, n_groups),) = group_members.select(
        F.count("*"), F.count_distinct("group")
    ).collect()
    if not len(
        cue_stats := _cues(_with_weights(texts, duplicate_weights), examples, n_groups)
    ):
        capped_prior = min(prior or DEFAULT_PRIOR, DEFAULT_PRIOR)
        return ToxicityModel(
            [], np.zeros(0), log(capped_prior / (1 - capped_prior)), capped_prior
        )
    cues, evidence, prior = (
        cue_stats["term"].to_pylist(),
        cue_stats["evidence"].to_numpy(),
        prior or _estimate_prior_from_cues(cue_stats),
    )
    cue_indices = _extract_cues("text", cues).alias("cues")
    positives = examples.select(cue_indices).groupBy("cues").count().toArrow()

    def train_shard(unlabelled: pa.Table) -> pa.Table:
        weights = _train_classifier(
            _TrainingExamples(positives), _TrainingExamples(unlabelled), evidence, prior
        )
        return pa.table({"place": np.arange(len(weights)), "weight": weights})

    shard = F.pmod(
        F.xxhash64("doc_id", "text"), ceil(n_documents / SHARD_DOCUMENTS)
    ).alias("shard")
    weighted_rows = _with_weights(
        texts.select(shard, cue_indices, "content"), duplicate_weights
    )
    pattern_counts = weighted_rows.groupBy("shard", "cues").agg(
        _deterministic_sum(F.col("weight")).alias("count")
    )
    shard_weights = pattern_counts.groupBy("shard").applyInArrow(
        train_shard, "place BIGINT, weight DOUBLE"
    )
    # Aggregate as decimals so the result doesn't depend on summation order.
    mean_weights = shard_weights.groupBy("place").agg(
        F.avg(F.col("weight").cast("decimal(18, 9)")).cast("double")
    )
    *weights, bias = (weight for _, weight in sorted(mean_weights.collect()))
    return ToxicityModel(cues, np.array(weights), bias, prior)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that the full text is toxic. Null or empty text scores like any text without cues."""
    vocabulary = pa.array(model.cues, pa.string())

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(texts):
                _, cue_indices = extract_terms(texts[chunk], vocabulary, MAX_CUE_FORMS)
                weights = model.weights[cue_indices.flatten().to_numpy()]
                yield pa.array(
                    sigmoid(
                        model.bias
                        + np.bincount(
                            cue_indices.value_parent_indices(),
                            weights,
                            len(cue_indices),
                        )
                    )
                )

    return score(prepare_udf_text(text))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows whose ``text`` scores below the threshold, preserving all columns."""
    return documents.where(toxicity_score("text", model) < THRESHOLD)


class _TrainingExamples:
    """The distinct ``cues`` lists in a set of texts, each weighted by its share of the total ``count``."""

    def __init__(self, pattern_counts: pa.Table) -> None:
        # Sort the rows so a retried task computes identical floating-point sums.
        cue_lists = pattern_counts["cues"].to_numpy()
        pattern_counts = pattern_counts.take(
            sorted(range(len(cue_lists)), key=lambda i: cue_lists[i].tobytes())
        )
        self._cues, offsets = flatten_lists(pattern_counts["cues"])
        self._rows = np.arange(len(pattern_counts)).repeat(np.diff(offsets))
        self.shares = pattern_counts["count"].to_numpy() / np.sum(
            pattern_counts["count"]
        )

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return weights[-1] + np.bincount(
            self._rows, weights[self._cues], len(self.shares)
        )

    def gradient(self, logit_gradients: np.ndarray, n_cues: int) -> np.ndarray:
        """Return the gradient of the mean loss, given the loss derivatives with respect to the logits."""
        weighted = self.shares * logit_gradients
        return np.append(
            np.bincount(self._cues, weighted[self._rows], n_cues), weighted.sum()
        )


def _train_classifier(
    positives: _TrainingExamples,
    unlabelled: _TrainingExamples,
    evidence: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Minimize the non-negative risk under the sigmoid loss. Return the weights, with the bias as the last element."""
    n_cues = len(evidence)
    l1_penalties = _L1_PENALTY * MIN_CUE_EVIDENCE / evidence
    weights = np.append(np.zeros(n_cues), log(prior / (1 - prior)))
    optimizer = Adam(weights)
    for step in range(_TRAINING_STEPS):
        positive_scores = sigmoid(positives.logits(weights))
        unlabelled_scores = sigmoid(unlabelled.logits(weights))
        clean_risk = unlabelled.shares @ unlabelled_scores - prior * (
            positives.shares @ positive_scores
        )
        positive_gradient = prior * positives.gradient(
            positive_scores * (1 - positive_scores), n_cues
        )
        clean_gradient = (
            unlabelled.gradient(unlabelled_scores * (1 - unlabelled_scores), n_cues)
            - positive_gradient
        )
        # A clean risk below zero indicates overfitting, so do gradient ascent on it instead of descent on the total.
        gradient = (
            clean_gradient - positive_gradient if clean_risk >= 0 else -clean_gradient
        )
        gradient[:-1] += l1_penalties + _L2_PENALTY * weights[:-1]
        optimizer.step(gradient, _LEARNING_RATE * (1 - step / _TRAINING_STEPS))
        # Keep cue weights non-negative, or any text could evade the filter by adding a negatively weighted word.
        weights[:-1].clip(min=0, out=weights[:-1])
    return weights


def _find_duplicate_groups(texts: DataFrame) -> DataFrame:
    """Return each row's ``content`` hash, ``doc_id`` and the ``group`` it shares with its exact and near duplicates."""
    grouped = find_near_duplicate_groups(
        texts.select(F.struct("content", "doc_id").alias("doc_id"), "text")
    )
    return checkpoint_to_parquet(
        grouped.select("doc_id.*", F.col("component_id.content").alias("group"))
    )


def _compute_duplicate_weights(group_members: DataFrame) -> DataFrame:
    """Return a ``weight`` of 1 / group size for each ``content`` hash whose group has more than one row."""
    group_sizes = checkpoint_to_parquet(
        group_members.groupBy("group").count().where("count > 1")
    )
    duplicates = skew_safe_join(
        group_members.select("content", "group").distinct(), group_sizes, "group"
    )
    return checkpoint_to_parquet(
        duplicates.select("content", (1 / F.col("count")).alias("weight"))
    )


def _with_weights(rows: DataFrame, copies: DataFrame) -> DataFrame:
    return skew_safe_join(rows, copies, "content", "left").fillna({"weight": 1.0})


def _deterministic_sum(weights: Column) -> Column:
    """Sum as decimals so the result doesn't depend on row order."""
    return F.sum(weights.cast("decimal(28, 15)")).cast("double")


def _sample_positive_examples(
    texts: DataFrame, positives: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` positive texts, one per group so duplicates don't inflate term frequencies."""
    representatives = (
        positives.groupBy("group")
        .agg(F.min(F.struct("doc_id", "content")).alias("first"))
        .select("first.*")
    )
    sampled = F.broadcast(sample_by_id(representatives, max_examples))
    return checkpoint_to_parquet(
        texts.join(sampled, ["doc_id", "content"]).select("text").distinct()
    )


def _extract_cues(text: str, cues: list[str]) -> Column:
    vocabulary = pa.array(cues, pa.string())

    @F.arrow_udf("array<int>")
    def extract_cue_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            extract_terms(texts[chunk], vocabulary, MAX_CUE_FORMS)[1]
            for texts in batches
            for chunk in chunk_slices(texts)
        )

    return extract_cue_indices(text)


def _compute_document_frequencies(texts: DataFrame) -> DataFrame:
    """Return each ``term`` with its document frequency in column ``texts``, weighting each text by its ``weight``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                vocabulary, terms = extract_terms(batch["text"][chunk])
                weights = batch["weight"][chunk].take(terms.value_parent_indices())
                counts = np.bincount(terms.flatten(), weights, len(vocabulary)).astype(
                    float
                )
                yield pa.record_batch([vocabulary, counts], ["term", "texts"]).filter(
                    counts > 0
                )

    partial_counts = texts.select("text", "weight").mapInArrow(
        count_terms, "term STRING, texts DOUBLE"
    )
    # Round away floating-point differences caused by batch boundaries.
    return partial_counts.groupBy("term").agg(F.round(F.sum("texts"), 6).alias("texts"))


def _cues(texts: DataFrame, examples: DataFrame, n_groups: int) -> pa.Table:
    """Select each ``term`` found in far more ``examples`` than ``expected`` from the corpus, with its ``evidence``."""
    candidates = _compute_document_frequencies(
        examples.withColumn("weight", F.lit(1.0))
    ).where("texts > 1")
    frequencies = candidates.withColumnRenamed("texts", "examples").join(
        _compute_document_frequencies(texts), "term"
    )
    observed = F.col("examples")
    # An example represents its whole group, even for terms that its near duplicates lack.
    expected = F.greatest("texts", observed) * examples.count() / n_groups
    evidence = observed * F.log(observed / expected) - (observed - expected)
    scored = frequencies.withColumns({"expected": expected, "evidence": evidence})
    significant = scored.where(
        (observed > 2 * expected) & (evidence >= MIN_CUE_EVIDENCE)
    ).toArrow()
    return significant.sort_by([("evidence", "descending"), ("term", "ascending")])


def _estimate_prior_from_cues(cue_stats: pa.Table) -> float:
    """Estimate the class prior from cue lift, which peaks at ``1 / prior`` for a cue found only in toxic texts.

    A rare cue may have high lift by chance, so the best cue is chosen by a lower bound on its lift (Bekker and Davis,
    "Estimating the Class Prior in Positive and Unlabeled Data Through Decision Tree Induction", 2018).
    """
    observed = cue_stats["examples"].to_numpy()
    expected = cue_stats["expected"].to_numpy()
    best_index = np.argmax((observed - 2 * np.sqrt(observed)) / expected)
    return float(expected[best_index] / observed[best_index])
