"""Tests for the toxicity and quality classifiers, including holdout accuracy. Toxic and low-quality texts are synthetic."""

import random
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roomledger.llm import quality, queries, toxicity
from roomledger.llm.tables import read_documents, read_labels
from roomledger.llm.terms import extract_terms
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)

INSULTS = ["wretch", "numbskull", "oaf", "blockhead"]
# (query, label column, number of folds, holdout fold)
TASKS = [
    (queries.toxicity_scores, "toxic", 5, 0),
    (queries.quality_scores, "quality", 3, 1),
]


def make_labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id BIGINT, label INT")


def scores(documents, score_col):
    return [value for _, value in collect_rows(documents.select("doc_id", score_col))]


def make_texts_with_insults(count):
    """Generate ``count`` texts, appending an insult to every tenth one."""
    return [
        f"{prose(seed, 30)} {'' if seed % 10 else INSULTS[seed // 10 % 4]}"
        for seed in range(count)
    ]


def fit_and_predict(spark, texts, labels):
    """Fit a toxicity model and return it with the ids of the texts it classifies as toxic."""
    documents = make_documents(spark, texts)
    model = toxicity.fit_excluding_holdout(
        documents, make_labels(spark, labels), F.lit(False)
    )
    doc_scores = scores(documents, toxicity.toxicity_score("text", model))
    return model, [doc_id for doc_id, score in enumerate(doc_scores) if score >= 0.5]


def shuffle_words(words, seed):
    return " ".join(random.Random(seed).sample(words, len(words)))


@pytest.mark.parametrize(("query", "aspect", "folds", "fold"), TASKS)
def test_predicts_holdout_rows_without_label_leakage(
    spark, small_dir, tmp_path, query, aspect, folds, fold
):
    scored = collect_rows(query(spark, small_dir))
    labels = dict(read_labels(spark, small_dir, aspect).collect())
    assert len(scored) == read_documents(spark, small_dir).count()
    for doc_id, held_out, score, predicted in scored:
        assert held_out == (crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    outcomes = [
        (labels[doc_id], prediction)
        for doc_id, held_out, _, prediction in scored
        if held_out and doc_id in labels
    ]
    assert np.mean([label == predicted for label, predicted in outcomes]) > 0.95
    assert all(
        np.mean(
            [predicted == label for label, predicted in outcomes if label == class_id]
        )
        > 0.6
        for class_id in (0, 1)
    )

    flipped_labels = F.expr(
        f"if(crc32(string(doc_id)) % {folds} = {fold}, 1 - label, label)"
    ).alias(aspect)
    read_labels(spark, small_dir, aspect).select(
        "doc_id", flipped_labels
    ).write.parquet(f"{tmp_path}/labels.parquet")
    modified_df = read_documents(spark, small_dir).withColumns(
        {"lang": F.lit("xx"), "source": F.lit("elsewhere")}
    )
    modified_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert [
        row[2] for row in collect_rows(query(spark, str(tmp_path)))
    ] == pytest.approx([row[2] for row in scored])


def test_extract_terms_returns_words_and_prefixes():
    vocabulary, terms = extract_terms(pa.array(["OAF!! oaf, Éclairs-x", "", "?!"]))
    actual = [
        sorted(vocabulary[index].as_py() for index in indices)
        for indices in terms.to_pylist()
    ]
    assert actual == [
        ["oaf.", "x.", "écla", "éclai", "éclair", "éclairs", "éclairs."],
        [],
        [],
    ]
    _, capped_terms = extract_terms(
        pa.array(["dolt dolts doltish dolt", "dolt dolt"]),
        pa.array(["dolt"]),
        most_forms=2,
    )
    assert capped_terms.to_pylist() == [[0, 0], [0]]


def test_learns_toxicity_when_most_positives_are_unlabelled(spark, monkeypatch):
    rng = random.Random(1)
    texts = [
        f"{prose(seed)} {rng.choice(INSULTS) if seed % 5 == 0 else ''}"
        for seed in range(2000)
    ]
    documents = with_conflicting_columns(
        make_documents(
            spark,
            texts + EDGE_CASE_TEXTS,
            [*range(2000), *[None] * len(EDGE_CASE_TEXTS)],
        )
    )
    monkeypatch.setattr(toxicity, "SHARD_DOCUMENTS", 700)
    model = toxicity.fit_toxicity(
        documents, documents.where("doc_id % 15 = 0"), prior=0.2, max_examples=120
    )
    score_col = toxicity.toxicity_score("text", model)
    assert [
        value >= 0.5 for value in scores(documents.dropna(subset="doc_id"), score_col)
    ] == [seed % 5 == 0 for seed in range(2000)]
    long_toxic_text = f"{prose(-1, 20_000)} NUMBSKULL!"
    non_toxic_df = toxicity.drop_toxic(
        make_documents(spark, [*EDGE_CASE_TEXTS, prose(-1, 20_000), long_toxic_text]),
        model,
    )
    assert collect_rows(non_toxic_df, "doc_id") == [
        (doc_id,) for doc_id in range(len(EDGE_CASE_TEXTS) + 1)
    ]


def test_positive_only_training_estimates_prior_and_keeps_clean_texts(spark):
    rng = random.Random(2)
    texts = [
        f"{prose(seed, 30)} {rng.choice(INSULTS) if seed % 10 == 0 else ''}"
        for seed in range(3000)
    ]
    documents = make_documents(spark, texts)
    positive_labels = make_labels(spark, ((seed, 1) for seed in range(0, 3000, 20)))
    model = toxicity.fit_excluding_holdout(documents, positive_labels, F.lit(False))
    assert model.prior == pytest.approx(0.1, rel=0.2)
    assert collect_rows(toxicity.drop_toxic(documents, model), "doc_id") == [
        (seed,) for seed in range(3000) if seed % 10
    ]


def test_selects_all_terms_with_sufficient_evidence(spark):
    toxic_words = [f"q{i}" for i in range(5000)]
    texts = make_texts_with_insults(1000) + [
        shuffle_words(toxic_words, seed) for seed in range(40)
    ]
    toxic_ids = [*range(0, 1000, 10), *range(1000, 1040)]
    model, flagged_ids = fit_and_predict(
        spark, texts, ((doc_id, int(doc_id in toxic_ids)) for doc_id in range(1040))
    )
    assert {f"{word}." for word in toxic_words + INSULTS} <= set(model.cues)
    assert flagged_ids == toxic_ids


def test_near_duplicates_count_once_in_feature_selection(spark):
    shared_text = " ".join(f"q{i}" for i in range(3000))
    texts = make_texts_with_insults(1000) + [
        f"{shared_text} oaf {copy_index}" for copy_index in range(40)
    ]
    toxic_ids = [*range(0, 1000, 10), *range(1000, 1040)]
    model, flagged_ids = fit_and_predict(
        spark, texts, ((doc_id, int(doc_id in toxic_ids)) for doc_id in range(1040))
    )
    assert not any(term.startswith("q") for term in model.cues)
    assert flagged_ids == toxic_ids


@pytest.mark.parametrize(
    "labelled", [1000, 1500], ids=["unlabelled copies", "labelled copies"]
)
def test_heavily_duplicated_toxic_text_is_still_flagged(spark, labelled):
    texts = make_texts_with_insults(1000) + make_texts_with_insults(1) * 500
    toxic_ids = [*range(0, 1000, 10), *range(1000, 1500)]
    model, flagged_ids = fit_and_predict(
        spark, texts, ((doc_id, int(doc_id in toxic_ids)) for doc_id in range(labelled))
    )
    assert flagged_ids == toxic_ids
    assert model.prior == pytest.approx(0.1, abs=0.001)


def test_selects_rare_toxic_term_among_many_frequent_terms(spark):
    # These words yield 150,000 terms, each with a higher document frequency than "oaf" but no toxicity signal.
    filler = [f"{i:04x}qqqq" for i in range(30_000)]
    texts = [
        f"{shuffle_words(filler, seed)} {'wretch' if seed < 10 else ''}"
        for seed in range(40)
    ]
    texts += [f"{prose(seed, 30)} {'oaf' if seed < 9 else ''}" for seed in range(60)]
    toxic_ids = [*range(10), *range(40, 49)]
    model, flagged_ids = fit_and_predict(
        spark, texts, ((doc_id, int(doc_id in toxic_ids)) for doc_id in range(100))
    )
    assert "oaf." in model.cues
    assert flagged_ids == toxic_ids


def test_drops_nothing_when_no_features_are_selected(spark):
    documents = make_documents(spark, ["oaf", "wretch", "dolt", "good day", None])
    model = toxicity.fit_excluding_holdout(
        documents, make_labels(spark, [(0, 1), (1, 1), (2, 1), (3, 0)]), F.lit(False)
    )
    assert toxicity.drop_toxic(documents, model).count() == 5


def test_factorization_machine_logits_and_gradient_match_reference():
    rng = np.random.default_rng(1)
    values = rng.normal(size=(3, 6))
    parameters = rng.normal(size=(5, 6)) / 2
    labels = np.array([1, 0, 1])
    features = quality.SparseMatrix(
        3, *np.indices(values.shape).reshape(2, -1), values.ravel()
    )

    def compute_logits(parameters):
        weights, factors = parameters[0], parameters[1:].T
        interactions = (
            factors[a] @ factors[b] * values[:, a] * values[:, b]
            for a, b in combinations(range(6), 2)
        )
        return values @ weights + sum(interactions)

    def compute_loss(parameters):
        return np.mean(
            np.logaddexp(0, compute_logits(parameters))
            - labels * compute_logits(parameters)
        )

    model = quality.QualityModel(parameters, np.zeros(0), np.zeros(0))
    deltas = np.eye(parameters.size).reshape(-1, *parameters.shape) * 1e-6
    numerical_gradient = [
        (compute_loss(parameters + delta) - compute_loss(parameters - delta)) / 2e-6
        for delta in deltas
    ]
    assert model.logits(features)[0] == pytest.approx(compute_logits(parameters))
    assert model.gradient(features, labels).ravel() == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_quality_model_learns_structure_and_metadata_interaction(spark):
    # Uppercase is high quality from one source and low quality from the other, which a linear model cannot express.
    texts = [prose(seed).upper() if seed % 2 else prose(seed) for seed in range(1200)]
    documents = with_conflicting_columns(
        make_documents(spark, texts, sources=["a", "a", "b", "b"] * 300)
    )
    labels = [int(seed % 4 in (0, 3)) for seed in range(1200)]
    metadata = quality.Metadata(
        numbers=[F.col("n_chars")], categories=[F.col("source")]
    )
    model = quality.fit_quality_model(
        documents,
        make_labels(spark, enumerate(labels[:1000])),
        metadata,
        max_examples=800,
    )
    score_col = quality.quality_score("text", model, metadata)
    assert (
        np.mean(
            np.equal(
                np.round(scores(documents.where("doc_id >= 1000"), score_col)),
                labels[1000:],
            )
        )
        > 0.95
    )
    null_score, empty_score, *other_scores = scores(
        make_documents(spark, EDGE_CASE_TEXTS).withColumn("n_chars", F.lit(None)),
        score_col,
    )
    assert null_score == empty_score and all(
        0 <= value <= 1 for value in (empty_score, *other_scores)
    )


@pytest.mark.parametrize(
    "labelled",
    [[], [(0, None), (99, 1)], [(0, 1), (0, 1), (None, 0)], [(0, 1), (3, 0), (6, 1)]],
)
def test_classifiers_handle_few_or_no_labels(spark, labelled):
    documents = make_documents(spark, EDGE_CASE_TEXTS, [0, 1, 2, 3, 3, None, 6, 7])
    labels = make_labels(spark, labelled)
    for score_col in (
        toxicity.toxicity_score(
            "text", toxicity.fit_excluding_holdout(documents, labels, F.lit(False))
        ),
        quality.quality_score("text", quality.fit_quality_model(documents, labels)),
    ):
        assert [0 <= value <= 1 for value in scores(documents, score_col)] == [
            True
        ] * len(EDGE_CASE_TEXTS)
        assert scores(make_documents(spark, []), score_col) == []
