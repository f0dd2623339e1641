"""Tests for the quality and language classifiers, covering held-out accuracy and edge cases."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from milepost.llm import boosting
from milepost.llm.boosting import fit_trees, logistic
from milepost.llm.language import (
    LanguageModel,
    fit_languages,
    identify_languages,
    filter_by_language_score,
)
from milepost.llm.quality import FEATURE_NAMES, _compute_features, score_quality
from milepost.llm.queries import language_id, quality_scores
from tests.llm.corpus import make_documents, generate_text, collect_sorted

# Synthetic languages. Languages in the same family share most of their syllables.
SYLLABLES = {
    "da": "er en de og til ikke af ød",
    "nb": "er en de og til ikke av øy",
    "es": "de la que os as ción ll ñ",
    "pt": "de la que os as ção lh ã",
    "xx": "日 本 語 の は を 人 大",
}


def test_trees_learn_feature_interaction_and_match_reference_traversal():
    rng = np.random.default_rng(0)
    features = rng.random((4_000, 5))
    labels = ((features[:, 1] > 0.3) ^ (features[:, 3] > 0.6)).astype(float)
    model = fit_trees(
        features[:3_000], labels[:3_000], trees=30, depth=3, learning_rate=0.3
    )
    assert ((model.probability(features[3_000:]) > 0.5) == labels[3_000:]).mean() > 0.97

    def traverse(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 7:
            return model.leaves[tree, node - 7]
        goes_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return traverse(row, tree, 2 * node + 1 + goes_right)

    expected_logits = [
        model.base + sum(traverse(row, tree) for tree in range(30))
        for row in features[:50]
    ]
    assert model.probability(features[:50]) == pytest.approx(
        logistic(np.array(expected_logits))
    )


def test_features_match_hand_computed_values():
    features = _compute_features(pa.array([None, "Go go go.\nGo go go.\n\n7 É#", ""]))
    actual = dict(zip(FEATURE_NAMES, features[1]))
    expected = {
        "upper_share": 3 / 25,
        "digit_share": 1 / 25,
        "symbol_share": 1 / 25,
        "repeated_word_share": 3 / 8,
        "top_word_share": 2 / 8,
        "repeated_trigram_share": 1 / 6,
        "finished_line_share": 2 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not features[[0, 2]].any()


def test_quality_score_uses_full_text_of_every_row(spark):
    rng = random.Random(1)

    def generate_low_quality_text(n_words: int) -> str:
        return generate_text(rng, n_words).upper().replace(" ", "!! ")

    rows = [
        (n, generate_low_quality_text(80) if n % 3 == 0 else generate_text(rng, 80))
        for n in range(300)
    ]
    label_rows = [(n, int(n % 3 > 0)) for n in range(300)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    rows += [
        (400, None),
        (401, ""),
        (402, generate_text(rng, 2_000) + generate_low_quality_text(100_000)),
    ]
    rows += [rows[1], (None, rows[1][1])]
    scores = collect_sorted(
        score_quality(make_documents(spark, rows), labels, max_examples=200)
    )
    scores_by_id = dict(scores)
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert (
        scores_by_id[400] == scores_by_id[401]
        and scores_by_id[None] == scores_by_id[1] > 0.9
        and scores_by_id[402] < 0.3
    )
    reordered = make_documents(spark, rows[::-1], partitions=5)
    assert collect_sorted(score_quality(reordered, labels, max_examples=200)) == scores


def test_quality_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert collect_sorted(
        score_quality(make_documents(spark, [(1, "text")]), labels)
    ) == [(1, 0.5)]
    assert collect_sorted(score_quality(make_documents(spark, []), labels)) == []


def test_quality_query_on_held_out_labels(spark, large_fleet):
    labels = spark.read.parquet(f"{large_fleet}/labels.parquet")
    predictions = (
        quality_scores(spark, large_fleet).filter("held_out").join(labels, "doc_id")
    )
    recalls = (
        predictions.groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert len(recalls) == 2 and all(recall > 0.9 for _, recall in recalls)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    labels = [*SYLLABLES] * 60 + ["da"] * 700
    rows = [
        (n, generate_text(rng, 40, SYLLABLES[lang]), lang)
        for n, lang in enumerate(labels)
    ]
    rows += [
        (-1, None, "fr"),
        (-2, "1234", "fr"),
        (-3, "unlabelled", None),
        (None, *rows[0][1:]),
    ]
    return fit_languages(make_documents(spark, rows), max_examples=250)


def test_distinguishes_closely_related_languages(spark, model):
    assert model.families == [["da", "nb"], ["es", "pt"], ["xx"]]
    rng, labels = random.Random(3), [*SYLLABLES] * 40
    held_out_rows = [
        (n, generate_text(rng, 30, SYLLABLES[lang]), "wrong")
        for n, lang in enumerate(labels)
    ]
    predictions = collect_sorted(
        identify_languages(make_documents(spark, held_out_rows), model)
    )
    assert [lang for _, lang, _ in predictions] == labels
    assert all(0.5 < score <= 1 for _, _, score in predictions)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    rng = random.Random(4)
    long_text = (
        generate_text(rng, 3_000, SYLLABLES["da"])
        + generate_text(rng, 150_000, SYLLABLES["pt"]).upper()
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ ² _ 😀"),
        (4, long_text),
        (5, "日本語の人"),
        (5, "日本語の人"),
    ]
    docs = make_documents(spark, rows)
    predictions = collect_sorted(identify_languages(docs, model))
    assert predictions[:3] == [(n, "und", 0.0) for n in (1, 2, 3)]
    assert [lang for _, lang, _ in predictions[3:]] == ["pt", "xx", "xx"]
    assert collect_sorted(filter_by_language_score(docs, model)) == collect_sorted(
        docs.filter("doc_id > 3")
    )


def test_filters_out_text_in_unknown_language(spark, model):
    assert not filter_by_language_score(
        make_documents(spark, [(1, "съешь же ещё этих булок")]), model
    ).count()


def test_model_trained_on_one_or_zero_languages(spark):
    docs = make_documents(
        spark, [(1, "some words", "en"), (2, "others", None), (3, "?", None)]
    )
    predictions = collect_sorted(identify_languages(docs, fit_languages(docs)))
    assert [lang for _, lang, _ in predictions] == ["en", "en", "und"]
    empty_model = fit_languages(make_documents(spark, []))
    assert {
        row[1:] for row in collect_sorted(identify_languages(docs, empty_model))
    } == {("und", 0.0)}
    assert filter_by_language_score(docs, empty_model).count() == 2
    assert (
        collect_sorted(identify_languages(make_documents(spark, []), empty_model)) == []
    )


def test_language_query_on_held_out_documents(spark, large_fleet):
    docs = spark.read.parquet(f"{large_fleet}/documents.parquet")
    predictions = (
        language_id(spark, large_fleet).filter("held_out").join(docs, "doc_id")
    )
    assert predictions.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.98


def test_tree_splits_match_exhaustive_search():
    rng = np.random.default_rng(7)
    features = rng.integers(0, 12, (400, 5)).astype(float)
    labels = (features[:, 1] * features[:, 3] + rng.normal(0, 15, 400) > 30).astype(
        float
    )
    trees = fit_trees(features, labels, trees=1, depth=2, learning_rate=1)
    prior = logistic(trees.base)

    def score_node(mask: np.ndarray) -> float:
        regularized_hessian = mask.sum() * prior * (1 - prior) + boosting._L2_PENALTY
        return (labels[mask] - prior).sum() ** 2 / regularized_hessian

    right_mask = features[:, trees.features[0, 0]] > trees.thresholds[0, 0]
    for node, mask in enumerate([right_mask | ~right_mask, ~right_mask, right_mask]):
        splits = {
            (f, threshold + 0.5): features[:, f] > threshold
            for f in range(5)
            for threshold in range(11)
        }
        best_split = max(
            splits,
            key=lambda s: score_node(mask & splits[s]) + score_node(mask & ~splits[s]),
        )
        assert (trees.features[0, node], trees.thresholds[0, node]) == best_split


def test_predictions_match_one_vs_one_voting_and_ties_pick_first_label(model):
    profiles = np.random.default_rng(8).normal(size=(60, model.family_weights.shape[1]))
    for profile, prediction in zip(profiles, model.classify(profiles)[0]):
        family = max(
            range(len(model.families)), key=lambda f: profile @ model.family_weights[f]
        )
        pair_classifiers = zip(
            combinations(model.families[family], 2), model.pair_weights[family]
        )
        votes = [
            a if profile @ weights > 0 else b for (a, b), weights in pair_classifiers
        ]
        assert prediction == max(model.families[family], key=votes.count)

    zero_weight_model = LanguageModel(
        [["da", "nb", "sv"], ["es"]], np.zeros((2, 4)), [np.zeros((3, 4))]
    )
    assert zero_weight_model.classify(np.ones((1, 4))) == (["da"], [0.25])


def test_supports_many_language_labels(spark):
    rows = [
        (n, f"{chr(0x4E00 + n)}{chr(0x5E00 + n)} " * 3, f"x-{n}") for n in range(501)
    ]
    docs = make_documents(spark, rows)
    predictions = collect_sorted(identify_languages(docs, fit_languages(docs)))
    assert [row[1] for row in predictions] == [row[2] for row in rows]
    assert sum(map(len, fit_languages(docs, max_examples=20).families)) == 20
