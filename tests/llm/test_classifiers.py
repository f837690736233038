"""Tests for the quality and toxicity classifiers. The rated texts and insults are synthetic."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from feedgate.llm import quality, toxicity
from feedgate.llm.quality import fit_quality_model, graded_quality
from feedgate.llm.toxicity import fit_toxicity_model, toxicity_scores
from feedgate.llm.training import sample_labelled_documents
from feedgate.llm.words import NOT_ALPHANUMERIC, Words
from tests.llm.corpora import (
    build_edge_case_rows,
    generate_text,
    load_sample_rows,
    texts,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import data_folder, create_df, collect_sorted


def logistic(value):
    return 1 / (1 + math.exp(-value))


def test_ordinal_loss_and_gradient_match_reference():
    rng = np.random.default_rng(0)
    matrix = rng.random((30, 4))
    grades = rng.integers(0, 4, 30)
    params = rng.normal(size=7)

    def reference_loss(params):
        weights = params[:4]
        thresholds = [
            params[4] + sum(map(math.exp, params[5 : 5 + n])) for n in range(3)
        ]
        tails = [
            [1, *(logistic(row @ weights - threshold) for threshold in thresholds), 0]
            for row in matrix
        ]
        return 0.3 / 2 * sum(weights**2) - sum(
            math.log(tail[g] - tail[g + 1]) for tail, g in zip(tails, grades)
        )

    loss, gradient = quality._build_objective(
        *np.indices(matrix.shape).reshape(2, -1), matrix.ravel(), grades, 4
    )(params)
    numerical_gradient = [
        (reference_loss(params + step) - reference_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert [loss, *gradient] == pytest.approx(
        [reference_loss(params), *numerical_gradient], rel=1e-5
    )


def test_tail_probabilities_and_expected_grades_match_reference(spark):
    rows = build_edge_case_rows()
    thresholds = [-1.0, 0.5, 2.0]
    features = [
        quality._extract_features(pa.array([text], pa.string()))[1:] for _, text in rows
    ]
    weights = np.zeros(1 << quality._FEATURE_BITS)
    for feature, _ in features:
        weights[feature] = np.sin(feature) / 3
    model = quality.QualityModel(weights, np.array(thresholds))
    scored = {
        (row.doc_id, row.text): row for row in model.score(texts(spark, rows)).collect()
    }
    for row, entries in zip(rows, features):
        latent = sum(weights[feature] * value for feature, value in zip(*entries))
        tails = [1, *(logistic(latent - threshold) for threshold in thresholds), 0]
        assert scored[row].tail_probabilities == pytest.approx(tails[:-1])
        assert scored[row].expected_grade == pytest.approx(
            sum(g * (tails[g] - tails[g + 1]) for g in range(4))
        )


def test_features_are_independent_of_chunk_size():
    corpus = pa.array(
        [
            "short",
            f"  {generate_text(1, 300, 20)}\nso so so\n\n{generate_text(2, 50)} ",
            None,
            "so",
        ]
    )
    unchunked, chunked = (
        sorted(zip(*quality._extract_features(corpus, limit))) for limit in (1 << 20, 7)
    )
    assert unchunked == chunked


def test_quality_model_predicts_grades_of_held_out_texts(spark):
    rng = random.Random(0)

    def generate_graded_text(grade):
        return " ".join(
            rng.choices(
                ["fine", "poor", "so", "it"], [grade + 0.2, 4.2 - grade, 2, 2], k=150
            )
        )

    rows = [(doc_id, generate_graded_text(doc_id % 5)) for doc_id in range(700)]
    ratings = [(doc_id, doc_id % 5) for doc_id in range(500)] + [
        (None, 1),
        (3, None),
        (4, 9),
        (1, 0),
    ]
    documents = with_conflicting_columns(
        texts(spark, rows + build_edge_case_rows()), "label", "expected_grade"
    )
    model = fit_quality_model(
        documents, create_df(spark, ratings, "doc_id bigint, grade int"), n_grades=5
    )
    assert (np.diff(model.thresholds) > 0).all()
    scored = model.score(documents).collect()
    assert len(scored) == len(rows + build_edge_case_rows())
    assert all(
        row.tail_probabilities == sorted(row.tail_probabilities, reverse=True)
        for row in scored
    )
    errors = [
        abs(row.expected_grade - row.doc_id % 5)
        for row in scored
        if row.doc_id in range(500, 700)
    ]
    assert np.mean(errors) < 0.35


def test_quality_accuracy_on_held_out_sample_documents(spark):
    labels = {
        doc_id: quality for doc_id, quality, _ in load_sample_rows("labels", "sf0.01")
    }
    scored = graded_quality(spark, data_folder("sf0.01")).filter("held_out").collect()
    assert (
        np.mean(
            [row.keep == labels[row.doc_id] for row in scored if row.doc_id in labels]
        )
        > 0.93
    )


def test_per_grade_recall_on_held_out_sample_documents(spark):
    grades = {
        doc_id: good * (2 - toxic)
        for doc_id, good, toxic in load_sample_rows("labels", "sf0.1")
    }
    scored = graded_quality(spark, data_folder("sf0.1")).filter("held_out").collect()
    for grade, min_recall in enumerate((0.9, 0.65, 0.95)):
        predictions = [
            round(row.expected_grade)
            for row in scored
            if grades.get(row.doc_id) == grade
        ]
        assert predictions.count(grade) > min_recall * len(predictions)


def test_sentence_scores_and_noisy_or_match_reference(spark):
    cue_weights = {"blockhead": 9.0, "oaf": 4.5, "é": 3.0}
    hashes = (
        Words.of(pa.array(list(cue_weights)), NOT_ALPHANUMERIC).hashes().view(np.int64)
    )
    model = toxicity.ToxicityModel(
        np.sort(hashes), np.array(list(cue_weights.values()))[np.argsort(hashes)], 0.02
    )
    multi_chunk_text = ("🙂 " + "calm words. " * 100_000 + "You OAF é!") * 2
    rows = [
        (1, "oaf oaf, é? Blockhead oaf\noaf"),
        (2, multi_chunk_text),
        *build_edge_case_rows(),
    ]
    for row in model.score(texts(spark, rows)).collect():
        non_toxic_prob, offending = 1 - 0.02, []
        for sentence in re.finditer(r"[^.!?\n]+", row.text or ""):
            words = list(re.finditer(r"[0-9A-Za-z\x80-\U0010ffff]+", sentence[0]))
            if (
                cues := {word[0].encode().lower().decode() for word in words}
                & cue_weights.keys()
            ):
                score = logistic(sum(map(cue_weights.get, cues)) - 8)
                span = (
                    sentence.start() + words[0].start(),
                    sentence.start() + words[-1].end(),
                )
                non_toxic_prob = non_toxic_prob * (1 - score)
                offending = offending + [*span, score] * (score >= 0.3)
        actual = [value for sentence in row.offending for value in sentence]
        assert [row.score, *actual] == pytest.approx([1 - non_toxic_prob, *offending])


def test_learns_to_flag_toxic_sentences_from_document_labels(spark):
    rng = random.Random(0)

    def generate_document(doc_id, insult=None):
        sentences = [
            generate_text(rng.random(), 8, 300) for _ in range(rng.randint(1, 12))
        ]
        sentences[0] += f" {insult}" if insult else ""
        return doc_id, ". ".join(rng.sample(sentences, len(sentences)))

    insults = ["blockhead", "grumblo", "grumbles", "grumblix", "grumbla"]
    rows = [
        generate_document(doc_id, None if doc_id % 6 else rng.choice(insults))
        for doc_id in range(600)
    ]
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(600)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 0),
    ]
    model = fit_toxicity_model(
        texts(spark, rows + build_edge_case_rows()),
        create_df(spark, labels, "doc_id bigint, toxic int"),
    )
    long_text = ". ".join(generate_text(seed, 8, 300) for seed in range(20_000))
    test_rows = [
        (1, "w1 é🙂. You, BLOCKHEAD é! w2"),
        (2, f"{long_text}\nan unseen grumblum"),
        (3, long_text),
        (4, None),
        (5, ""),
    ]
    documents = with_conflicting_columns(texts(spark, test_rows), "score", "offending")
    scored = {row.doc_id: row for row in model.score(documents).collect()}
    assert [scored[doc_id].score >= 0.5 for doc_id in range(1, 6)] == [
        True,
        True,
        False,
        False,
        False,
    ]
    flagged = [
        text[span.start : span.end]
        for doc_id, text in test_rows
        for span in scored[doc_id].offending
    ]
    assert flagged == ["You, BLOCKHEAD é", "an unseen grumblum"]
    non_toxic_df = model.drop_toxic(documents).select("doc_id", "score")
    assert collect_sorted(non_toxic_df) == [(3, "score"), (4, "score"), (5, "score")]


def test_toxicity_precision_and_recall_on_held_out_sample_documents(spark):
    labels = {doc_id: toxic for doc_id, _, toxic in load_sample_rows("labels", "sf0.1")}
    scored = toxicity_scores(spark, data_folder("sf0.1")).filter("held_out").collect()
    pairs = np.array(
        [(row.predicted, labels[row.doc_id]) for row in scored if row.doc_id in labels],
        bool,
    )
    assert pairs[pairs[:, 0], 1].mean() > 0.9 and pairs[pairs[:, 1], 0].mean() > 0.8


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [
        row.id for row in spark.range(200).filter("crc32(string(id)) % 5 = 0").collect()
    ]
    documents = [
        (doc_id, "blockhead" if doc_id in held_out else "friend")
        for doc_id in range(200)
    ]
    labels = [
        (doc_id, int(doc_id not in held_out), int(doc_id in held_out))
        for doc_id in range(200)
    ]
    folder = write_corpus(tmp_path, documents, labels=labels)
    assert toxicity_scores(spark, folder).filter("predicted = 1").count() == 0
    assert graded_quality(spark, folder).filter("NOT keep").count() == 0


def test_training_sample_respects_row_and_size_limits(spark):
    documents = texts(
        spark, [(doc_id, "x" * 100) for doc_id in range(50)] + [(50, "x" * 5000)]
    )
    labels = create_df(
        spark, [(doc_id, 1) for doc_id in range(51)], "doc_id bigint, label int"
    )
    assert [
        sample_labelled_documents(documents, labels, *limits).count()
        for limits in ((7, 4000), (99, 1050))
    ] == [7, 10]
