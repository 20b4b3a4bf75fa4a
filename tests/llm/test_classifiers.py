from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from lotlens.llm import language_id, quality, queries
from lotlens.session import create_local_dataframe
from lotlens.sources.tables import read_table
from tests.llm.support import SYLLABLES, documents, junk, generate_text
from tests.support import as_dicts, assert_same_rows, read_table_rows, values

LANGUAGE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def spoken(spark):
    rows = [
        (seed, generate_text(seed, language=language), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    rows += [(None, None, "aa"), (1, "", "silent"), (2, "unlabelled words", None)]
    return documents(spark, rows, LANGUAGE_DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def filters(spoken):
    return language_id.fit(spoken)


@pytest.fixture(scope="module")
def vote(spark):
    rows = [
        (seed, generate_text(seed) if seed % 4 else junk(seed)) for seed in range(160)
    ]
    labels = [(seed, int(seed % 4 > 0)) for seed in range(160)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
        (3, 7),
    ]
    return quality.fit(
        documents(spark, [*rows, rows[5], (None, "no id")]),
        documents(spark, labels, LABELS_SCHEMA),
    )


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    labels = dict(values(read_table_rows(medium_dir, "documents"), "doc_id", "lang"))
    rows = as_dicts(queries.document_languages(spark, medium_dir))
    assert values(rows, "doc_id") == list(labels) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert (
        fmean(
            row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
        )
        >= 0.98
    )


def test_quality_recall_per_class_on_held_out_documents(spark, medium_dir):
    labels = dict(values(read_table_rows(medium_dir, "labels"), "doc_id", "quality"))
    rows = as_dicts(queries.quality_scores(spark, medium_dir))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        predictions = [
            row["predicted"]
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    masked_lang_expr = f"if({queries.LANGUAGE_HELD_OUT}, 'xx', lang) AS lang"
    read_table(spark, small_dir, "documents").selectExpr(
        "doc_id", "text", masked_lang_expr
    ).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_quality_expr = (
        f"if({queries.QUALITY_HELD_OUT}, 1 - quality, quality) AS quality"
    )
    read_table(spark, small_dir, "labels").selectExpr(
        "doc_id", flipped_quality_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    for query in (queries.document_languages, queries.quality_scores):
        assert_same_rows(query(spark, str(tmp_path)), query(spark, small_dir))


def test_language_id_handles_edge_case_rows(spark, filters):
    mixed_language_text = f"{generate_text(1, 12)} " * 5000 + generate_text(
        2, 200, "cc"
    )
    rows = [
        (None, generate_text(77).upper()),
        (1, None),
        (2, ""),
        (3, "12 \0 ?!"),
        (4, "ξένος"),
        *[(5, mixed_language_text)] * 2,
    ]
    predictions = values(
        language_id.predict(documents(spark, rows), filters),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[1] for row in predictions] == [
        "aa",
        "und",
        "und",
        "und",
        "aa",
        "cc",
        "cc",
    ]
    assert (
        predictions[0][2] > 0.9
        and [row[2] for row in predictions[1:5]] == [0] * 4
        and 0.6 < predictions[5][2] < 0.9
    )
    assert values(
        language_id.filter_by_language_score(documents(spark, rows), filters), "doc_id"
    ) == [None, 5, 5]
    assert language_id.predict(documents(spark, []), filters).isEmpty()


def test_language_id_without_training_data_predicts_undetermined_and_keeps_all_rows(
    spark,
):
    empty_model = language_id.fit(documents(spark, [], LANGUAGE_DOCUMENTS_SCHEMA))
    docs_df = documents(spark, [(1, "words")])
    assert values(language_id.predict(docs_df, empty_model), "lang_pred", "score") == [
        ("und", 0)
    ]
    assert language_id.filter_by_language_score(docs_df, empty_model).count() == 1


def test_language_scores_correct_for_filter_false_positives(spoken):
    undersized_filters = language_id.fit(spoken, slot_bits=10)
    unseen_language_text = "".join(
        np.random.default_rng(0).choice(list("αβγδεζηθικλμνξοπρ"), 20_000)
    )
    match_rates, _ = undersized_filters.shares(
        pa.array([unseen_language_text.encode(), generate_text(99, 500, "bb").encode()])
    )
    assert (
        undersized_filters.false_positive_rates.min() > 0.1
        and match_rates[0].max() < 0.03
        and match_rates[1].argmax() == 1
    )


def test_supports_more_than_eight_languages(spark):
    rows = [
        (doc_id, chr(ord("a") + doc_id) * 6, f"l{doc_id:02d}") for doc_id in range(20)
    ]
    docs_df = documents(spark, rows, LANGUAGE_DOCUMENTS_SCHEMA)
    predictions_df = language_id.predict(docs_df, language_id.fit(docs_df))
    assert values(predictions_df, "doc_id", "lang_pred") == [
        (doc_id, language) for doc_id, _, language in rows
    ]


def test_knn_weights_neighbor_labels_by_cosine_similarity(vote):
    text = " ".join(generate_text(500).split()[:35] + junk(501).split()[:25]).encode()
    latent = quality.term_weights(text) @ vote.projection
    similarities = vote.examples @ latent / np.linalg.norm(latent)
    labels = np.arange(len(similarities)) % 2.0
    neighbor_indices = np.argsort(similarities)[-vote.neighbors :]
    relabeled_model = quality.KnnQualityModel(
        vote.projection, vote.examples, labels, vote.neighbors
    )
    assert relabeled_model.scores([text])[0] == pytest.approx(
        np.average(
            labels[neighbor_indices], weights=similarities[neighbor_indices] ** 16
        )
    )
    tied_model = quality.KnnQualityModel(
        vote.projection, vote.examples[[0, 0, 0, 0]], np.array([1.0, 0, 0, 0]), 1
    )
    assert tied_model.scores([text])[0] == pytest.approx(0.25)


def test_quality_model_handles_edge_case_rows(spark, vote):
    assert len(vote.labels) == 160
    rows = [
        (None, generate_text(200)),
        (1, None),
        (2, ""),
        (3, " \n"),
        *((seed, junk(seed)) for seed in (201, 202, 203)),
    ]
    rows += [(300, generate_text(300))] * 2
    assert values(
        quality.predict(documents(spark, rows), vote), "doc_id", "score", "predicted"
    ) == [(doc_id, *[int(doc_id in (None, 300))] * 2) for doc_id, _ in rows]
    assert values(
        quality.filter_by_quality(documents(spark, rows), vote), "doc_id"
    ) == [None, 300, 300]
    text_with_trailing_spam = generate_text(1, 1000) + " spam" * 500_000
    assert values(
        quality.predict(documents(spark, [(1, text_with_trailing_spam)]), vote),
        "predicted",
    ) == [0]
    assert quality.predict(documents(spark, []), vote).isEmpty()


def test_quality_fit_respects_max_examples_and_handles_empty_labels(spark):
    docs_df = documents(spark, [(seed, generate_text(seed)) for seed in range(20)])
    labels_df = create_local_dataframe(
        spark, [(seed, 1) for seed in range(20)], LABELS_SCHEMA
    )
    assert len(quality.fit(docs_df, labels_df, max_examples=3).labels) == 3
    assert set(
        values(
            quality.predict(docs_df, quality.fit(docs_df, labels_df.limit(0))), "score"
        )
    ) == {0.5}
