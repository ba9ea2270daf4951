"""The texts and insults in these tests are synthetic."""

import math
import zlib
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyworks.llm import jobs, term_sums, toxicity
from tallyworks.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    make_random_text,
    read_sample_rows,
)

VOCABULARY = [*make_random_text(0, 150).split(), "shut", "up"]
INSULTS = ["dunce", "dunces", "shut up"]


def text(seed, *insults):
    rng = Random(seed)
    words = rng.choices(VOCABULARY, k=60) + list(insults)
    rng.shuffle(words)
    return " ".join(words)


TRAINING_ROWS = [(i, text(i, *INSULTS * (i % 5 == 0))) for i in range(500)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in TRAINING_ROWS] * 2
    labels += [(None, 1), (3, None), (777, 1), (9000, 1)]
    return fit_toxicity(
        make_documents_df(spark, TRAINING_ROWS + make_edge_case_documents()),
        make_labels_df(spark, labels),
    )


def test_insults_unseen_variants_and_phrases_score_as_toxic(spark, model):
    texts = [
        text(901, *INSULTS),
        text(902, "DUNCELIKE!", "dunceish", "duncery"),
        text(903),
        "shut up",
        "up shut",
    ]
    scores = dict(
        score_toxicity(make_documents_df(spark, list(enumerate(texts))), model)
        .select("doc_id", "score")
        .collect()
    )
    assert min(scores[0], scores[1], scores[3]) >= 0.5 > max(scores[2], scores[4])


@pytest.mark.parametrize("context", ["", "shut", "dunce", "unheard"])
def test_next_word_probabilities_are_normalized_for_each_class(spark, model, context):
    known_words = {*VOCABULARY, "dunce", "dunces"}
    texts = [context] + [f"{context} {word}" for word in known_words]
    rows = (
        make_documents_df(spark, list(enumerate(texts)))
        .select("doc_id", model.likelihoods(F.col("text")))
        .collect()
    )
    (_, context_likelihoods), *continuations = sorted(rows)
    for class_name in toxicity.CLASSES:
        assert (
            0.95
            < sum(
                math.exp(likelihoods[class_name] - context_likelihoods[class_name])
                for _, likelihoods in continuations
            )
            < 1
        )


def test_edge_case_rows_are_scored_and_pass_filter(spark, model):
    clean_rows = make_edge_case_documents()
    scores = score_toxicity(make_documents_df(spark, clean_rows), model).collect()
    assert sort_rows((row.doc_id, row.predicted) for row in scores) == sort_rows(
        (doc_id, 0) for doc_id, _ in clean_rows
    )
    assert all(0 <= row.score < 0.5 for row in scores)
    toxic_rows = [
        (None, text(1, *INSULTS)),
        (9000, f"{text(2)} " * 100 + "dunce " * 400),
    ]
    filtered_df = drop_toxic(make_documents_df(spark, clean_rows + toxic_rows), model)
    assert sort_rows(filtered_df.collect()) == sort_rows(
        make_documents_df(spark, clean_rows).collect()
    )


def test_training_sample_respects_size_limits_without_truncating_texts(spark):
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 50 == 0)) for doc_id, _ in TRAINING_ROWS]
    )
    sample = toxicity._build_training_set(
        make_documents_df(spark, TRAINING_ROWS), labels_df
    ).collect()
    clean_rows = [row for row in sample if not row.toxic]
    assert len(sample) - len(clean_rows) == 10 and len(clean_rows) == 490
    assert {row.text for row in sample} == {full_text for _, full_text in TRAINING_ROWS}
    assert sum(row.weight for row in clean_rows) == pytest.approx(490)


def test_trains_on_every_labelled_document_in_large_class(spark):
    rows = [(i, f"{i:05}") for i in range(6000)]
    labels_df = make_labels_df(spark, [(doc_id, 0) for doc_id, _ in rows] + [(6000, 1)])
    trained_model = fit_toxicity(
        make_documents_df(spark, [*rows, (6000, "dunce")]), labels_df
    )
    scores_df = score_toxicity(
        make_documents_df(spark, [*rows, (-1, "99999")]), trained_model
    )
    likelihoods = dict(scores_df.select("doc_id", "ordinary_log_likelihood").collect())
    unseen_likelihood = likelihoods.pop(-1)
    assert len(likelihoods) == 6000 and set(likelihoods.values()) == {
        likelihoods[0]
    } != {unseen_likelihood}


def test_sharded_model_scores_match_unsharded_model(
    spark, strict_spark, model, monkeypatch
):
    monkeypatch.setattr(term_sums, "_TERMS_PER_SHARD", 10_000)
    monkeypatch.setattr(toxicity, "_CHARACTERS_PER_PORTION", 150_000)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in TRAINING_ROWS] + [
        (777, 1),
        (9000, 1),
    ]
    sharded_model = fit_toxicity(
        make_documents_df(strict_spark, TRAINING_ROWS),
        make_labels_df(strict_spark, labels),
    )
    assert model.fits_a_task and not sharded_model.fits_a_task

    rows = (
        TRAINING_ROWS[:20]
        + make_edge_case_documents()
        + [(1000 + i, text(901, *INSULTS)) for i in range(30)]
    )
    expected = sort_rows(
        score_toxicity(make_documents_df(spark, rows), model).collect()
    )
    actual = sort_rows(
        score_toxicity(make_documents_df(strict_spark, rows), sharded_model).collect()
    )
    assert actual == [pytest.approx(row, abs=1e-6) for row in expected]
    filtered_df = drop_toxic(make_documents_df(strict_spark, rows), sharded_model)
    assert sort_rows(filtered_df.collect()) == sort_rows(
        drop_toxic(make_documents_df(spark, rows), model).collect()
    )


def test_scoring_does_not_materialize_words_as_strings(spark, model, capsys):
    score_toxicity(make_documents_df(spark, TRAINING_ROWS), model).explain("extended")
    assert "regexp_extract_all" not in capsys.readouterr().out


@pytest.mark.parametrize("rows", [[], TRAINING_ROWS[:3]])
def test_scores_are_zero_without_examples_of_both_classes(spark, rows):
    docs_df = make_documents_df(spark, rows)
    untrained_model = fit_toxicity(
        docs_df, make_labels_df(spark, [(doc_id, 1) for doc_id, _ in rows])
    )
    assert [
        row.score for row in score_toxicity(docs_df, untrained_model).collect()
    ] == [0.0] * len(rows)


def test_accuracy_on_held_out_sample_documents(spark, large_sample_dir):
    labels = dict(read_sample_rows(large_sample_dir, "labels", "doc_id", "toxic"))
    scores = jobs.toxicity_scores(spark, large_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        is_correct = [
            row.predicted == label
            for row in scores
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0
