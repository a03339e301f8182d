"""Tests for the byte CNN's gradients and for language identification on unseen text."""

import random

import numpy as np
import pytest

from shutterhouse.frames import create_local_df
from shutterhouse.llm import byte_cnn, jobs
from shutterhouse.llm.language_id import identify_languages, train_language_model
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import documents, with_conflicting_columns

DDL = "doc_id bigint, text string, lang string"
# Two synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {"up": ["abc", "def", "ghi"], "down": ["cba", "fed", "ihg"]}


def generate_text(language, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(lang, 40, n), lang)
        for n, lang in enumerate(["up"] * 150 + ["down"] * 30)
    ]
    return create_local_df(
        spark, [*rows, (None, "abc", None), (900, None, "x"), (901, "1", "y")], DDL
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, sample_rows=40, steps=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = byte_cnn.init_weights(3, 4, rng)
    weights = byte_cnn.Weights(*(param.astype(np.float64) for param in initial_weights))
    data = rng.integers(97, 101, 40).astype(np.uint8)
    offsets = np.array([0, 40])
    windows = byte_cnn.extract_windows(data, offsets[:1], offsets[1:])
    for param, gradient in zip(
        weights, byte_cnn.compute_gradients(weights, windows, np.array([2]))
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = -np.log(byte_cnn.predict_proba(weights, data, offsets)[0, 2])
        param[index] += 1e-6
        perturbed_loss = -np.log(byte_cnn.predict_proba(weights, data, offsets)[0, 2])
        assert (perturbed_loss - base_loss) / 1e-6 == pytest.approx(
            gradient[index], rel=1e-3
        )


def test_long_text_is_scored_without_truncation(spark, model):
    text = f"{generate_text('up', 30_000)} {generate_text('down', 90_000)}"
    result_df = identify_languages(documents(spark, [text]), model)
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [
        ("down", pytest.approx(0.75, abs=0.02))
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [None, "", " 12 ?! 🙂"]), "score", "lang_pred"
    )
    result_df = identify_languages(docs_df.union(docs_df), model)
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [("und", 0.0)] * 6
    assert (
        get_physical_plan(identify_languages(docs_df, model).filter("score > 0")).count(
            "EvalPython"
        )
        == 1
    )


def test_training_is_independent_of_partitioning(labelled, model):
    retrained_model = train_language_model(
        labelled.repartition(5), sample_rows=40, steps=60
    )
    assert retrained_model.languages == ("down", "up")
    assert all(map(np.array_equal, retrained_model.weights, model.weights))


def test_handles_empty_training_and_inference_input(spark, model):
    empty_model = train_language_model(create_local_df(spark, [], DDL))
    result_df = identify_languages(documents(spark, ["abc"]), empty_model)
    assert collect_sorted_rows(result_df, "lang_pred") == [("und",)]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_held_out_accuracy_exceeds_threshold(spark, sample_dir):
    docs_df = jobs.read_table(spark, sample_dir, "documents")
    held_out_df = (
        jobs.language_id(spark, sample_dir).filter("held_out").join(docs_df, "doc_id")
    )
    count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 200 and accuracy > 0.96
