import zlib

import numpy as np
import pytest

from farreach.lineage import create_local_dataframe
from farreach.llm import plans
from farreach.llm.byte_network import WINDOW_BYTES, Network, fit_network
from farreach.llm.language_id import identify_languages, train_language_model
from tests.llm.corpus import make_documents_df, generate_text, read_stored_rows
from tests.support.rows import collect_sorted_rows

# Two synthetic languages that share an alphabet and differ only in letter order.
FORWARD = ("abc", "def", "gh")
BACKWARD = ("cba", "fed", "hg")


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (
            n,
            generate_text(n, 40, BACKWARD if n % 50 else FORWARD),
            "back" if n % 50 else "fore",
        )
        for n in range(1000)
    ]
    rows += [
        (1000, None, "none"),
        (1001, "123", "digits"),
        (1002, "abc", None),
        rows[0],
    ]
    return create_local_dataframe(spark, rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, max_rows=40, steps=80)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(0, 257, (6, WINDOW_BYTES))
    classes = np.arange(6) % 3
    network = Network(
        *(weights.astype(float) for weights in fit_network(windows, classes, steps=1))
    )

    def loss(name, delta):
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        return -np.log(perturbed.probabilities(windows)[np.arange(6), classes]).mean()

    for name, gradient in network.gradients(windows, classes)._asdict().items():
        delta = 1e-7 * rng.normal(size=gradient.shape) * (getattr(network, name) != 0)
        assert loss(name, delta) - loss(name, -delta) == pytest.approx(
            2 * (gradient * delta).sum(), rel=1e-4
        )


def test_plan_is_accurate_on_held_out_documents(spark, sample_dir):
    true_languages = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = plans.predicted_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_languages)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_languages[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        > 0.97
    )


def test_learns_rare_language_and_predicts_from_full_text(spark, model):
    mixed_text = f"{generate_text(1, 3000, BACKWARD)} {generate_text(2, 9000, FORWARD)}"
    corpus = make_documents_df(
        spark,
        [generate_text(3, 30, FORWARD), generate_text(4, 30, BACKWARD), mixed_text],
    )
    predictions = collect_sorted_rows(identify_languages(corpus, model))
    assert model.languages == ("back", "fore")
    assert [row[1] for row in predictions] == ["fore", "back", "fore"]
    assert predictions[2][2] == pytest.approx(0.75, abs=0.03)


def test_predicts_und_for_text_without_letters_or_untrained_model(spark, model):
    corpus = make_documents_df(spark, [None, "", " 12 ?! 😀", "é"])
    assert [
        row[1] == "und"
        for row in collect_sorted_rows(identify_languages(corpus, model))
    ] == [True, True, True, False]
    untrained = train_language_model(corpus.limit(0))
    assert set(
        collect_sorted_rows(identify_languages(corpus, untrained), "lang_pred", "score")
    ) == {("und", 0.0)}


def test_training_does_not_depend_on_partitioning(labelled, model):
    retrained = train_language_model(labelled.repartition(3), max_rows=40, steps=80)
    assert all(map(np.array_equal, retrained.network, model.network))
