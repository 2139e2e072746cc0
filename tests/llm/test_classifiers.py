"""Test quality classification and language identification accuracy on held-out texts."""

import numpy as np
import pytest

from creditloom.llm.language import (
    design_codewords,
    fit_language_identifier,
    identify_languages,
    filter_identified_documents,
)
from creditloom.llm.linear import fit_hinge
from creditloom.llm.quality import fit_quality_classifier, score_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_text_batch,
    make_documents_df,
    generate_text,
    words,
)
from tests.support import collect_sorted_rows


def generate_low_quality_text(seed):
    """Generate synthetic low-quality text: all caps, a keyword list or one repeated word."""
    tokens = words(seed, 60)
    return ["!! ".join(tokens).upper(), " | ".join(tokens), " ".join(tokens[:1] * 60)][
        seed % 3
    ]


def test_dual_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 3)).astype(np.float32)
    signs = np.sign(points @ [1, -2, 0.5] + rng.normal(size=60))[:, None]
    sparse_features = [(np.arange(3), point) for point in points]
    model = fit_hinge(
        sparse_features, signs, np.ones((60, 1)), 3, max_epochs=800, tolerance=1e-6
    )

    def objective(weights):
        margins = points @ weights[:3] + 0.5 * weights[3]
        return weights @ weights / 2 + np.maximum(0, 1 - signs[:, 0] * margins).sum()

    fitted_weights = np.append(model.weights[0], model.intercepts / 0.5)
    perturbed_weights = fitted_weights + rng.normal(scale=0.05, size=(500, 4))
    assert objective(fitted_weights) <= min(map(objective, perturbed_weights)) + 1e-3


@pytest.fixture(scope="module")
def classifier(spark):
    positive_rows = [(n, generate_text(n, 60), 1) for n in range(300)]
    negative_rows = [(n, generate_low_quality_text(n), 0) for n in range(300, 400)]
    edge_case_rows = [
        (500, None, 0),
        (501, "no label", None),
        (502, "strange label", 7),
    ]
    return fit_quality_classifier(
        make_documents_df(
            spark, positive_rows + negative_rows + edge_case_rows, "quality int"
        ),
        max_rows=200,
    )


def test_classifies_quality_of_unseen_texts(classifier):
    assert (
        classifier.apply(
            make_text_batch(generate_text(n, 80) for n in range(1000, 1100))
        ).min()
        > 0.7
    )
    assert (
        classifier.apply(
            make_text_batch(generate_low_quality_text(n) for n in range(1100, 1200))
        ).max()
        < 0.3
    )


def test_low_quality_suffix_lowers_score(classifier):
    clean_score, degraded_score = classifier.apply(
        make_text_batch(
            [
                generate_text(1, 3000),
                f"{generate_text(1, 3000)} {generate_low_quality_text(3)}",
            ]
        )
    )
    assert degraded_score < clean_score


def test_score_quality_handles_edge_case_rows(spark, classifier):
    scores = collect_sorted_rows(
        score_quality(make_documents_df(spark, EDGE_CASE_ROWS), classifier)
    )
    by_id = dict(scores)
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert by_id[901] == by_id[902] == by_id[903] and by_id[905] == by_id[906]
    assert (
        collect_sorted_rows(score_quality(make_documents_df(spark, []), classifier))
        == []
    )


@pytest.mark.parametrize(("n_good", "expected"), [(0, 0.5), (8, 0.9)])
def test_quality_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, n_good, expected
):
    labelled_df = make_documents_df(
        spark, [(n, generate_text(n, 9), 1) for n in range(n_good)], "quality int"
    )
    assert fit_quality_classifier(labelled_df).apply(
        make_text_batch(["any", None])
    ) == pytest.approx([expected] * 2)


@pytest.fixture(scope="module")
def identifier(spark):
    labelled_rows = [
        (n, generate_text(n, 40, language), language)
        for language in SYLLABLES
        for n in range(60)
    ]
    edge_case_rows = [(1, None, "ka"), (2, "123", "digits"), (3, "kaki", None)]
    return fit_language_identifier(
        make_documents_df(spark, labelled_rows + edge_case_rows, "lang string")
    )


@pytest.mark.parametrize("language", SYLLABLES)
def test_identifies_language_of_short_and_uppercase_unseen_texts(identifier, language):
    texts = [generate_text(seed, 4, language) for seed in range(500, 550)]
    predictions, scores, ambiguous = identifier.apply(
        make_text_batch(texts + [text.upper() for text in texts])
    )
    assert set(predictions) == {language} and not ambiguous.any()
    assert scores.mean() > 0.9


def test_decode_corrects_single_bit_errors_and_flags_ties(identifier):
    codewords = identifier.codewords
    for bit in range(codewords.shape[1]):
        flipped = codewords * np.where(np.arange(codewords.shape[1]) == bit, -1, 1)
        assert list(identifier.decode(flipped)[0]) == [0, 1, 2, 3]
    _, scores, ambiguous = identifier.decode((codewords[:1] + codewords[1:2]) / 2)
    assert ambiguous[0] and scores[0] < 0.55


@pytest.mark.parametrize("n_languages", [2, 3, 5, 6, 40])
def test_codewords_meet_minimum_hamming_distance(n_languages):
    codewords = design_codewords(n_languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(n_languages, 1)
    ]
    assert distances.min() >= codewords.shape[1] / 4
    assert (codewords.min(axis=0) < codewords.max(axis=0)).all()


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, identifier):
    docs_df = make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 😀")])
    predictions = collect_sorted_rows(identify_languages(docs_df, identifier))
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    assert [row[0] for row in predictions if row[1:] == ("und", 0, False)] == [
        1,
        901,
        902,
        903,
    ]
    assert {row[1] for row in predictions if row[0] in (904, 907, None)} == {"ka"}
    filtered_df = filter_identified_documents(docs_df, identifier)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [
        r[:1] for r in predictions if r[1] != "und" and not r[3]
    ]


@pytest.mark.parametrize(("known", "expected"), [([], ("und", 0)), (["ka"], ("ka", 1))])
def test_prediction_is_constant_with_fewer_than_two_languages(spark, known, expected):
    docs_df = make_documents_df(
        spark, [(0, "kaki", language) for language in known], "lang string"
    )
    identifier = fit_language_identifier(docs_df)
    assert [column[0] for column in identifier.apply(make_text_batch(["any"]))] == [
        *expected,
        False,
    ]
    assert identify_languages(docs_df, identifier).count() == len(known)
