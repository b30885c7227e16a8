"""Test the quality classifier against dense linear algebra and held-out labels. Low-quality texts are synthetic."""

import numpy as np
import pytest

from starcast.llm.quality import (
    FourierFeatures,
    KernelSettings,
    fit_quality_model,
    isotonic_curve,
)
from starcast.llm.text_statistics import STATISTICS, text_statistics
from starcast.session import create_local_df
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: "a " * 70,
]


def example(number):
    """Generate a (text, quality label) pair, corrupting every fourth text."""
    text = generate_text(number, 40 + 8 * (number % 23))
    return (text, 1) if number % 4 else (TEXT_CORRUPTIONS[number % 3](text), 0)


def labels(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, quality int")
    )


@pytest.fixture(scope="module")
def fitted(spark):
    """A fitted model and its expected (text, target) training examples."""
    examples = {doc_id: example(doc_id) for doc_id in range(100, 400)}
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            *((doc_id, text, None, None) for doc_id, (text, _) in examples.items()),
        ],
    )
    edge_case_labels = [
        (None, 0),
        (1, 0),
        (4, None),
        (5, 7),
        (9, 1),
        (12, 1),
        (12, 1),
        (12, 1),
        (12, 0),
        (999, 1),
    ]
    labels_df = labels(
        spark,
        [
            *edge_case_labels,
            *((doc_id, label) for doc_id, (_, label) in examples.items()),
        ],
    )
    texts = {row[0]: row[1] for row in EDGE_CASE_DOCUMENTS}
    return fit_quality_model(docs_df, labels_df), [
        *examples.values(),
        ("", 0),
        (texts[9], 1),
        *[(texts[12], 0.75)] * 3,
    ]


def test_aggregated_normal_equations_give_ridge_solution(fitted):
    model, examples = fitted
    features = model.features(
        np.array([text_statistics(text.encode()) for text, _ in examples])
    )
    residuals = np.array([label for _, label in examples]) - features @ model.weights
    assert features.T @ residuals == pytest.approx(
        KernelSettings().ridge * model.weights, abs=1e-7
    )


def test_separates_corrupted_from_clean_text_on_held_out_data(spark, fitted):
    model, _ = fitted
    docs_df = documents(
        spark,
        [(label, text, None, None) for text, label in map(example, range(500, 700))],
    )
    scored = docs_df.select("doc_id", model.score().alias("score")).collect()
    assert np.mean([(row.score >= 0.7) == row.doc_id for row in scored]) >= 0.99


def test_edge_case_scores_are_valid_probabilities(spark, fitted):
    model, _ = fitted
    scored = (
        documents(spark, EDGE_CASE_DOCUMENTS)
        .select("doc_id", model.score().alias("score"))
        .collect()
    )
    assert len(scored) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert dict(scored)[1] == pytest.approx(dict(scored)[2])


@pytest.mark.parametrize(
    ("marks", "score"), [([], 1), ([(1, 0)], 0)], ids=["no label", "one label"]
)
def test_too_few_labels_give_constant_score(spark, marks, score):
    model = fit_quality_model(
        documents(spark, [(1, "text", None, None)]), labels(spark, marks)
    )
    assert (
        model.score_texts([b"", b"text", generate_text(1).encode()]).tolist()
        == [score] * 3
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 4))
    features = FourierFeatures.draw(
        np.zeros(4), np.ones(4), KernelSettings(features=20_000, bandwidth=0.5)
    )(points)[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / (2 * 0.5**2 * 2 * 4)), abs=0.04
    )


def test_isotonic_curve_matches_max_min_formula():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 9, 30)
    positives = rng.binomial(counts, np.linspace(0.1, 0.9, 30))
    scores, probabilities = isotonic_curve(
        list(zip(np.arange(30.0), positives, counts))
    )
    expected = {
        max(
            min(
                positives[low:high].sum() / counts[low:high].sum()
                for high in range(i + 1, 31)
            )
            for low in range(i + 1)
        )
        for i in range(30)
    }
    assert (
        set(probabilities) == expected
        and (np.diff(probabilities) >= 0).all()
        and (np.diff(scores) > 0).all()
    )


def test_statistics_do_not_truncate_long_text():
    stats = dict(
        zip(STATISTICS, text_statistics(b"word " * 300_000 + b"END.\n" * 100_000) ** 2)
    )
    assert stats["upper_case"] == pytest.approx(0.15) and stats[
        "commonest_word"
    ] == pytest.approx(0.75)
    assert stats["stutter"] == pytest.approx(399_998 / 400_000, abs=1e-12)
    assert not text_statistics(b"").any()
