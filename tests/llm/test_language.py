"""Test language identification on synthetic languages, checking code lengths against a byte-by-byte PPM reference."""

import math
from collections import Counter, defaultdict

import pytest

from starcast.llm import context_tree
from starcast.llm.language import fit_language_model
from tests.helpers import assert_rows_equal
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, generate_text

SYLLABLES = {
    "aa": "ta re on li mu sen da ko",
    "bb": "sch ü en pf ung ei tz re",
    "cc": "é eau on ç li ou què ta",
}
TRAINING_ROWS = [
    (None, generate_text(seed, 80, syllables), lang, None)
    for lang, syllables in SYLLABLES.items()
    for seed in range(6)
]
TEST_TEXTS = [
    b"",
    b"t",
    b"Tare onli. zzz\x00",
    "schüen 𝄞 eauçli".encode(),
    generate_text(99).encode(),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(
            spark,
            [*TRAINING_ROWS, (1, "unlabelled", None, None), (2, None, "dd", None)],
        )
    )


def get_ngram_contexts(text, position, order):
    return [
        (b"\xff" * order + text)[position + order - length : position + order]
        for length in range(order, -1, -1)
    ]


def compute_reference_bits(training_texts, text, order):
    successors, bits = defaultdict(Counter), 0.0
    for training_text in training_texts:
        for position, byte in enumerate(training_text):
            for context in get_ngram_contexts(training_text, position, order):
                successors[context][byte] += 1
    for position, byte in enumerate(text):
        excluded = set()
        for counts in filter(
            None, map(successors.get, get_ngram_contexts(text, position, order))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_regardless_of_window_size(model, monkeypatch):
    assert list(model.trees) == list(SYLLABLES)
    lengths = model.code_lengths(TEST_TEXTS)
    for lang, column in zip(SYLLABLES, lengths.T):
        training_texts = [row[1].encode() for row in TRAINING_ROWS if row[2] == lang]
        assert column == pytest.approx(
            [
                compute_reference_bits(training_texts, text, model.order)
                for text in TEST_TEXTS
            ],
            abs=1e-4,
        )
    monkeypatch.setattr(context_tree, "_WINDOW_BYTES", 5)
    assert model.code_lengths(TEST_TEXTS).tolist() == lengths.tolist()


def test_identifies_unseen_documents_using_full_text(spark, model):
    rows = [
        (seed, generate_text(seed, 8, syllables), "wrong", lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(10, 30)
    ]
    rows.append(
        (
            1,
            generate_text(1, 8000) + generate_text(2, 400, SYLLABLES["cc"]) * 800,
            None,
            "cc",
        )
    )
    predictions = (
        model.identify(documents(spark, rows))
        .select("source", "lang_pred", "score")
        .collect()
    )
    assert len(predictions) == len(rows) and all(
        row.lang_pred == row.source and 0.9 < row.score <= 1 for row in predictions
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, "12 + ² € _", "aa", None),
        (21, "漢", "aa", None),
    ]
    predictions = model.identify(documents(spark, rows)).collect()
    assert_rows_equal([row[:4] for row in predictions], rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.code_bits) == ("und", 0, None)


def test_pruned_model_stays_normalized_and_breaks_ties_alphabetically(spark):
    docs_df = documents(
        spark, [(1, generate_text(1, 400), lang, None) for lang in ("zz", "yy")]
    )
    pruned_model = fit_language_model(docs_df, order=5, max_nodes=400)
    assert (
        100
        < sum(
            len(successors.keys) for successors, _ in pruned_model.trees["yy"]._levels
        )
        <= 200
    )
    prefix_bits, *extended_bits = pruned_model.code_lengths(
        [b"Ta re", *(b"Ta re" + bytes([byte]) for byte in range(255))]
    )[:, 0]
    assert sum(2 ** (prefix_bits - bits) for bits in extended_bits) == pytest.approx(
        1, abs=1e-3
    )
    assert_rows_equal(
        pruned_model.identify(docs_df).select("lang_pred", "score"), [("yy", 0.5)] * 2
    )


def test_predicts_undetermined_without_language_labels(spark):
    docs_df = documents(spark, [(1, "words", None, None)])
    assert fit_language_model(docs_df).identify(docs_df).first().lang_pred == "und"
