import random

import numpy as np
import pyarrow as pa
import pytest

from tablesieve.llm import gru
from tablesieve.llm.language_id import LanguageIdentifier, TrainingConfig
from tests.llm.corpus import EDGE_CASE_ROWS, table

# Synthetic languages. The first two share an alphabet, so only character order distinguishes them.
SYLLABLES = {
    "aa": ["abc", "de", "fg"],
    "bb": ["cba", "ed", "gf"],
    "cc": ["жи", "ши", "de"],
}


def generate_text(lang: str, seed: int, n_words: int = 12) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    counts = {"aa": 900, "bb": 60, "cc": 60}
    rows = [
        (seed, generate_text(lang, seed), lang)
        for lang, count in counts.items()
        for seed in range(count)
    ]
    invalid_rows = [(1, None, "xx"), (2, "123", "xx"), (3, "no label")]
    return LanguageIdentifier.fit(
        table(spark, rows + invalid_rows), TrainingConfig(max_rows=150, updates=60)
    )


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(weights.astype(np.float64) for weights in gru.Network.initial(3, 4, rng))
    )
    symbols = rng.choice(np.array([0, 1, 2, gru.PAD], np.uint8), (7, 5))
    labels = rng.integers(3, size=5)
    for weights, gradient in zip(
        network, network.gradients(symbols, labels)[1], strict=True
    ):
        step = 1e-6 * rng.normal(size=weights.shape)
        weights += step
        loss_plus = network.gradients(symbols, labels)[0]
        weights -= 2 * step
        loss_minus = network.gradients(symbols, labels)[0]
        weights += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_classifies_unseen_texts_by_byte_sequence(spark, identifier):
    langs = list(SYLLABLES) * 30
    predictions = identifier.predict(
        table(
            spark, [(i, generate_text(lang, 5000 + i)) for i, lang in enumerate(langs)]
        )
    ).collect()
    assert identifier.languages == tuple(SYLLABLES)
    assert [row.lang_pred for row in sorted(predictions)] == langs


def test_prediction_uses_full_text_and_is_independent_of_batch(identifier):
    mixed_text = f"{generate_text('aa', 1, 20_000)} {generate_text('bb', 2, 40_000)}"
    single, batched = (
        identifier.identify(pa.array(texts))
        for texts in ([mixed_text], [generate_text("cc", 3), mixed_text, "abc"])
    )
    assert single[0].to_pylist() == ["bb"] and single[2][0] == pytest.approx(
        2 / 3, abs=0.03
    )
    assert batched[1][1] == pytest.approx(single[1][0], abs=1e-5)


def test_texts_without_letters_are_undetermined(spark, identifier):
    predictions = identifier.predict(
        table(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 😀")])
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {
        row.doc_id: row.score for row in predictions if row.lang_pred == "und"
    } == dict.fromkeys((1, 900, 901, 902), 0)
    assert identifier.predict(table(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "word", "en")], ("en", 1))]
)
def test_fit_handles_zero_or_one_language(spark, rows, expected):
    row = (
        LanguageIdentifier.fit(table(spark, rows))
        .predict(table(spark, [(1, "text")]))
        .first()
    )
    assert (row.lang_pred, row.score) == expected
