"""Test secret scanning. All keys, tokens and passwords here are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from creditloom.llm import queries, randomness

BASE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def random_token(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices(randomness.ENCODINGS[encoding], k=length))


@pytest.mark.parametrize(
    ("statistic", "degrees"),
    [(3.841, 1), (5.991, 2), (7.815, 3), (24.996, 15), (83.675, 64)],
)
def test_chi_squared_tail_matches_five_percent_critical_values(statistic, degrees):
    assert randomness.chi_squared_tail(statistic, degrees) == pytest.approx(
        0.05, abs=1e-4
    )


@pytest.mark.parametrize("encoding", randomness.ENCODINGS)
def test_infers_encoding_and_rarely_rejects_random_tokens(encoding):
    rng = random.Random(1)
    assert randomness.infer_encoding(random_token(rng, encoding, 500)) == encoding
    p_values = [
        randomness.randomness_p_value(random_token(rng, encoding, 32), encoding)
        for _ in range(3000)
    ]
    assert np.mean(np.array(p_values) < 0.01) < 0.02


def test_each_randomness_test_detects_its_target_pattern():
    ascending = list(range(16)) * 3
    alternating = [digit for low in range(8) for digit in (low, low + 8)] * 3
    assert (
        randomness.symbol_uniformity_test([3, 12, 12, 3] * 12, 16)
        < 1e-6
        < randomness.symbol_uniformity_test(ascending, 16)
    )
    assert randomness.serial_correlation_test(ascending, 16) < 1e-4
    assert randomness.runs_test(alternating, 16) < 1e-6
    assert (
        randomness.character_class_test(
            "thequickbrownfoxjumpsoverLazydogs", randomness.ENCODINGS["base62"]
        )
        < 1e-6
    )
