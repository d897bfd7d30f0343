"""All keys and passwords in this module are fake test data."""

import random
import re

import numpy as np

from tests.builders import table
from tests.llm.corpus import sha256
from tripmesh.llm.randomness import ENCODINGS, score_randomness, drop_nonrandom_tokens

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
NON_SECRET_STRINGS = [
    "internationalization_and_localization",
    "AbstractSingletonProxyFactoryBean",
    "/usr/local/share/applications/office",
    "Donaudampfschifffahrtsgesellschaft",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "MAX_CONNECTIONS_PER_EXECUTOR",
    "how-to-bake-bread-at-home-in-2024",
    "31415926535897932384626433",
    "-" * 40,
    "x1" * 20,
]


def find_secrets_by_regex(text):
    spans = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_p_values_of_random_strings_are_approximately_uniform(spark):
    rng = random.Random(2)
    tokens = [
        ("".join(rng.choices(ENCODINGS[name], k=64)),)
        for name in ("hex", "base32", "base62")
        for _ in range(700)
    ]
    p_values = (
        score_randomness(table(spark, tokens, "token string"))
        .toArrow()["p_value"]
        .to_numpy()
    )
    assert all(
        abs(np.mean(p_values < alpha) - alpha) < 0.1 * alpha**0.5 + 0.01
        for alpha in (0.01, 0.1, 0.5, 0.9)
    )


def test_cutoffs_match_benjamini_hochberg(spark):
    rng = np.random.default_rng(3)
    bins_by_length = {
        length: np.sort(rng.integers(0, 70, 300))[::-1] for length in (25, 50, 100)
    }
    rows = [
        (length, 10 ** (-(p_bin + 0.5) / 20))
        for length, bins in bins_by_length.items()
        for p_bin in bins.tolist()
    ]
    retained_counts = (
        drop_nonrandom_tokens(table(spark, rows, "length int, p_value double"), 0.1, 20)
        .groupBy("length")
        .count()
    )
    significance_masks = [
        10 ** (-bins / 20) <= 0.1 / 2**band * np.arange(1, 301) / 300
        for band, bins in enumerate(bins_by_length.values())
    ]
    assert dict(retained_counts.collect()) == {
        length: 299 - np.flatnonzero(mask)[-1]
        for length, mask in zip(bins_by_length, significance_masks)
    }
