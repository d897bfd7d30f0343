"""Randomness tests for short strings and false discovery rate control, implemented entirely as SQL expressions."""

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tripmesh.functions.sql import evaluate_once, extend, literal, summarize

_ALPHANUMERIC = string.digits + string.ascii_uppercase + string.ascii_lowercase

# Alphabets commonly used to encode secret keys, smallest first.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _ALPHANUMERIC,
    "base64": "+/" + _ALPHANUMERIC,
    "base64url": "-_" + _ALPHANUMERIC,
}

# Pooling symbols into classes preserves the uniformity test's power on strings shorter than their alphabet.
_SYMBOL_CLASSES = ("[0-9]", "[A-Z]", "[aeiou]", "[b-df-hj-np-tv-z]", "[^0-9A-Za-z]")
_LEVELS_PER_DECADE = 20
_MIN_P_VALUE = "1e-15"


def score_randomness(candidates_df: DataFrame) -> DataFrame:
    """Add each `token`'s `encoding` and a `p_value` for the null hypothesis of independent, uniform symbols.

    The encoding is the smallest alphabet containing all of the token's symbols; tokens that match none are dropped.
    Four tests are combined using Fisher's method: chi-squared uniformity over symbols and over symbol classes, runs
    above and below the alphabet's midpoint, and serial correlation of adjacent symbols.
    """
    when_clauses = " ".join(
        f"WHEN token RLIKE '^[{alphabet}]++$' THEN struct('{name}' AS name, '{alphabet}' AS alphabet)"
        for name, alphabet in ENCODINGS.items()
    )
    df = extend(candidates_df, code=evaluate_once(f"CASE {when_clauses} END")).filter(
        "code IS NOT NULL"
    )
    df = extend(
        df,
        encoding="code.name",
        n="double(length(token))",
        k="double(length(code.alphabet))",
    )
    df = extend(
        df,
        symbols=evaluate_once(
            "transform(split(token, ''), symbol -> instr(code.alphabet, symbol) - 1)"
        ),
    )
    df = extend(df, sums=evaluate_once(_SYMBOL_STATS_SQL))
    p_values = [
        _symbol_uniformity_p_value(),
        _class_uniformity_p_value(),
        _runs_test_p_value(),
        _serial_correlation_p_value(),
    ]
    df = extend(
        df,
        x=evaluate_once(
            " + ".join(
                f"-ln(greatest({p_value}, {_MIN_P_VALUE}))" for p_value in p_values
            )
        ),
    )
    df = extend(df, p_value="least(exp(-x) * (1 + x + x * x / 2 + x * x * x / 6), 1D)")
    return df.select(*candidates_df.columns, "encoding", "p_value")


def drop_nonrandom_tokens(
    scored_df: DataFrame, fdr: float, min_length: int
) -> DataFrame:
    """Drop rows whose `p_value` indicates a non-random token under the Benjamini-Hochberg procedure.

    The procedure runs over all rows, with a separate band for each doubling of `length` because test power grows
    with length. In the shortest band, the false discovery rate (the expected fraction of dropped tokens that are truly
    random) is at most `fdr`; the bound halves for each subsequent band. P-values are rounded up to a logarithmic
    grid, so the cutoffs come from a bounded histogram instead of a sort. `scored_df` is read twice.
    """
    binned_df = extend(
        scored_df,
        band=f"floor(log2(length / {min_length}))",
        level=f"floor(-log10(greatest(p_value, {_MIN_P_VALUE})) * {_LEVELS_PER_DECADE})",
    )
    histogram_df = extend(
        summarize(binned_df, ["band", "level"], n="count(*)"),
        share="sum(n) OVER (PARTITION BY band ORDER BY level DESC) / sum(n) OVER (PARTITION BY band)",
    )
    significant_df = histogram_df.filter(
        f"pow(10, -level / {_LEVELS_PER_DECADE}) <= {literal(fdr)} / pow(2, band) * share"
    )
    cutoffs_df = summarize(significant_df, ["band"], cutoff="min(level)")
    filtered_df = binned_df.join(broadcast(cutoffs_df), "band", "left").filter(
        "cutoff IS NULL OR level < cutoff"
    )
    return filtered_df.select(*scored_df.columns)


# Single-pass aggregation over the symbols. `products` wraps around from the last symbol to the first; `runs` does not.
_SYMBOL_STATS_SQL = """aggregate(
    symbols,
    struct(0D AS total, 0D AS squares, 0D AS products, 0D AS high, 0D AS runs, element_at(symbols, -1) AS last),
    (seen, symbol) -> struct(
        seen.total + symbol AS total,
        seen.squares + symbol * symbol AS squares,
        seen.products + symbol * seen.last AS products,
        seen.high + int(symbol >= k / 2) AS high,
        seen.runs + int(seen.runs = 0 OR (symbol >= k / 2) != (seen.last >= k / 2)) AS runs,
        symbol AS last))"""


def _symbol_uniformity_p_value() -> str:
    count = "(n - octet_length(replace(token, symbol)))"
    sum_of_squares = f"aggregate(split(code.alphabet, ''), 0D, (total, symbol) -> total + pow({count}, 2))"
    return _chi_squared_tail(f"({sum_of_squares} * k / n - n)", "(k - 1)")


def _class_uniformity_p_value() -> str:
    class_sizes = [
        f"regexp_count(code.alphabet, '{pattern}')" for pattern in _SYMBOL_CLASSES
    ]
    terms = [
        f"pow(regexp_count(token, '{pattern}'), 2) / greatest({size}, 1)"
        for pattern, size in zip(_SYMBOL_CLASSES, class_sizes)
    ]
    num_classes = " + ".join(f"sign({size})" for size in class_sizes)
    return _chi_squared_tail(
        f"(({' + '.join(terms)}) * k / n - n)", f"({num_classes} - 1)"
    )


def _runs_test_p_value() -> str:
    """Build SQL for the Wald-Wolfowitz runs test.

    If all symbols fall on one side of the midpoint, the p-value is the probability of n identical coin tosses.
    """
    expected_transitions = "(2 * sums.high * (n - sums.high) / n)"
    z_score = f"try_divide(abs(sums.runs - {expected_transitions} - 1), sqrt({expected_transitions} * ({expected_transitions} - 1) / (n - 1)))"
    return f"coalesce(2 * {_normal_tail(z_score)}, pow(0.5D, n - 1))"


def _serial_correlation_p_value() -> str:
    """Build SQL for Knuth's circular serial correlation test, using the coefficient's mean and variance.

    The coefficient is undefined for a constant string, which gets a p-value of 0.
    """
    coefficient = "try_divide(n * sums.products - pow(sums.total, 2), n * sums.squares - pow(sums.total, 2))"
    z_score = (
        f"(abs({coefficient} + 1 / (n - 1)) * (n - 1) * sqrt((n + 1) / (n * (n - 3))))"
    )
    return f"coalesce(2 * {_normal_tail(z_score)}, 0D)"


def _chi_squared_tail(statistic: str, dof: str) -> str:
    """Build SQL for the chi-squared upper tail probability, using the Wilson-Hilferty cube-root approximation."""
    return _normal_tail(
        f"((cbrt({statistic} / {dof}) - 1 + 2 / (9 * {dof})) * sqrt(4.5D * {dof}))"
    )


def _normal_tail(z_score: str) -> str:
    """Build SQL for the standard normal upper tail probability, accurate to 0.3% (Borjesson and Sundberg, 1979)."""
    tail = "exp(-z * z / 2) / sqrt(2 * pi()) / (0.661D * abs(z) + 0.339D * sqrt(z * z + 5.51D))"
    return f"transform(array({z_score}), z -> IF(z < 0, 1 - {tail}, {tail}))[0]"
