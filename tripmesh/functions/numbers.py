"""Strict parsing of numeric strings in input data."""

INTEGER_PATTERN = r"([+-]?[0-9]+)(?:\.0*)?"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def nan_as_null(expr: str) -> str:
    """Replace NaN with null. Apply this before comparisons, since Spark orders NaN above every number."""
    return f"nanvl({expr}, NULL)"


def is_blank(text: str) -> str:
    """Check whether a string is null, empty or only spaces."""
    return f"coalesce(trim({text}) = '', true)"


def integer(text: str) -> str:
    """Parse optionally signed digits as a bigint, returning null for anything else."""
    return rf"IF({text} RLIKE r'^ *[+-]?[0-9]+ *\z', try_cast({text} AS bigint), NULL)"


def whole_number(text: str) -> str:
    """Parse '7', ' 7' or '7.0' as a bigint. Fractions are never rounded: like invalid text or overflow, they yield null."""
    return (
        rf"try_cast(regexp_extract({text}, r'^ *{INTEGER_PATTERN} *\z', 1) AS bigint)"
    )


def decimal_number(text: str) -> str:
    """Parse a decimal string as a double, or null if invalid. A plain cast would also accept '1d' and 'Infinity'."""
    return rf"IF({text} RLIKE r'^ *{DECIMAL_PATTERN} *\z', try_cast({text} AS double), NULL)"
