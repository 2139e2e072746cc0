"""Arithmetic in which null is the only marker of a missing value and infinity is a value."""

from __future__ import annotations

POS_INF = "double('Infinity')"
NEG_INF = "double('-Infinity')"

# A spread this small, relative to the mean, is floating-point noise.
CONSTANT_TOLERANCE = 1e-9


def defined(value: str) -> str:
    """The value, or null where it is undefined (NaN)."""
    return f"nanvl({value}, NULL)"


def is_finite(value: str) -> str:
    """True for ordinary numbers, false for infinities and NaN, null for null."""
    return f"(abs({value}) < {POS_INF})"


def is_infinite(value: str) -> str:
    """True for infinity of either sign."""
    return f"(abs({value}) = {POS_INF})"


def finite_or_null(value: str) -> str:
    """The value if it is an ordinary number, else null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def replace_infinite(value: str, replacement: float) -> str:
    """The value with both infinities replaced; null stays null."""
    return f"IF({is_infinite(value)}, double({replacement}), {value})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide so that x/0 is infinity with the sign of x, and 0/0 is null."""
    by_zero = f"({numerator}) * {POS_INF}"
    return defined(
        f"IF(({denominator}) = 0, {by_zero}, try_divide({numerator}, {denominator}))"
    )


def round_half_up(value: str, decimals: int) -> str:
    """Round half away from zero without the detour through ``BigDecimal`` that ``round`` takes.

    Values too large to carry that many decimals, infinities among them, stay as they are.
    """
    scaled = f"abs({value}) * 1e{decimals}"
    return f"IF({scaled} < 1e18, sign({value}) * floor({scaled} + 0.5D) / 1e{decimals}, {value})"


def has_variance(std_dev: str, mean: str) -> str:
    """True unless the standard deviation is so small that the column counts as constant."""
    return f"({std_dev} > {CONSTANT_TOLERANCE} * (1 + abs({mean})))"
