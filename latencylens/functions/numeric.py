"""Rounding and guarded division shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(x: Column, digits: int) -> Column:
    """Round half away from zero to ``digits`` places on the decimal value ``x`` prints as,
    so ``2.675`` rounds to ``2.68`` although its double lies just below it."""
    return F.round(x, digits)


def half_up_interpolated(x: Column, digits: int) -> Column:
    """Round a non-negative interpolated value half up, treating values within 1e-6 of
    a tie as the tie: an interpolation between two cent values that is exactly on a
    half cent may come out of double arithmetic just below it."""
    scale = float(10**digits)
    return F.floor(x * F.lit(scale) + F.lit(0.5 + 1e-6)) / F.lit(scale)


def exact_mean(x: Column) -> Column:
    """Mean of ``x`` in decimal arithmetic, so a mean of 10.00 and 10.01 is exactly 10.005."""
    return F.avg(x.cast("decimal(28,6)"))


def rounded_mean(x: Column, digits: int) -> Column:
    """The exact mean of ``x`` rounded half up to ``digits`` places, as a double."""
    return F.round(exact_mean(x), digits).cast("double")


def rounded_ratio(total: Column, count: Column, digits: int) -> Column:
    """``total / count`` in decimal arithmetic, rounded half up to ``digits`` places, as a double."""
    return F.round(total.cast("decimal(38,6)") / count, digits).cast("double")


def half_even(x: Column, digits: int = 0) -> Column:
    """Round halves to even, as Python's ``format(x, '.0f')`` prints a number."""
    return F.bround(x, digits)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den``, or 0.0 when the base is zero or missing."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def mean_or_zero(x: Column) -> Column:
    """Mean of non-null ``x``; 0.0 when there is none."""
    return F.coalesce(F.avg(x), F.lit(0.0))


def whole_text(x: Column) -> Column:
    """``x`` printed with no decimals, halves to even, as ``format(x, '.0f')`` prints it.

    NaN prints as ``nan`` and infinities as ``inf``/``-inf``; null stays null.
    """
    return (
        F.when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .otherwise(half_even(x, 0).try_cast("decimal(38,0)").cast("string"))
    )
