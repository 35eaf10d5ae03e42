"""Null-safe predicates used by the validation rules.

In SQL a comparison with NULL is NULL, which would let a row drop out of both
the valid and the quarantine output. Every predicate here is wrapped so that it
is always true or false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def holds(condition: Column) -> Column:
    """True only when the condition is true; NULL counts as false."""
    return F.coalesce(condition, F.lit(False))


def greater_than(c: Column | str, bound: float) -> Column:
    """True when the value is present and strictly above the bound."""
    return holds(_col(c) > F.lit(bound))


def one_of(c: Column | str, allowed) -> Column:
    """True when the value equals one of the allowed values exactly."""
    return holds(_col(c).isin(*allowed))


def positive_integer(c: Column | str, tolerance: float) -> Column:
    """True when the value is present, above zero, finite and its fractional
    part is at most the tolerance.

    The test is one-sided and never rounds: 1.0000005 passes while 1.9999995
    fails. The remainder of an infinity is NaN, which is never at most the
    tolerance, so infinities fail.
    """
    c = _col(c)
    return holds((c > F.lit(0.0)) & ((c % F.lit(1.0)) <= F.lit(tolerance)))


def within_tolerance(a: Column | str, b: Column | str, tolerance: float) -> Column:
    """Absolute, inclusive closeness of two doubles.

    Both values must be present and not NaN; equal infinities are close.
    """
    a, b = _col(a), _col(b)
    both = a.isNotNull() & b.isNotNull() & ~F.isnan(a) & ~F.isnan(b)
    return holds(both & ((a == b) | (F.abs(a - b) <= F.lit(tolerance))))
