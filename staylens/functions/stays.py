"""Stay-length expressions: nights, night offsets and stay classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stay classes by nights, as (label, lowest nights, highest nights), both
# bounds inclusive. Anything outside every band, NULL included, is
# ``ERRONEOUS_STAY``.
STAY_BANDS: tuple[tuple[str, int, int], ...] = (
    ("short_stay", 1, 1),
    ("standard_stay", 2, 6),
    ("standard_extended_stay", 7, 13),
    ("long_stay", 14, 30),
)
ERRONEOUS_STAY = "erroneous_data"

# The five labels in the order the pivoted summary lists them.
STAY_TYPES: tuple[str, ...] = tuple(b[0] for b in STAY_BANDS) + (ERRONEOUS_STAY,)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nights(check_in: Column | str = "check_in", check_out: Column | str = "check_out") -> Column:
    """Days from check-in to check-out; NULL when either is NULL."""
    return F.datediff(_col(check_out), _col(check_in))


def stay_type(n: Column | str = "nights", bands=STAY_BANDS, otherwise: str = ERRONEOUS_STAY) -> Column:
    """Stay class of a night count, built from ``bands``."""
    n = _col(n)
    expr = None
    for label, lo, hi in bands:
        cond = (n >= lo) & (n <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def night_offsets(n: Column | str = "nights") -> Column:
    """Array [0, 1, ..., n-1]; empty (never NULL) for NULL, zero or negative n.

    ``sequence(0, -1)`` would count down, so non-positive counts are guarded.
    """
    n = _col(n).cast("int")
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def with_children(children: Column | str = "children") -> Column:
    """True when the child count is above 0; NULL counts as no children."""
    return F.coalesce(_col(children) > 0, F.lit(False))
