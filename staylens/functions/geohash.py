"""Geohash cells as Catalyst expressions.

A point falls in the cell whose grid indices are
``x = floor((lng + 180) / 360 * 2**lng_bits)`` and
``y = floor((lat + 90) / 180 * 2**lat_bits)``. The geohash interleaves the bits
of x and y from the top, longitude first, and spells each group of five bits
with the base-32 alphabet below. Lower cell edges are inclusive, so the
formula equals the usual bisection encoding. Everything is integer arithmetic
on columns: no Python worker, and the expressions fuse into codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-32 alphabet of geohash text, in digit order (0 = '0', 31 = 'z').
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Regex of a well-formed lower-case geohash of a given length.
def geohash_pattern(precision: int) -> str:
    return "^[" + GEOHASH_ALPHABET + "]{" + str(precision) + "}\\z"


def grid_bits(precision: int) -> tuple[int, int]:
    """Number of longitude and latitude bits for a geohash of ``precision`` chars."""
    total = 5 * precision
    lng_bits = (total + 1) // 2
    return lng_bits, total - lng_bits


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_point(lat: Column | str, lng: Column | str) -> Column:
    """True for a non-NULL, non-NaN point with lat in [-90, 90) and lng in [-180, 180)."""
    lat, lng = _col(lat), _col(lng)
    return (
        lat.isNotNull()
        & lng.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lng)
        & (lat >= -90.0)
        & (lat < 90.0)
        & (lng >= -180.0)
        & (lng < 180.0)
    )


def _clamped_index(v: Column, bits: int) -> Column:
    """A grid index forced into [0, 2**bits): rounding at the upper edge gives the last cell,
    and invalid input (NULL, NaN) gives 0, which callers mask out."""
    return F.coalesce(F.least(F.greatest(v, F.lit(0)), F.lit((1 << bits) - 1)), F.lit(0)).cast("int")


def grid_x(lng: Column | str, precision: int = 4) -> Column:
    """Longitude grid index of a valid longitude."""
    lng_bits, _ = grid_bits(precision)
    x = F.floor((_col(lng) + F.lit(180.0)) / F.lit(360.0) * F.lit(float(1 << lng_bits)))
    return _clamped_index(x, lng_bits)


def grid_y(lat: Column | str, precision: int = 4) -> Column:
    """Latitude grid index of a valid latitude."""
    _, lat_bits = grid_bits(precision)
    y = F.floor((_col(lat) + F.lit(90.0)) / F.lit(180.0) * F.lit(float(1 << lat_bits)))
    return _clamped_index(y, lat_bits)


def _lookup(table: Column, index: Column) -> Column:
    """Element ``index`` (0-based) of a literal array; NULL for a NULL or out-of-range index.

    The lookup must be safe for every row: the optimizer may evaluate it in a
    filter before the conditions that exclude out-of-grid cells. The explicit
    NULL test matters too: ``element_at`` on a literal array has been seen to
    return the last element for a NULL index computed by a conditional
    expression.
    """
    return F.when(index.isNotNull(), F.try_element_at(table, index + 1))


def _spread(v: int) -> int:
    """Bits of ``v`` moved to the even positions (bit i to bit 2i)."""
    out, i = 0, 0
    while v >> i:
        out |= ((v >> i) & 1) << (2 * i)
        i += 1
    return out


def _spread_table(bits: int) -> list[int]:
    return [_spread(i) for i in range(1 << bits)]


def interleave(x: Column, y: Column, precision: int = 4, in_range: bool = False) -> Column:
    """Cell number: bits of x and y interleaved from the top, x first.

    Each coordinate's bits are spread to every other position by one lookup
    in a table generated from the rule above, so the expression stays small
    enough for whole-stage code generation.
    """
    lng_bits, lat_bits = grid_bits(precision)
    table = F.lit(_spread_table(lng_bits))
    look = (lambda t, i: F.element_at(t, i + 1)) if in_range else _lookup
    sx = look(table, x.cast("int")).cast("long")
    sy = look(table, y.cast("int")).cast("long")
    if (lng_bits + lat_bits) % 2 == 0:
        return F.shiftleft(sx, 1).bitwiseOR(sy)
    return sx.bitwiseOR(F.shiftleft(sy, 1))


def _pair_table() -> list[str]:
    """Every 10-bit value spelled as two geohash characters."""
    return [GEOHASH_ALPHABET[i >> 5] + GEOHASH_ALPHABET[i & 31] for i in range(1024)]


def spell(code: Column, precision: int = 4, in_range: bool = False) -> Column:
    """Spell a cell number as ``precision`` geohash characters, two characters per lookup."""
    pairs = F.lit(_pair_table())
    look = (lambda t, i: F.element_at(t, i + 1)) if in_range else _lookup
    parts = []
    remaining = precision
    while remaining > 0:
        take = 2 if remaining >= 2 else 1
        shift = 5 * (remaining - take)
        if take == 2:
            parts.append(look(pairs, F.shiftright(code, shift).bitwiseAND(F.lit(1023)).cast("int")))
        else:
            digit = F.shiftright(code, shift).bitwiseAND(F.lit(31))
            parts.append(F.substring(F.lit(GEOHASH_ALPHABET), (digit + 1).cast("int"), 1))
        remaining -= take
    return F.concat(*parts)


def geohash(lat: Column | str, lng: Column | str, precision: int = 4) -> Column:
    """Geohash text of (lat, lng); NULL for invalid or out-of-range points.

    Grid indices are always in range, so the table lookups need no guards
    and the point test is applied once, around the result. This keeps the
    expression small enough for whole-stage code generation even when a
    pushed-down filter repeats it.
    """
    code = interleave(grid_x(lng, precision), grid_y(lat, precision), precision, in_range=True)
    return F.when(valid_point(lat, lng), spell(code, precision, in_range=True))


def is_geohash(c: Column | str, precision: int = 4) -> Column:
    """True when the text is exactly ``precision`` lower-case geohash characters."""
    return F.coalesce(_col(c).rlike(geohash_pattern(precision)), F.lit(False))


def cell_code(c: Column | str, precision: int = 4) -> Column:
    """Cell number of a geohash text (inverse of :func:`spell`); text must be valid."""
    c = _col(c)
    out = None
    for i in range(precision):
        digit = (F.instr(F.lit(GEOHASH_ALPHABET), F.substring(c, i + 1, 1)) - 1).cast("long")
        term = F.shiftleft(digit, 5 * (precision - 1 - i))
        out = term if out is None else out.bitwiseOR(term)
    return out


def cell_xy(code: Column, precision: int = 4) -> tuple[Column, Column]:
    """Grid indices (x, y) of a cell number: de-interleave its bits."""
    lng_bits, lat_bits = grid_bits(precision)
    total = lng_bits + lat_bits
    xs, ys = [], []
    for pos in range(total):
        from_top = pos // 2
        bit = F.shiftright(code, total - 1 - pos).bitwiseAND(F.lit(1))
        if pos % 2 == 0:
            xs.append(F.shiftleft(bit, lng_bits - 1 - from_top))
        else:
            ys.append(F.shiftleft(bit, lat_bits - 1 - from_top))
    x, y = xs[0], ys[0]
    for t in xs[1:]:
        x = x.bitwiseOR(t)
    for t in ys[1:]:
        y = y.bitwiseOR(t)
    return x, y


def geohash_of_xy(x: Column, y: Column, precision: int = 4) -> Column:
    """Geohash text of grid indices; callers keep them inside the grid."""
    return spell(interleave(x.cast("long"), y.cast("long"), precision), precision)
