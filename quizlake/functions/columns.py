"""Column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def epoch_diff(end, start) -> Column:
    """``end - start`` in whole seconds, each time first truncated to seconds
    (``unix_timestamp`` semantics); null if either is null."""
    return F.unix_timestamp(_c(end)) - F.unix_timestamp(_c(start))


def ratio(num, den) -> Column:
    """``num / den`` as a double; null when ``den`` is 0 or null."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def pct(num, den) -> Column:
    """``num * 100.0 / den`` in double arithmetic; null when ``den`` is 0 or null."""
    return F.try_divide(_c(num).cast("double") * F.lit(100.0), _c(den).cast("double"))


# An image timestamp is ISO-8601 text; anything else (a number, an object) is
# the wrong JSON type and becomes null rather than a misread epoch.
_ISO_PREFIX = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"


def iso_timestamp(text) -> Column:
    t = _c(text)
    return F.when(t.rlike(_ISO_PREFIX), F.try_to_timestamp(t))


def surrogate_key(*parts) -> Column:
    """Deterministic text id from the parts (same input, same id on every run)."""
    return F.sha2(F.concat_ws("|", *[_c(p).cast("string") for p in parts]), 256).substr(1, 32)


def z_interleave(a, b, bits: int) -> Column:
    """Morton (Z-order) value of two non-negative integers below ``2**bits``:
    bit i of ``a`` goes to bit 2i, bit i of ``b`` to bit 2i+1."""
    a, b = _c(a).cast("long"), _c(b).cast("long")
    z = F.lit(0).cast("long")
    for i in range(bits):
        z = z.bitwiseOR(F.shiftleft(F.shiftright(a, i).bitwiseAND(1), 2 * i))
        z = z.bitwiseOR(F.shiftleft(F.shiftright(b, i).bitwiseAND(1), 2 * i + 1))
    return z
