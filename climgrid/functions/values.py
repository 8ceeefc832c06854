"""Cell values: no-data masking, validity and fill-value parsing.

``raw`` is the stored float32 number and ``value`` is ``raw`` with the
file's fill value turned into NULL.  The comparison is made in float32, so a
fill of ``1e20`` matches cells stored as float32 ``1e20``.  NaN is kept as
NaN; a NULL fill masks nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The data variables every extraction recognises, in no particular order.
KNOWN_VARIABLES = ("tasmin", "tasmax", "pr")

FILL_ATTRIBUTE = "_FillValue"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def masked(raw="raw", fill="fill_value") -> Column:
    """``raw`` with cells equal to ``fill`` (as float32) set to NULL."""
    return F.when(~is_fill(raw, fill), _col(raw).cast("float"))


def is_valid(value="value") -> Column:
    """True when a value is neither NULL nor NaN."""
    value = _col(value)
    return value.isNotNull() & ~F.isnan(value)


def is_fill(raw="raw", fill="fill_value") -> Column:
    """True when the stored number equals the fill value; false for a NULL fill."""
    raw, fill = _col(raw), _col(fill)
    return F.coalesce(fill.isNotNull() & (raw.cast("float") == fill.cast("float")),
                      F.lit(False))


def parse_fill(text) -> Column:
    """First comma-separated element of an attribute's text, as float32.

    NULL when the text is NULL or its first element is not a number.
    """
    first = F.trim(F.split(_col(text), ",").getItem(0))
    return first.try_cast("double").cast("float")


def first_attribute(attrs="attrs", name: str = FILL_ATTRIBUTE) -> Column:
    """Value of the first attribute called exactly ``name``, or NULL."""
    hits = F.filter(_col(attrs), lambda a: a["name"] == F.lit(name))
    return F.try_element_at(hits, F.lit(1))["value"]
