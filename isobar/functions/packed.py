"""Access to the comma-packed measurement groups of a raw line.

A group such as ``WND = '270,1,N,0046,1'`` holds several parts; the archive's
layout puts the value of interest at a fixed position.  Parts count from 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def packed_text(field: str | Column, index: int) -> Column:
    """Part ``index`` of a comma-packed field as text; NULL when the part is absent.

    Cut out at the commas, which takes less than half the time of splitting the
    whole field into an array.
    """
    field = _col(field)
    upto = F.substring_index(field, ",", index + 1)
    if index == 0:
        return upto
    return F.when(F.substring_index(field, ",", index) != field, F.substring_index(upto, ",", -1))


def number(text: str | Column) -> Column:
    """The number a text holds, as a double; NULL when it is none.

    Signs, zero padding and exponents are accepted.  Texts that only a
    programming language takes for numbers (``12f``, ``NaN``, ``Infinity``) are not.
    Whole numbers, which most codes are, need no look at their letters.
    """
    text = _col(text)
    return F.coalesce(text.try_cast("long").cast("double"), F.when(~text.rlike("[A-DF-Za-df-z]"), text.try_cast("double")))


def packed_part(field: str | Column, index: int) -> Column:
    """Part ``index`` of a comma-packed field as a double.

    Signs and zero padding are accepted (``'+0217'`` is 217.0).  NULL when the
    field is NULL, the part is missing or the part is not a number.
    """
    return number(packed_text(field, index))


def precipitation_depth(aa1: str | Column) -> Column:
    """Precipitation depth (tenths of a mm) from the ``AA1`` group.

    ``AA1`` is ``period,depth,condition,quality``.  A NULL or empty group, or one
    without a second part, means no precipitation was reported: 0.0.  A second
    part that is not a number gives NULL, which validation reports as bad.
    """
    depth = packed_text(aa1, 1)
    return F.when(depth.isNull(), F.lit(0.0)).otherwise(number(depth))
