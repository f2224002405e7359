"""Column expressions for fee lists packed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def max_listed_fee(listed, sep: str = ", ") -> Column:
    """Largest number in a ``sep``-separated list such as ``"0.0, 500000.0"``.

    A single item that is not a number makes the whole result null, as does
    a null or empty list.
    """
    text = F.col(listed) if isinstance(listed, str) else listed
    items = F.split(text, sep)
    values = F.transform(items, lambda x: x.try_cast("double"))
    broken = F.exists(values, lambda v: v.isNull())
    return F.when(text.isNull() | (text == "") | broken, F.lit(None).cast("double")).otherwise(
        F.array_max(values))
