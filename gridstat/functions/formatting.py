"""Column expressions that turn numbers into report text.

Rounding is half away from zero on the decimal value, then the text is
formatted; NULL numbers give NULL text. A negative value that rounds to zero
keeps its sign (-0.00), as printf-style formatting does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded(c: str | Column, decimals: int) -> Column:
    """Half-away-from-zero rounding of the decimal value."""
    return F.round(_col(c).cast("double"), decimals)


def with_separators(c: str | Column, decimals: int = 0) -> Column:
    """Text with ',' every three digits and a fixed number of decimals."""
    x = _col(c).cast("double")
    text = F.format_number(rounded(x, decimals), decimals)
    negative_zero = (x < 0) & (rounded(x, decimals) == 0)
    return F.when(negative_zero, F.concat(F.lit("-"), text)).otherwise(text)


def fixed(c: str | Column, decimals: int) -> Column:
    """Text with a fixed number of decimals and no separators."""
    x = _col(c).cast("double")
    return F.when(x.isNotNull(), F.format_string(f"%.{decimals}f", x))
