"""Clean-up of short code columns delivered by several feeds.

Meter vendors send the same code in different case and with stray blanks
(" BLM", "axt", "Cqr "). Codes are compared after upper-casing and removing
every whitespace character; a code that is empty after that is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_code(col: str | Column) -> Column:
    """Upper-case ``col`` with all whitespace removed; empty codes become NULL."""
    c = F.upper(F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"\s+", ""))
    return F.when(c != F.lit(""), c)
