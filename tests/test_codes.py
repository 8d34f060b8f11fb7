"""Vendor codes compare equal whatever their case and blanks."""

from __future__ import annotations

from gridstat.functions.codes import normalized_code


def test_normalized_code(spark):
    raw = ["AXT", "axt", " BLM", "Cqr ", "c q\tr", "", "   ", None]
    df = spark.createDataFrame([(v,) for v in raw], "vendor_id string")
    got = [r[0] for r in df.select(normalized_code("vendor_id")).collect()]
    assert got == ["AXT", "AXT", "BLM", "CQR", "CQR", None, None, None]
