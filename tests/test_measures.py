"""Measure rates on made-up flags."""

from __future__ import annotations

from careloom.operators.measures import practice_measure_rates


def test_rates(spark):
    columns = "practice_id string, measure_id string, denominator boolean, denominator_exclusion boolean, denominator_exception boolean, numerator boolean, numerator_exclusion boolean"
    rows = [
        ("p", "m", True, None, None, True, None), ("p", "m", True, False, True, True, False), ("p", "m", True, False, True, False, False),
        ("p", "m", True, True, False, True, False), ("p", "m", True, False, False, True, True), ("p", "m", None, False, True, True, False),
        (None, "m", True, False, True, False, False), (None, "m", False, False, False, False, False),
    ]
    found = {r.practice_id: tuple(r)[2:] for r in practice_measure_rates(spark.createDataFrame(rows, columns)).collect()}
    assert found == {"p": (6, 4, 2, 1, 2 / 3), None: (2, 1, 0, 1, None)}
