"""Repeated rows are found by a digest of the whole row."""

from martwright.plans.reports import row_digest


def test_only_equal_rows_share_a_digest_and_none_is_longer(spark):
    rows = [("a", None), ("a", ""), ("a", "-"), ("a-", None), (None, "a"), ("1:a", None), ("a1", ":b"), ("a", "1:b"), (None, None), ("é" * 5000, "x")]
    table = spark.createDataFrame([*rows, *rows], "a string, `b.c` string")
    found = [bytes(r[0]) for r in table.select(row_digest(table.columns)).collect()]
    assert found[:len(rows)] == found[len(rows):] and len(set(found)) == len(rows)
    assert {len(d) for d in found} == {32}
