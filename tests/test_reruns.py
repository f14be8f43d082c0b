"""Reruns and replays change nothing; inputs that may be missing are skipped."""

import datetime as dt
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from martwright.contracts import TRANSACTIONS
from martwright.plans import reports
from martwright.sources.files import optional_input
from martwright.sources.tables import read_table


def test_missing_input_is_skipped_and_other_errors_raise(spark, tiny):
    assert optional_input(read_table, spark, tiny, "no_such_table") is None
    assert optional_input(read_table, spark, tiny, "raw_stores") is not None

    def broken(*_):
        raise AnalysisException("made-up failure")

    with pytest.raises(AnalysisException):
        optional_input(broken)


def test_quarantine_puts_every_row_in_exactly_one_side(spark, sf001):
    raw = read_table(spark, sf001, "raw_transactions").select(*TRANSACTIONS.columns, "src_file")
    good, bad = reports.quarantine_split(raw)
    assert good.count() + bad.count() == raw.count()
    assert bad.where(F.size("reasons") == 0).count() == 0
    assert good.exceptAll(raw).count() == 0
