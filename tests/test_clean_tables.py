"""The cleaners and the summary against answers worked out in plain Python."""

import pytest

from paylens.plans import jobs
from tests import expected_tables
from tests.conftest import data_dir
from tests.oracle import normalise


def arrow_rows(table):
    return [tuple(r.values()) for r in table.to_pylist()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_transactions(spark, scale):
    got = jobs.clean_transactions(spark, data_dir(scale))
    assert got.columns == expected_tables.PAYMENT
    assert normalise(got.collect()) == normalise(arrow_rows(expected_tables.clean_payments(data_dir(scale))))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_transactions_lenient(spark, scale):
    got = jobs.clean_transactions_lenient(spark, data_dir(scale)).collect()
    assert normalise(got) == normalise(expected_tables.lenient_payments(data_dir(scale)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_transaction_summary(spark, scale):
    got = jobs.transaction_summary(spark, data_dir(scale))
    expected = expected_tables.summary(data_dir(scale))
    assert got.columns == expected.column_names
    assert normalise(got.collect()) == normalise(arrow_rows(expected))
