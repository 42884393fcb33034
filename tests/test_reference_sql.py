"""Every query with reference SQL returns what the SQL returns, at the smallest scale."""

import pytest

from fareline.plans import queries
from fareline.plans.reference_sql import reference_sql
from tests.compare import compare, duck

REFERENCE = reference_sql()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_query_matches_reference_sql(spark, folder, con, name):
    ok, message = compare(getattr(queries, name)(spark, folder), con, REFERENCE[name])
    assert ok, message
