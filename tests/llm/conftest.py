import pytest


@pytest.fixture
def table(spark):
    """Build a table from rows; ``schema`` as in Spark's DDL."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
