import pytest
from rows import SCHEMA, made_documents


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(made_documents(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
