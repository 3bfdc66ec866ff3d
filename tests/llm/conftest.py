import pytest
from tests.conftest import data_dir


@pytest.fixture(scope="session")
def documents(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
