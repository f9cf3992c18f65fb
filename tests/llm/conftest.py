import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Use fewer shuffle partitions, since these operators run many stages and the test tables are tiny."""
    configure({"spark.sql.shuffle.partitions": "3"})
