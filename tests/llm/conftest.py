import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir):
    """A function that reads columns of a sample table as tuples, without Spark."""

    def read_columns(table_name, *columns):
        table = pq.read_table(
            f"{sample_dir}/{table_name}.parquet", columns=list(columns)
        )
        return [tuple(row.values()) for row in table.to_pylist()]

    return read_columns
