import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(small):
    """Return the sample corpus as a pandas DataFrame indexed by ``doc_id``."""
    return (
        pq.read_table(f"{small.path}/documents.parquet").to_pandas().set_index("doc_id")
    )
