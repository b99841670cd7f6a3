import pytest

from tests.llm.corpus import read_stored_rows


@pytest.fixture(scope="session")
def sample_dir(sample_data):
    return sample_data.folder


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the sample corpus texts, keyed by ``doc_id``."""
    return dict(sorted(read_stored_rows(sample_dir, "documents", "doc_id", "text")))


@pytest.fixture(scope="session")
def sample_sql(sample_data, sample_dir):
    sample_data.duckdb.read_parquet(f"{sample_dir}/documents.parquet").create_view(
        "documents"
    )
    return sample_data.rows
