import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import documents, edge_case_rows, with_conflicting_columns


@pytest.fixture(params=["odd", "empty"])
def awkward(request, spark, no_broadcasts):
    """Return edge-case or empty input, both as a list of rows and as a DataFrame with conflicting column names."""
    rows = edge_case_rows() if request.param == "odd" else []
    return rows, with_conflicting_columns(documents(spark, rows))


@pytest.fixture(scope="session")
def sample_texts(sample_folder) -> dict[int, str]:
    table = pq.read_table(f"{sample_folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
