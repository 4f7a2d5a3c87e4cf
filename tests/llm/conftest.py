import pytest

from tidesift.llm.documents import get_tokenizer_path
from tidesift.llm.queries import PIECE_MODEL
from tidesift.sources.tables import read_table


@pytest.fixture(scope="session")
def piece_model() -> str:
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def sample_texts(spark, data_dir) -> list[str]:
    """Return the sample corpus texts, ordered by ``doc_id``."""
    return (
        read_table(spark, data_dir, "documents")
        .toArrow()
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
