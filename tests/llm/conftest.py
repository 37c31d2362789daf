import pytest
from tokenizers import Tokenizer

from netlapse.llm.queries import TOKENIZER
from netlapse.llm.vocabularies import resolve_tokenizer_path
from netlapse.operators import joins
from tests.llm.documents import make_documents, edge_case_rows, with_clashing_columns


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    """Return a function that computes reference token IDs with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def odd(spark):
    return with_clashing_columns(make_documents(spark, edge_case_rows()))


@pytest.fixture
def nothing(spark):
    return make_documents(spark, [])


@pytest.fixture
def without_broadcasts(configure, monkeypatch):
    """Disable broadcast joins to exercise the code paths used for large inputs."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
