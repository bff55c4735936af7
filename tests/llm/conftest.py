import pytest
from tokenizers import Tokenizer

from tests.conftest import configured
from waveframe.llm import joins
from waveframe.llm.corpus import resolve_tokenizer_path


@pytest.fixture
def like_a_cluster(spark, monkeypatch):
    """Force large-scale query plans on small inputs: small Arrow batches, no auto-broadcast, a low salting threshold."""
    monkeypatch.setattr(joins, "SALT_ROWS", 8)
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 3,
    }
    with configured(spark, settings):
        yield


@pytest.fixture(scope="session")
def byte_bpe():
    return Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def word_bpe():
    return Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
