import pytest

from churnkit.llm.common import tokenizer_file


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) pairs, with two columns more."""
    def build(rows):
        full = [(doc_id, text, None, "site", -1) for doc_id, text in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, score long")

    return build


@pytest.fixture(scope="session")
def rank_file():
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="session")
def piece_model():
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="session")
def json_tokenizer():
    return tokenizer_file("byte_bpe_50k.json")
