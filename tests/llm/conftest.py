import pytest

from skyledger.llm import recipe
from skyledger.llm.documents import BENCHMARK_SCHEMA
from skyledger.llm.pretokens import read_tokenizer
from skyledger.sources.tables import local_table
from tests.llm.corpus import documents


@pytest.fixture
def write_corpus(spark, tmp_path):
    """Return a function that writes the documents and benchmark tables and returns their directory."""

    def write_tables(rows, items=()):
        documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
        local_table(spark, items, BENCHMARK_SCHEMA).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_tables


@pytest.fixture(scope="session")
def byte_tokenizer():
    return read_tokenizer(recipe.COUNTING_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return read_tokenizer(recipe.OUTPUT_TOKENIZER)
