import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tickerloom.llm.tokenizer import DEFAULT_TOKENIZER_FILE


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Path to a sample corpus of 200 documents in four languages."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, str]:
    return dict(
        zip(
            *pq.read_table(
                f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"]
            )
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER_FILE))
