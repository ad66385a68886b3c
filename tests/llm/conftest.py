from __future__ import annotations

from collections.abc import Callable

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from assaylake.llm.queries import TOKENIZER
from assaylake.llm.tokenization import get_vocabulary_path
from tests.llm.corpus import make_edge_case_documents


@pytest.fixture(scope="session")
def odd(spark) -> DataFrame:
    return make_edge_case_documents(spark)


@pytest.fixture(scope="session")
def empty(odd) -> DataFrame:
    return odd.limit(0)


@pytest.fixture(scope="session")
def tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def labelled(tables) -> pd.DataFrame:
    """Return the sf0.01 documents joined with their labels, indexed by ``doc_id``."""
    docs, labels = (
        pd.read_parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels")
    )
    return docs.merge(labels, how="left").set_index("doc_id").sort_index()


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return get_vocabulary_path(TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_file) -> Callable[[str], list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
