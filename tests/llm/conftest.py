"""Corpus and tokenizer fixtures for the corpus operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from faremill.llm import links, queries
from faremill.llm.byte_pairs import BytePairEncoder
from tests.llm import made_up


@pytest.fixture(scope="session")
def corpus(medium_archive) -> str:
    return medium_archive


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> dict[int, str]:
    table = pq.read_table(f"{corpus}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="session")
def odd_docs(spark):
    return made_up.with_clashing_columns(
        made_up.create_documents_df(spark, made_up.make_edge_case_rows()).coalesce(2)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return made_up.documents(spark, [])


@pytest.fixture
def tile_counts(monkeypatch) -> list[int]:
    """Reduce the block size and record the number of tiles from each ``plan_tiles`` call."""
    counts, original_plan_tiles = [], links.plan_tiles

    def plan_tiles_spy(*args):
        assignments_df, tiles_df = original_plan_tiles(*args)
        counts.append(tiles_df.count())
        return assignments_df, tiles_df

    monkeypatch.setattr(links, "BLOCK_NODES", 40)
    monkeypatch.setattr(links, "plan_tiles", plan_tiles_spy)
    return counts


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(queries.tokenizer_file(queries.BYTE_PAIR_FILE))


@pytest.fixture(scope="session")
def encoder() -> BytePairEncoder:
    return BytePairEncoder(queries.tokenizer_file(queries.BYTE_PAIR_FILE))
