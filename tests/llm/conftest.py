from __future__ import annotations

import pytest

from flowtrace.llm.piece_lattice import PieceModel
from flowtrace.llm.queries import PACKING_TOKENIZER, PIECE_MODEL
from flowtrace.llm.secret_scan import train_tagger
from flowtrace.llm.tokenizing import Vocabulary, tokenizer_file
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    prose,
    write_documents,
)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_documents(tmp_path_factory.mktemp("odd"), make_edge_case_documents())


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(tokenizer_file(PACKING_TOKENIZER))


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel.read(tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="session")
def tagger(spark):
    return train_tagger(
        make_documents_df(spark, (prose(100, seed) for seed in range(100)))
    )
