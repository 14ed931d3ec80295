"""Data directory and vocabulary fixtures for the corpus tests."""

import os

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return corpora.write_data_dir(
        tmp_path_factory.mktemp("odd-corpus"), **corpora.edge_case_tables()
    )


@pytest.fixture(scope="session")
def odd_documents():
    return corpora.edge_case_tables()["documents"]


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpora.write_data_dir(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
