"""Fixtures for the corpus directories used by report tests."""

from pathlib import Path

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def small_corpus(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.001"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return corpus.write_corpus(tmp_path_factory.mktemp("empty-corpus"))
