"""Shared fixtures for tokenizer model paths."""

import pytest

from querytrail.llm import jobs
from querytrail.llm.vocabularies import tokenizer_path


@pytest.fixture(scope="session")
def piece_model():
    return tokenizer_path(jobs.PIECE_MODEL)


@pytest.fixture(scope="session")
def byte_pair_model():
    return tokenizer_path(jobs.BYTE_PAIR_MODEL)
