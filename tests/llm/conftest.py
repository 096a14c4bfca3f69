"""Fixtures for the sample corpus and the tokenizer."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from shelfcast.llm.byte_level import Vocabulary


@pytest.fixture(scope="session")
def corpus_dir(sample_dir):
    """Return the directory of the 1,000-document corpus with its labels, benchmark, embeddings and conversations."""
    return os.path.join(os.path.dirname(sample_dir), "sf0.01")


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary.source)
