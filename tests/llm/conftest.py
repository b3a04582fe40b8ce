"""Fixtures for the sample corpus."""

import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir(tables_root):
    """Return the directory containing 1,000 documents and their related tables."""
    return os.path.join(tables_root, "sf0.01")
