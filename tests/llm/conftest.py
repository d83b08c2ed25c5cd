"""Fixtures for the corpus tests."""

import pytest

from wellbook.llm.corpus import add_to_worker_pythonpath


@pytest.fixture(scope="session", autouse=True)
def workers_import_the_library(spark):
    """Add the library to the workers' PYTHONPATH so the tests can run from any directory."""
    add_to_worker_pythonpath(spark)
