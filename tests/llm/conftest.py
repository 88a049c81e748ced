"""Shared corpus fixtures and Hypothesis settings."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, settings

from tests.llm.corpora import edge_case_items, edge_case_rows, write_corpus
from tests.support import data_folder

settings.register_profile(
    "repeatable",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    labels = [(n, int(n not in (5, 16, 17))) for n in range(19)] + [
        (6, 0),
        (7, None),
        (None, 1),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("awkward"), edge_case_rows(), edge_case_items(), labels
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no_documents"), [])


@pytest.fixture(params=["generated", "awkward", "empty"])
def any_corpus(request, spark, sharded, awkward_corpus, empty_corpus) -> tuple:
    """Return a session and corpus directory. The edge-case corpus runs without broadcast joins."""
    return {
        "generated": (spark, data_folder("sf0.01")),
        "awkward": (sharded, awkward_corpus),
        "empty": (spark, empty_corpus),
    }[request.param]
