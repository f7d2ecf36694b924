from __future__ import annotations

import pytest

from tidelog.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("tidelog-text-tests", cores="8")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts; every text is made up for the test."""

    def build(texts, sources=None):
        rows = [
            (i, text, "en", sources[i] if sources else f"s{i % 3}", len(text or ""), "extra")
            for i, text in enumerate(texts)
        ]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, words string"
        )

    return build
