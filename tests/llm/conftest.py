"""A session and a helper for small tables of made-up texts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return session


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents (doc_id, text, lang, source, n_chars) from texts or from {doc_id: text}."""

    def build(texts):
        rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
        return spark.createDataFrame(
            [(i, t, "en", "made up", len(t or "")) for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars int",
        )

    return build
