"""Fixtures for building small corpora. All test texts are synthetic."""

import pytest
from pyspark.sql import functions as F

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "place positions removal spans n_words fingerprint component_id cell root score verdict "
    "row_key words start hash item tag shift range shard slot piece length ids offset bucket "
    "home matches toxic profile a.b"
).split()


@pytest.fixture
def corpus(frame):
    """Return a factory that builds a multi-partition corpus from a dict or (id, text) pairs."""

    def build_corpus(texts):
        pairs = texts.items() if isinstance(texts, dict) else texts
        return frame("doc_id long, text string", *pairs).repartition(3)

    return build_corpus


@pytest.fixture
def cluttered():
    """Return a helper that adds a map column and null columns whose names could collide."""

    def add_extra_columns(df):
        null_columns = [
            F.lit(None).cast("string").alias(name) for name in CLASHING_NAMES
        ]
        return df.select(
            *null_columns, "*", F.create_map(F.lit(1), F.lit(2)).alias("notes")
        )

    return add_extra_columns
