"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba ke li mo nu ra se ti vo zu ñe qué".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]

# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMNS = "score spans kept label version rate class_id n_words bucket domain copies stats".split()


def make_df(rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame coalesced to two partitions."""
    return SparkSession.active().createDataFrame(list(rows), schema).coalesce(2)


def make_documents(rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    """Create documents from (id, text) pairs, with extra columns to test name collisions."""
    docs = make_df(rows, "doc_id long, text string")
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def words(count: int, seed: int) -> list[str]:
    """Sample ``count`` words from the synthetic vocabulary, with replacement."""
    return random.Random(seed).choices(VOCABULARY, k=count)


def prose(count: int, seed: int) -> str:
    """Generate synthetic sentences with ``count`` words in total."""
    remaining_words = words(count, seed)
    rng = random.Random(-seed)
    sentences = []
    while remaining_words:
        length = rng.randint(5, 15)
        sentences.append(
            " ".join(remaining_words[:length]).capitalize()
            + rng.choice([". ", ". ", ".\n"])
        )
        remaining_words = remaining_words[length:]
    return "".join(sentences).strip()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
