"""Small test corpora and naive reference implementations of the operators. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession

from lanewise.llm.tables import CORPUS_SCHEMAS
from tests.building import create_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "key",
    "row_id",
    "kept",
    "score",
    "size",
    "first",
    "count",
    "path",
    "pieces",
    "origin",
    "a.b",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [
    "an",
    "ber",
    "co",
    "de",
    "el",
    "fi",
    "gu",
    "ha",
    "ir",
    "jo",
    "ka",
    "lu",
    "mé",
    "no",
    "pra",
    "ve",
    "wy",
]


def generate_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_changes: int) -> str:
    """Replace ``n_changes`` randomly chosen words in the text with new ones."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_LOWER))


def get_shingles(words: Sequence[str], size: int) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], *, clashing: bool = False
) -> DataFrame:
    """Create a multi-partition DataFrame from rows of document ID, text and optional source."""
    docs = create_df(
        spark, "doc_id bigint, text string, source string", rows
    ).repartition(3)
    return (
        docs.selectExpr("*", *(f"'extra' as `{name}`" for name in CONFLICTING_COLUMNS))
        if clashing
        else docs
    )


def create_corpus_views(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in CORPUS_SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection
