"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintcurve.runtime import create_local_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = (
    *(
        "key",
        "row",
        "place",
        "size",
        "count",
        "copies",
        "kept",
        "score",
        "rank",
        "number",
    ),
    *(
        "draw",
        "origin",
        "words",
        "start",
        "band",
        "matches",
        "chunk",
        "label",
        "_route",
        "a.b c",
    ),
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding clashing columns."""
    df = create_local_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    extra_columns = [F.lit("extra").alias(name) for name in CLASHING_NAMES]
    return df.select("*", *extra_columns).repartition(partitions)


def make_random_text(seed: object, num_words: int) -> str:
    """Generate random words so that texts with different seeds share no shingles."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefgé", k=rng.randint(4, 8))) for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object = "x") -> str:
    """Replace the word at each of the given positions with a new word."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"new{tag}at{position}"
    return " ".join(words)


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicates."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or ["*"]).collect()
    return Counter(map(tuple, rows))


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in a data directory as tuples."""
    table = pq.read_table(Path(data_dir, f"{name}.parquet"), columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def word_ngrams(words: list[str], n: int) -> set[tuple[str, ...]]:
    """Return the distinct n-grams of ``n`` consecutive words."""
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
