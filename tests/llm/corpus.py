"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from creditloom.llm.texts import TextBatch
from creditloom.runtime import create_metadata_df

# Syllables of four synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni mo so".split(),
    "ru": "ру ра до ми ле ст ов ка не жи".split(),
    "sk": "sk ør en tt øy ga vi er lø hv".split(),
    "zo": "zo ze ll ou qu ai es ph wy br".split(),
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    """row row_id row_key size count label digest score part rank tokens window start
    kind value names first stays n_rows lang_pred n_replaced a.b""".split()
)


def words(seed: int, n_words: int, language: str = "ka") -> list[str]:
    """Generate random words in the given language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int, language: str = "ka") -> str:
    """Generate a text of space-separated random words."""
    return " ".join(words(seed, n_words, language))


# Null, empty, blank and very long texts, duplicate texts, a duplicate row and a null ID.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (904, generate_text(904, 60_000)),
    (905, "Twin ✓ text, équal 😀"),
    (906, "Twin ✓ text, équal 😀"),
    (907, "kaki tanimo sokuta"),
    (907, "kaki tanimo sokuta"),
    (None, "moso kanati tuki"),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a three-partition DataFrame of ID, text, extra fields and ``COLLIDING_COLUMNS``."""
    df = create_metadata_df(
        spark, rows, f"doc_id long, text string {extra_schema and ','} {extra_schema}"
    )
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in COLLIDING_COLUMNS)
    ).repartition(3)


def make_text_batch(texts: Iterable[str | None]) -> TextBatch:
    """Wrap texts in an Arrow-backed ``TextBatch``, as a Spark task would process them."""
    return TextBatch.of(pa.array(texts, pa.string()))
