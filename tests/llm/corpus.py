"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
SYLLABLES = "ka lo mi ne ru sta ven or il pe tho ça ür añ".split()
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key KEY_ document size score words host fingerprint secrets token_ids n_tokens copies design "
    "removed_lines _record _candidate _candidate_key repeats count a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two Words",
    "non\xa0breaking\u2003and\x1cother\x85spaces \x00 here",
    "İSTANBUL Straße ǅ 🙂👩\u200d🔬 数据 \U0001d54f it's WE'LL 12,345.6",
    "\n\nline\r\nline\r\n\nline\n",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, length: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
    )


def frame(spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    ).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of `(doc_id, text[, source])` plus columns to expose name collisions."""
    return frame(spark, rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("own"))
    )


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Enumerate `texts`, then add edge-case texts, a duplicate row, a reused ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, prose(901, 60)), (None, rows[0][1]), (None, None)]


def assert_same_multiset(actual: Iterable, expected: Iterable) -> None:
    assert Counter(map(tuple, actual)) == Counter(map(tuple, expected))
