"""Small corpora for tests. All texts, languages, names and credentials in these tests are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.sources.workspace import create_local_dataframe

SYLLABLES = {
    "ka": "ka ki ku ta to na mi ro shi yo".split(),
    "or": "gr orn ul thr ag dum bol ezh urk".split(),
    "él": "él ai lo vé ieu an ph ré sé".split(),
}
SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}
# Inputs that commonly break text processing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "\x00",
    "12 + 34",
    "😀 é e\u0301 İ ΟΔΟΣ 中文\u00a0\u2028x",
    "x" * 30_000,
]


def generate_text(rng: random.Random, n_words: int, lang: str = "ka") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(spark, texts, num_partitions: int = 3):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_local_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(num_partitions)


def collect_ordered_by_doc_id(df, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def write_tables(folder, **tables: list[dict]) -> str:
    """Write all four corpus tables. Omitted tables are empty and omitted columns are null."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(schema)),
            f"{folder}/{name}.parquet",
        )
    return str(folder)
