"""Small test corpora. All texts are synthetic, including the malformed ones."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedgate.llm.corpus import SCHEMAS
from tests.support import create_arrow_table, data_folder, create_df

TEXTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "\n\n",
    "x",
    "İSTANBUL ΟΔΟΣ Straße ſ K é ́e 🙂🙂 中文。テスト",
    "It's  they'RE 12 ３４   x　 y \x1c\x1f z\u0085\n\n  w  \n",
    "nul\x00byte ﻿ � <|endoftext|> <|startoftext|>",
    "a" * 3000,
    "same text twice",
    "same text twice",
]


def generate_text(seed: int, n_words: int, vocab_size: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def build_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, boundary ids, a duplicate row, an id with two texts and a null id."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(0, 60_000, 3000)], 1000))
    return rows + [
        (-(2**63), "least id"),
        (2**63 - 1, "last id"),
        rows[5],
        (1009, "other text"),
        (None, "no id"),
    ]


def texts(spark: SparkSession, rows) -> DataFrame:
    return create_df(spark, rows, TEXTS_SCHEMA).repartition(3)


def with_conflicting_columns(documents_df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns and one with a dot in its name, each holding its own name as a literal."""
    return documents_df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in (*column_names, "odd.name"))
    )


def load_sample_rows(table: str, scale: str = "sf0.001") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_folder(scale)}/{table}.parquet").to_pylist()
    ]


def load_sample_texts(scale: str = "sf0.001") -> list[tuple[int, str]]:
    return [row[:2] for row in load_sample_rows("documents", scale)]


def write_corpus(folder: Path, documents=(), **other_tables) -> str:
    """Write a data folder of (doc_id, text) documents with null metadata. Other tables are empty unless provided."""
    tables = {
        "documents": [(*row, None, None, None) for row in documents]
    } | other_tables
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)
