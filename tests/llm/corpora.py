"""Builders for small synthetic corpora, including an edge-case corpus."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

_SYLLABLES = "ba ce di fo gu ha ji ko lu me ni po ra se ti vo wu an el or".split()

# Names that collide with the operators' output or intermediate columns, or that require quoting.
CONFLICTING_COLUMNS = (
    *"score predicted held_out kept reason n_words n_hit n_removed n_lines lang_pred".split(),
    *"fingerprint component_id hash hashes row page site line identity content draw".split(),
    *"shard slot found token_ids decoded candidates quality spare _piece count".split(),
    "with.dot",
    "with space",
)


def words(seed: int, count: int) -> list[str]:
    """Generate synthetic words with enough variety to avoid accidentally repeated phrases."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with three partitions."""
    return create_df(spark, "doc_id long, text string", rows).repartition(3)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, duplicate texts and ids, special characters and extreme lengths."""
    base_text = generate_text(1, 120)
    other_text = generate_text(2, 90)
    texts = [
        None,
        "",
        " \t\r\n\v\f ",
        "one",
        "two words",
        "12 345 !!! ###",
        base_text,
        base_text,
        base_text.upper(),
        "  " + base_text.replace(" ", " \n\t"),
        f"{generate_text(3, 40)} {base_text} {generate_text(4, 7)}",
        f"{other_text} {other_text}",
        "Ärger İstanbul ΟΔΟΣ e\u0301 漢字 😀 "
        "a\u00a0b c\u2028d \x85\x1c\x00 \x01 it's we'll 1,5",
        "\U00011db0x \U000323b0 \U00010d4a1 \U0010ffff",
        "before<|endoftext|>after <|startoftext|> <|endoftext|> <|ENDOFTEXT|>",
        "same line\nsame line\n\n\n \nsame line\r\n",
        "again " * 3000,
        "x" * 70_000,
        f"{generate_text(5, 230_000)} {other_text}",
    ]
    return [
        *enumerate(texts),
        (6, base_text),
        (11, generate_text(6, 60)),
        (None, base_text),
        (None, None),
        (-(2**63), generate_text(7, 55)),
        (2**63 - 1, generate_text(7, 55)),
    ]


def edge_case_items() -> list[tuple[int | None, str | None]]:
    base_words = words(1, 120)
    return [
        (10, " ".join(base_words[5:30]).title()),
        (9, ", ".join(base_words[20:40])),
        (9, ", ".join(base_words[20:40])),
        (None, " ".join(base_words[100:])),
        (3, "Two words!"),
        (4, "..."),
        (5, None),
        (6, "again " * 12),
    ]


def write_corpus(
    folder: Path,
    rows: Sequence[tuple],
    items: Sequence[tuple] = (),
    labels: Sequence[tuple] = (),
) -> str:
    """Write the corpus tables as Parquet and return the directory path.

    The documents table includes null metadata values and every column in `CONFLICTING_COLUMNS`.
    """
    row_indices = range(len(rows))
    tables = {
        "documents": {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            "lang": pa.array(
                [("aa", "bb", None)[n % 3] for n in row_indices], pa.string()
            ),
            "source": pa.array(
                [("site", None)[n % 2] for n in row_indices], pa.string()
            ),
            "n_chars": pa.array(
                [len(text) if text else None for _, text in rows], pa.int64()
            ),
            "tags": pa.array(
                [[("key", 1)]] * len(rows), pa.map_(pa.string(), pa.int32())
            ),
            **{
                name: pa.array(["extra"] * len(rows), pa.string())
                for name in CONFLICTING_COLUMNS
            },
        },
        "benchmark": {
            "item_id": pa.array([item_id for item_id, _ in items], pa.int64()),
            "text": pa.array([text for _, text in items], pa.string()),
        },
        "labels": {
            "doc_id": pa.array([doc_id for doc_id, _ in labels], pa.int64()),
            "quality": pa.array([quality for _, quality in labels], pa.int32()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def read_corpus_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a corpus table as tuples, without using Spark."""
    rows = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]
