"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n",
    "one",
    "Two WORDS",
    "ÄÖÜ straße İstanbul ΟΔΟΣ 😀 e\u0301\u00a0x\u2028y\x1cz\x85\x00 中文。",
    "ha " * 50_000,
    "x" * 100_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """row _salt _rank lost kept fingerprint component_id n_lines n_dropped key_low
    shard term digest known found host path rule verdict toxic score ids piece_id number
    sequence_id offset vote prior block floor_id""".split()
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows in up to three partitions."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given column names and types in up to three partitions."""
    columns = pa.array(list(rows), pa.struct(column_types)).flatten()
    return spark.createDataFrame(pa.table(columns, list(column_types))).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal names, plus a dotted name and a map column."""
    extra_columns = {
        name: F.lit("theirs") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
    }
    return df.withColumns(extra_columns | {"tags": F.create_map(F.lit("k"), F.lit(1))})


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random words like ``w17``, with lower numbers occurring more frequently."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def read_texts(data_dir: str) -> dict[int, str]:
    """Read the documents in ``data_dir`` into a mapping from ``doc_id`` to text."""
    docs = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))
