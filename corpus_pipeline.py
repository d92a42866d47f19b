"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
but the last preserve the input columns and pass extra columns through unchanged, regardless of
their names. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrhouse.llm.line_dedup import deduplicate_lines
from attrhouse.llm.queries import build_packing_manifest, build_toxicity_model
from attrhouse.llm.secret_scan import SecretScanner
from attrhouse.llm.simhash import drop_near_duplicates
from attrhouse.llm.texts import unwrap_rows
from attrhouse.llm.toxicity import drop_toxic
from attrhouse.session import materialize
from attrhouse.sources.inputs import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labels in ``sf_dir``.

    Rows are scored on text only, with null treated as empty. A score of exactly 0.5 counts as toxic.
    """
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the document with the smallest id.

    No rows are dropped, even if their text becomes empty. Rows that share an id count as one
    document. Rows with a null text or id are unchanged.
    """
    deduplicated_df = deduplicate_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    return _update_char_counts(unwrap_rows(deduplicated_df, text=F.col("text")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of exact and near duplicates.

    Null and empty texts form one cluster. Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a marker, keeping all rows. Null and empty texts are unchanged."""
    return _update_char_counts(docs.withColumn("text", SecretScanner().redact()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return a manifest of chunk positions in 2048-token sequences.

    Every row is packed, regardless of its id. A null or empty text yields only the end token.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text if the column is present."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))
