"""Predefined queries that run the corpus operators on a directory of input tables.

Each query takes a Spark session and a directory containing ``<table>.parquet``. Large outputs are
returned as digests so that runs can be compared cheaply. Where a result can be expressed in SQL, an
equivalent DuckDB statement is stored next to this module under the query's name.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrhouse.llm.bpe import BpeTokenizer
from attrhouse.llm.language import LanguageModel, identify_languages, parse_pages
from attrhouse.llm.line_dedup import deduplicate_lines
from attrhouse.llm.packing import pack_documents
from attrhouse.llm.search import quantize, top_inner_products
from attrhouse.llm.secret_scan import ENTROPY_KIND, PATTERNS, SecretScanner
from attrhouse.llm.simhash import near_duplicate_components
from attrhouse.llm.texts import sanitize_text
from attrhouse.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity
from attrhouse.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from attrhouse.sources.inputs import read_table

TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate component."""
    components = near_duplicate_components(read_table(spark, sf_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def corpus_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of each document and web page, keyed by ``doc_id`` or ``page_id``.

    The text model is trained on an 80% split of the documents. Documents have no declared language,
    and their source is used as the host.
    """
    docs = read_table(spark, sf_dir, "documents")
    model = LanguageModel.train(docs.where(~_is_holdout()))
    pages = parse_pages(
        read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    )
    combined = docs.selectExpr("doc_id", "text", "source AS host").unionByName(
        pages, True
    )
    output_columns = [
        "language",
        "confidence",
        "text_language",
        "declared_language",
        "host",
    ]
    return identify_languages(combined, model).select(
        "doc_id", "page_id", *output_columns
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of its deduplicated text."""
    deduplicated = deduplicate_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", _sha256(sanitize_text()).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule or terms."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all secret spans in each document, plus counts and a digest of the pattern matches."""
    docs = read_table(spark, sf_dir, "documents")
    scanned = docs.select("doc_id", SecretScanner().spans().alias("spans"))

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(items, ",")

    pattern_spans = F.filter("spans", lambda span: span["kind"] != ENTROPY_KIND)
    return scanned.select(
        "doc_id",
        *(count_spans(pattern.kind).alias(f"n_{pattern.kind}") for pattern in PATTERNS),
        _sha256(format_spans(pattern_spans)).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th embedding, quantized in steps of 1/64."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = BpeTokenizer(spark, resolve_tokenizer_path(tokenizer_dir))
    docs = read_table(spark, sf_dir, "documents")
    return docs.select("doc_id", tokenizer.round_trip().alias("tokens")).select(
        "doc_id",
        F.size("tokens.ids").cast("bigint").alias("n_tokens"),
        _sha256(F.array_join(F.col("tokens.ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("tokens.decoded")).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into 2048-token sequences."""
    return build_packing_manifest(read_table(spark, sf_dir, "documents"), tokenizer_dir)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    score = build_toxicity_model(spark, sf_dir).score()
    docs = read_table(spark, sf_dir, "documents")
    scored = docs.select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def build_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on an 80% split of the labels in ``sf_dir``."""
    labels = read_table(spark, sf_dir, "labels").where(~_is_holdout())
    return train_toxicity(read_table(spark, sf_dir, "documents"), labels)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents and return their pieces, with a checksum in place of the token ids."""
    packed = pack_documents(
        docs, resolve_tokenizer_path(tokenizer_dir), ids=F.crc32("ids")
    )
    piece_columns = ["doc_id", "start", "length", "ids AS ids_crc32", "doc_tokens"]
    return packed.selectExpr(*piece_columns, "sequence_id", "offset")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)
