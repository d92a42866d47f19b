"""Tests for the corpus queries against their DuckDB reference SQL and on empty tables."""

import pyarrow.parquet as pq
import pytest

from attrhouse.llm import queries
from attrhouse.queries import get_expected_sql
from tests.helpers import assert_matches_sql

QUERIES = [
    queries.simhash_components,
    queries.corpus_languages,
    queries.deduplicated_lines,
    queries.url_verdicts,
    queries.secret_spans,
    queries.nearest_embeddings,
    queries.bpe_round_trip,
    queries.packed_pieces,
    queries.toxicity_scores,
]


@pytest.fixture(scope="module")
def empty_corpus_dir(sample_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table_name in ("documents", "embeddings", "labels", "pages"):
        schema = pq.read_schema(f"{sample_dir}/{table_name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{table_name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query", [queries.deduplicated_lines, queries.nearest_embeddings]
)
def test_results_match_reference_sql(spark, large_dir, query):
    assert_matches_sql(query(spark, large_dir), large_dir, get_expected_sql(query))


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_produce_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []
