"""Pack tokenized documents into fixed-length training sequences."""

from collections.abc import Container

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrhouse.llm.packing_plan import (
    PackingPlan,
    cut_lengths,
    plan_packing,
    plan_with_cuts,
)
from attrhouse.llm.texts import sanitize_text, unwrap_rows, utf8_values
from attrhouse.llm.tokens import TOKEN_ID_DTYPE, TextEncoder, read_tokenizer
from attrhouse.llm.workers import Batches, arrow_column, map_batches
from attrhouse.operators.numbering import add_row_numbers
from attrhouse.operators.skew import salted_join
from attrhouse.session import materialize

WINDOW = 2048
END_TOKEN_ID = 1
PAD_TOKEN_ID = 0

_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens"], pa.int64())
    | {"ids": pa.binary()}
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = WINDOW,
    end_id: int = END_TOKEN_ID,
    ids: Column | None = None,
) -> DataFrame:
    """Tokenize, split and pack documents, keeping padding low for any length distribution.

    See ``cut_pieces`` and ``pack_pieces``. If some piece lengths pack poorly, the affected documents
    are split again into smaller pieces. ``ids`` is an optional expression that replaces the ``ids``
    column, such as its checksum.
    """

    def split_documents(df: DataFrame, awkward: Container[int]) -> DataFrame:
        pieces = cut_pieces(df, tokenizer_path, window, end_id, awkward)
        return pieces if ids is None else pieces.withColumn("ids", ids)

    materialized = _stored(split_documents(docs, ()))
    lengths_to_split, plan = plan_with_cuts(
        _compute_length_histogram(materialized, window)
    )
    if lengths_to_split:
        # Use the hash of the id as the join key so that rows with a null id also match.
        doc_key = F.xxhash64(F.col("doc_id").cast("bigint")).alias("owner")
        pieces = materialized.select("row.*").select("*", doc_key)
        texts = docs.select("doc_id", "text", doc_key)
        resplit_keys = materialize(
            pieces.where(F.col("length").isin(lengths_to_split))
            .select("owner")
            .distinct()
        )
        unchanged_pieces = salted_join(
            pieces, resplit_keys, ["owner"], "left_anti"
        ).drop("owner")
        resplit_pieces = split_documents(
            salted_join(texts, resplit_keys, ["owner"], "left_semi"), lengths_to_split
        )
        materialized = _stored(unchanged_pieces.unionByName(resplit_pieces))
    return _apply_packing_plan(materialized, plan, window)


def cut_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = WINDOW,
    end_id: int = END_TOKEN_ID,
    awkward: Container[int] = (),
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the token ids using ``cut_lengths``.

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``,
    ``doc_tokens`` and ``ids``, encoded as little-endian uint32. A null or empty text produces only
    ``end_id``. Each row is treated as a separate document, even if its id is null or duplicated.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        TextEncoder(read_tokenizer(tokenizer_path))
    )
    end_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    itemsize = TOKEN_ID_DTYPE.itemsize

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in batches:
            pieces = []
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), utf8_values(batch["text"])
            ):
                ids = encoder.value.encode(text) + end_bytes
                start = 0
                for length in cut_lengths(len(ids) // itemsize, window, awkward):
                    piece = ids[start * itemsize : (start + length) * itemsize]
                    pieces.append((doc_id, start, length, len(ids) // itemsize, piece))
                    start += length
            yield pa.RecordBatch.from_struct_array(
                pa.array(pieces, pa.struct(_PIECE_SCHEMA))
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    schema = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
    return map_batches(texts, tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows whose ``length`` is between 1 and ``window``.

    Sequences are numbered from 0, and their pieces are contiguous from offset 0. Pieces of equal
    length are interchangeable, including duplicate rows. Rows with a null or out-of-range length get
    nulls, and empty input gives empty output. Pieces are not split further, so one longer than half
    a window leaves padding unless shorter pieces can fill the remaining space.

    Only the length histogram is collected to the driver. Pieces are numbered by a distributed sort
    on length, which spreads even a heavily skewed length across partitions. Each piece's row number
    is then looked up in the plan.
    """
    materialized = _stored(pieces)
    return _apply_packing_plan(
        materialized,
        plan_packing(_compute_length_histogram(materialized, window)),
        window,
    )


def assemble_sequences(
    packed: DataFrame, window: int = WINDOW, pad_id: int = PAD_TOKEN_ID
) -> DataFrame:
    """Concatenate packed pieces into one training row per sequence.

    Each row has ``sequence_id``, the packed ``ids``, and the ordered ``doc_ids`` and ``lengths`` of
    its pieces, from which attention masks can be derived. The ids are padded to ``window`` unless
    the token count is already a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.dropna(subset="sequence_id").groupBy("sequence_id")
    pad_length = (
        F.when(F.bit_count("used") == 1, 0)
        .otherwise(window - F.col("used"))
        .cast("int")
    )
    pad_bytes = F.unhex(
        F.repeat(F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    token_bytes = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("used")
    ).select(
        "sequence_id",
        F.concat(token_bytes, pad_bytes).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _stored(pieces: DataFrame) -> DataFrame:
    return materialize(
        pieces.select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("piece_id"),
        )
    )


def _select_valid_lengths(pieces: DataFrame, window: int) -> DataFrame:
    return pieces.select("piece_id", "row.length").where(
        F.col("length").between(1, window)
    )


def _compute_length_histogram(pieces: DataFrame, window: int) -> np.ndarray:
    histogram = np.zeros(window + 1, np.int64)
    for length, count in (
        _select_valid_lengths(pieces, window).groupBy("length").count().collect()
    ):
        histogram[length] = count
    return histogram


def _apply_packing_plan(pieces: DataFrame, plan: PackingPlan, window: int) -> DataFrame:
    lengths = _select_valid_lengths(pieces, window)
    first_pieces, first_sequences, per_sequence = np.reshape(plan.runs, (-1, 3)).T

    def lookup_sequence_ids(row_numbers: pa.Array) -> pa.Array:
        piece_idx = row_numbers.to_numpy()
        run_idx = np.searchsorted(first_pieces, piece_idx, "right") - 1
        return pa.array(
            first_sequences[run_idx]
            + (piece_idx - first_pieces[run_idx]) // per_sequence[run_idx]
        )

    numbered = add_row_numbers(lengths, ["length", "piece_id"], "number", after=-1)
    sequence_id = arrow_column(lookup_sequence_ids, "BIGINT", F.col("number"))
    assigned = numbered.withColumn("sequence_id", sequence_id)
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("number"))
    )
    positions = assigned.select(
        "piece_id", "sequence_id", (end_offset - F.col("length")).alias("offset")
    )
    packed = pieces.join(positions, "piece_id", "left")
    return unwrap_rows(packed, sequence_id=F.col("sequence_id"), offset=F.col("offset"))
