"""Incremental cross-document line deduplication with support for deletes.

A line's *key* is the line stripped of leading and trailing ASCII whitespace and ASCII-lowercased,
stored as a 128-bit digest. If a key occurs in two or more documents, its lines are kept only in the
document with the smallest id.

The index has three tables. ``references`` maps keys to the documents that contain them. ``counts``
stores each key's document count and minimum document id. ``filters`` stores one cuckoo filter per
shard of duplicate keys, which rules out most lines before the join with the exact counts. A key is
added to its filter when its count reaches two and removed when the count drops below two, so only
keys present in the filter are ever deleted from it.

Texts are never modified in place. After a delete, deduplicating the remaining documents gives the
same result as if the deleted documents had never been inserted.
"""

import json
import math
import uuid
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrhouse.llm.cuckoo import CuckooFilter, FilterFullError
from attrhouse.llm.texts import (
    wrap_and_join_lookup,
    sanitize_text,
    unwrap_rows,
    utf8_values,
)
from attrhouse.llm.workers import (
    Batches,
    arrow_column,
    map_batches,
    prepare_workers,
    get_shuffle_partitions,
)
from attrhouse.operators.frames import (
    conform_to_schema,
    empty_table,
    keep_last,
    storage_schema,
    union_all,
)
from attrhouse.operators.skew import HotKeys, salted_join
from attrhouse.session import materialize, new_scratch_path
from attrhouse.sources.files import Folder, literal_path

MIN_KEY_LENGTH = 10
# Each task loads one shard's changed keys and its filter, which takes about 8 bytes per key.
SHARD_KEYS = 2**20

_KEY_COLUMNS = ["key_high", "key_low"]
_REFERENCE_SCHEMA = "key_high BIGINT, key_low BIGINT, doc_id BIGINT"
_DEDUPLICATED_SCHEMA = "text STRING, n_dropped BIGINT"
_TABLE_SCHEMAS = {
    "references": f"{_REFERENCE_SCHEMA}, change INT",
    "counts": "key_high BIGINT, key_low BIGINT, n_docs BIGINT, first_id BIGINT, n_before BIGINT",
    "filters": "shard INT, slots BINARY",
}


def deduplicate_lines(
    docs: DataFrame, min_key_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Deduplicate the lines of a corpus using a temporary index. See ``LineIndex.deduplicate``."""
    spark = docs.sparkSession
    index = LineIndex(
        spark, new_scratch_path(spark, "lines"), min_key_length=min_key_length
    )
    return index.deduplicate(docs, index.insert(docs))


class LineIndex:
    """An incrementally updated index of a corpus's line keys, stored in the directory ``path``.

    Keys shorter than ``min_key_length`` code points are ignored; the first commit fixes this value.
    The index starts with ``shards`` filters. When the average would exceed ``shard_keys`` keys per
    filter, they are resharded and rebuilt from the exact counts, targeting half that many keys each.

    An update writes only the affected references, counts and filters, and is committed by a small
    state file that lists them. An interrupted update has no effect. Concurrent writers are not
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        shards: int | None = None,
        min_key_length: int = MIN_KEY_LENGTH,
        shard_keys: int = SHARD_KEYS,
    ) -> None:
        prepare_workers(spark)
        self._spark = spark
        self._folder = Folder(spark, path)
        self._shard_keys = shard_keys
        self._state = {
            "version": 0,
            "steps": [],
            "min_key_length": min_key_length,
            "repeated_keys": 0,
            "shards": shards or 4 * get_shuffle_partitions(spark),
            "sharded_in_version": 0,
        }
        if state_files := self._folder.find("state-*.json"):
            self._state |= json.loads(self._folder.read_text(state_files[-1]))

    @property
    def shards(self) -> int:
        """The current number of filter shards for duplicate keys."""
        return self._state["shards"]

    def insert(self, docs: DataFrame) -> DataFrame:
        """Add documents to the index and return their new references.

        Rows that share an id are treated as one document. Rows with a null id and documents that
        already have references are skipped. To update a document's text, delete it first.
        """
        new_references = self._references_in(docs).distinct()
        if self._state["steps"]:
            existing_ids = materialize(self._held_by(docs).select("doc_id").distinct())
            new_references = salted_join(
                new_references, existing_ids, ["doc_id"], "left_anti"
            )
        return self._apply(new_references.withColumn("change", F.lit(1)))

    def delete(self, docs: DataFrame) -> None:
        """Remove documents from the index by ``doc_id``. Unknown ids are ignored."""
        self._apply(self._held_by(docs).withColumn("change", F.lit(-1)))

    def deduplicate(
        self, docs: DataFrame, references: DataFrame | None = None
    ) -> DataFrame:
        """Return all rows of ``docs``, dropping lines from ``text`` that another document keeps.

        Adds ``n_lines``, counted before deduplication, and ``n_dropped``. Lines are split on
        ``\\n``; a null or empty text counts as one empty line and is unchanged. Lines duplicated
        only within one document are kept, including across rows with the same id. Rows with a null
        id keep all their lines. Pass the ``references`` that ``insert`` returned for these
        documents to avoid an extra scan of the texts.
        """
        if references is None:
            references = materialize(self._references_in(docs))
        candidates = self._in_filters(references)
        counts = self.counts().where("n_docs >= 2")
        duplicates = salted_join(
            candidates,
            counts,
            _KEY_COLUMNS,
            "inner",
            hot=HotKeys(references, _KEY_COLUMNS),
        )
        drops_by_doc = duplicates.where("doc_id != first_id").groupBy("doc_id")
        keys_to_drop = materialize(
            drops_by_doc.agg(F.collect_set(F.struct(*_KEY_COLUMNS)).alias("lost"))
        )
        joined = wrap_and_join_lookup(docs, F.col("doc_id"), keys_to_drop)
        # Only send texts with lines to drop to the Python workers.
        affected_text = F.when(F.col("lost").isNotNull(), sanitize_text("row.text"))
        deduplicated = arrow_column(
            _remove_lines, _DEDUPLICATED_SCHEMA, affected_text, F.col("lost")
        )
        return unwrap_rows(
            joined.withColumn("kept", deduplicated),
            text=F.coalesce("kept.text", "row.text"),
            n_lines=_line_count(sanitize_text("row.text")),
            n_dropped=F.col("kept.n_dropped"),
        )

    def counts(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the exact ``n_docs`` and ``first_id`` of each active key.

        If given, ``keys`` restricts the result to those distinct keys.
        """
        counts = self._read("counts")
        if keys is not None:
            counts = counts.join(keys, _KEY_COLUMNS, "left_semi")
        return (
            self._latest(counts, _KEY_COLUMNS)
            .where("n_docs > 0")
            .select(*_KEY_COLUMNS, "n_docs", "first_id")
        )

    def compact(self) -> None:
        """Merge all commits into one snapshot so reads open fewer files. No files are deleted."""
        step_id = uuid.uuid4().hex
        self._write(
            step_id, "references", _get_active_references(self._read("references"))
        )
        self._write(step_id, "counts", self.counts().withColumn("n_before", F.lit(0)))
        self._write(step_id, "filters", self._filters())
        self._commit([step_id])

    def _apply(self, changes: DataFrame) -> DataFrame:
        step_id = uuid.uuid4().hex
        changes = self._write(step_id, "references", changes)
        counts = self._write(step_id, "counts", self._recounted(changes))
        duplicate_delta = counts.selectExpr(
            "count_if(n_docs >= 2) - count_if(n_before >= 2)"
        ).first()[0]
        num_duplicate_keys = self._state["repeated_keys"] + duplicate_delta
        if num_duplicate_keys <= self.shards * self._shard_keys:
            filters = self._refiltered(counts)
            shard_state = {}
        else:
            shards = math.ceil(2 * num_duplicate_keys / self._shard_keys)
            filters = self._rebuilt(union_all([self._read("counts"), counts]), shards)
            shard_state = {
                "shards": shards,
                "sharded_in_version": self._state["version"] + 1,
            }
        self._write(step_id, "filters", filters)
        self._commit(
            [*self._state["steps"], step_id],
            repeated_keys=num_duplicate_keys,
            **shard_state,
        )
        return changes.select(*_KEY_COLUMNS, "doc_id")

    def _recounted(self, changes: DataFrame) -> DataFrame:
        """Compute updated counts for keys with inserted or deleted references."""
        deltas = changes.groupBy(*_KEY_COLUMNS).agg(
            F.sum("change").alias("change"), F.min("doc_id").alias("doc_id")
        )
        if not self._state["steps"]:
            return deltas.selectExpr(
                *_KEY_COLUMNS, "change n_docs", "doc_id first_id", "0 n_before"
            )
        deltas = materialize(deltas)
        # A null first_id marks keys whose first document was deleted.
        counts = materialize(
            deltas.join(self.counts(deltas), _KEY_COLUMNS, "left").selectExpr(
                *_KEY_COLUMNS,
                "coalesce(n_docs, 0) + change AS n_docs",
                "if(change > 0, least(first_id, doc_id), nullif(first_id, doc_id)) AS first_id",
                "coalesce(n_docs, 0) AS n_before",
            )
        )
        orphaned_keys = counts.where("first_id IS NULL AND n_docs > 0").select(
            *_KEY_COLUMNS
        )
        if orphaned_keys.isEmpty():
            return counts
        history = union_all([self._read("references"), changes])
        active_references = _get_active_references(
            salted_join(history, orphaned_keys, _KEY_COLUMNS, "left_semi")
        )
        new_first_ids = active_references.groupBy(*_KEY_COLUMNS).agg(
            F.min("doc_id").alias("heir")
        )
        return counts.join(new_first_ids, _KEY_COLUMNS, "left").withColumn(
            "first_id", F.nvl("first_id", "heir")
        )

    def _refiltered(self, counts: DataFrame) -> DataFrame:
        """Return updated filters for shards in which a key's duplicate status changed."""
        changed_keys = counts.where("(n_docs >= 2) != (n_before >= 2)")
        filters = _update_shard_filters(self._filters(), changed_keys, self.shards)
        if not self._state["steps"]:
            return filters
        filters = materialize(filters)
        overflowed = filters.where("slots IS NULL")
        if overflowed.isEmpty():
            return filters
        history = union_all([self._read("counts"), counts]).select(
            "*", _shard_id(self.shards)
        )
        rebuilt = self._rebuilt(
            history.join(overflowed, "shard", "left_semi"), self.shards
        )
        return union_all([filters.where("slots IS NOT NULL"), rebuilt])

    def _rebuilt(self, history: DataFrame, shards: int) -> DataFrame:
        """Rebuild filters from their keys' full count history, including the pending update."""
        latest_counts = (
            keep_last(history, _KEY_COLUMNS, ["version"])
            if self._state["steps"]
            else history
        )
        return _update_shard_filters(
            self._read("filters", []), latest_counts.where("n_docs >= 2"), shards
        )

    def _in_filters(self, references: DataFrame) -> DataFrame:
        """Return the references whose key may be a duplicate according to the cuckoo filters.

        Each filter sorts before its shard's references, so they can be probed in a streaming pass.
        Shards skewed by a very common line are salted, and their filter is replicated to each salt.
        """
        probes = references.select(*_KEY_COLUMNS, "doc_id", _shard_id(self.shards))
        hot_shards = HotKeys(probes, ["shard"])
        combined = union_all(
            [hot_shards.scatter(probes), hot_shards.replicate(self._filters())],
            fill_missing=True,
        )
        partitioned = combined.repartition(*hot_shards.salted_keys)
        ordered = partitioned.sortWithinPartitions("shard", F.isnull("slots"))
        return map_batches(ordered, _probe_filters, _REFERENCE_SCHEMA)

    def _references_in(self, docs: DataFrame) -> DataFrame:
        min_length = self._state["min_key_length"]

        def extract_references(batches: Batches) -> Batches:
            for batch in batches:
                keys = [
                    _extract_distinct_keys(text, min_length)
                    for text in utf8_values(batch["text"])
                ]
                key_halves = np.frombuffer(
                    b"".join(map(b"".join, keys)), "<i8"
                ).reshape(-1, 2)
                doc_ids = batch["doc_id"].to_numpy().repeat(list(map(len, keys)))
                yield pa.record_batch(
                    [*key_halves.T, doc_ids], [*_KEY_COLUMNS, "doc_id"]
                )

        texts = docs.select(
            F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
        ).dropna()
        return map_batches(texts, extract_references, _REFERENCE_SCHEMA)

    def _held_by(self, docs: DataFrame) -> DataFrame:
        doc_ids = materialize(docs.select("doc_id").distinct())
        return _get_active_references(
            salted_join(self._read("references"), doc_ids, ["doc_id"], "left_semi")
        )

    def _filters(self) -> DataFrame:
        filters = self._read("filters").where(
            F.col("version") >= self._state["sharded_in_version"]
        )
        return self._latest(filters, ["shard"]).select("shard", "slots")

    def _latest(self, df: DataFrame, keys: list[str]) -> DataFrame:
        return keep_last(df, keys, ["version"]) if len(self._state["steps"]) > 1 else df

    def _read(self, table: str, steps: list[str] | None = None) -> DataFrame:
        steps = self._state["steps"] if steps is None else steps
        schema = storage_schema(f"{_TABLE_SCHEMAS[table]}, version INT")
        if not steps:
            return empty_table(self._spark, schema)
        paths = [
            literal_path(f"{self._folder.path}/{step_id}/{table}") for step_id in steps
        ]
        return self._spark.read.schema(schema).parquet(*paths)

    def _write(self, step_id: str, table: str, df: DataFrame) -> DataFrame:
        version = F.lit(self._state["version"] + 1)
        versioned = conform_to_schema(df, _TABLE_SCHEMAS[table]).withColumn(
            "version", version
        )
        versioned.write.parquet(f"{self._folder.path}/{step_id}/{table}")
        return self._read(table, [step_id])

    def _commit(self, steps: list[str], **state_updates: int) -> None:
        state = {
            **self._state,
            **state_updates,
            "version": self._state["version"] + 1,
            "steps": steps,
        }
        staging_path = f"{steps[-1]}/state.json"
        self._folder.write_text(staging_path, json.dumps(state))
        self._folder.rename(staging_path, f"state-{state['version']:010}.json")
        self._state = state


def _shard_id(shards: int) -> Column:
    return F.pmod("key_high", F.lit(shards)).cast("int").alias("shard")


def _update_shard_filters(
    filters: DataFrame, counts: DataFrame, shards: int
) -> DataFrame:
    keys = counts.select(_shard_id(shards), "key_low", "n_docs")
    cogrouped = keys.groupBy("shard").cogroup(filters.groupBy("shard"))
    return cogrouped.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])


def _get_active_references(references: DataFrame) -> DataFrame:
    """Return the references with more inserts than deletes."""
    totals = references.groupBy(*_KEY_COLUMNS, "doc_id").agg(
        F.sum("change").alias("change")
    )
    return totals.where("change > 0")


def _line_count(text: Column) -> Column:
    without_newlines = F.replace(text, F.lit("\n"))
    return (F.octet_length(text) - F.octet_length(without_newlines) + 1).cast("bigint")


def _digest(key: bytes) -> bytes:
    return sha256(key).digest()[:16]


def _extract_distinct_keys(text: bytes, min_length: int) -> list[bytes]:
    keys = dict.fromkeys(map(bytes.strip, text.lower().split(b"\n")))
    # A UTF-8 code point is at most four bytes, so keys this long pass without being decoded.
    byte_threshold = 4 * min_length
    return [
        _digest(key)
        for key in keys
        if len(key) >= byte_threshold or len(key.decode()) >= min_length
    ]


def _remove_lines(texts: pa.Array, lost_keys: pa.Array) -> pa.Array:
    deduplicated_texts, dropped_counts = [], []
    for text, keys in zip(utf8_values(texts), lost_keys.to_pylist()):
        digests_to_drop = {
            np.array(list(key.values()), "<i8").tobytes() for key in keys or ()
        }
        lines = text.split(b"\n") if digests_to_drop else []
        kept_lines = [
            line
            for line in lines
            if _digest(line.strip().lower()) not in digests_to_drop
        ]
        deduplicated_texts.append(b"\n".join(kept_lines) if digests_to_drop else None)
        dropped_counts.append(len(lines) - len(kept_lines))
    columns = [
        pa.array(deduplicated_texts, pa.string()),
        pa.array(dropped_counts, pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_dropped"])


def _update_filter(changes: pa.Table, stored: pa.Table) -> pa.Table:
    """Update one shard's filter. Return no row if there are no changes, or null slots on overflow."""
    keys = changes["key_low"].to_numpy()
    is_duplicate = changes["n_docs"].to_numpy() >= 2
    if not len(keys):
        slots = []
    elif not len(stored):
        slots = [CuckooFilter.of(keys[is_duplicate]).to_bytes()]
    else:
        cuckoo_filter = CuckooFilter(stored["slots"][0].as_py())
        cuckoo_filter.delete(keys[~is_duplicate])
        try:
            cuckoo_filter.insert(keys[is_duplicate])
            slots = [cuckoo_filter.to_bytes()]
        except FilterFullError:
            slots = [None]
    return pa.table(
        {"shard": changes["shard"][:1], "slots": pa.array(slots, pa.binary())}
    )


def _probe_filters(batches: Batches) -> Batches:
    current_shard, cuckoo_filter = None, None
    for batch in batches:
        shards = batch["shard"].to_numpy()
        keys = batch["key_low"].fill_null(0).to_numpy()
        is_candidate = np.array(batch["slots"].is_null())
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(shards, prepend=-1)), len(shards)]
        ):
            if shards[start] != current_shard:
                current_shard = shards[start]
                slots = batch["slots"][start].as_py()
                cuckoo_filter = CuckooFilter(slots) if slots else None
            is_candidate[start:end] &= (
                cuckoo_filter.contains(keys[start:end]) if cuckoo_filter else False
            )
        yield batch.select([*_KEY_COLUMNS, "doc_id"]).filter(is_candidate)
