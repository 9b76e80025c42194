"""Exact deduplication of a stream of Parquet files using only SQL expressions.

Spark's RocksDB state store, with no TTL, maps each digest to the id and locator (file and row
number) of the first document seen with it. Text is never stored in the state. When a digest recurs,
both texts are fetched by locator and compared in full, so a hash collision cannot merge different
texts. Each ingested row is then logged with the document that it duplicates.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace import files
from millrace.functions.names import quoted
from millrace.llm.steps import WRITE_SETTINGS, aggregate_for_skew_join, workspace
from millrace.operators.combine import aggregate
from millrace.session import configured, create_literal_df

_WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition's state store preallocates megabytes of disk while still empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class ExactDedup:
    """Deduplicates the Parquet file or directory ``source``, checkpointing progress in ``folder``.

    Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty.
    Files may be added to the source at any time, but must not change afterwards. A new instance
    with the same folder resumes from the checkpoint. ``state_memory_mb`` is per executor. Lowering
    ``digest_bytes`` shrinks the state at the cost of more comparisons, with the same result.
    """

    spark: SparkSession
    source: str
    folder: str
    id_column: str = "doc_id"
    text_column: str = "text"
    files_per_batch: int = 10_000
    digest_bytes: int = 32
    state_memory_mb: int = 128

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Ingest new files every ``interval`` (e.g. '5 minutes'), or the available files once."""
        reader = self.spark.readStream.schema(self._source_schema)
        reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # A file stream requires a directory or a glob. The braces turn a single file into a glob.
        parent, _, name = _escape_glob(self.source.rstrip("/")).rpartition("/")
        fingerprints = self._fingerprints(reader.parquet(f"{parent or '.'}/{{{name}}}"))
        # Emit a key per file as well as per digest, so the sink knows which files the batch read.
        keyed = fingerprints.selectExpr(
            "stack(2, digest, NULL, NULL, locator.file) AS (digest, file)",
            "struct(current_timestamp() AS seen_at, id, locator) AS entry",
        )
        state = aggregate(keyed, ["digest", "file"], {"first": "min(entry)"})
        writer = state.writeStream.outputMode("update").foreachBatch(self._log_arrivals)
        writer = writer.option("checkpointLocation", f"{self.folder}/state")
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        memory_config = {
            "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": self.state_memory_mb
        }
        with configured(self.spark, {**_ROCKSDB_STATE_CONFIG, **memory_config}):
            return writer.trigger(**trigger).start()

    def run(self) -> DataFrame:
        """Ingest new files and return the ``decisions`` for all rows ingested so far."""
        self.start().awaitTermination()
        return self.decisions()

    def decisions(self) -> DataFrame:
        """Return id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``, ``first_id`` per row.

        Each duplicate group keeps the row whose raw text has the most code points, breaking ties
        by smallest id, nulls last. Exactly one row per group is ``kept``, even among identical
        rows. ``keep_id`` is updated if a longer duplicate arrives later, whereas ``first_id``
        never changes. An empty source returns no rows.
        """
        log_path = f"{self.folder}/arrivals"
        id_type = self._source_schema[0].dataType.simpleString()
        locator_type = "struct<file string, row long>"
        schema = f"""id {id_type}, locator {locator_type}, chars int, sha256 string,
                     first_id {id_type}, first_locator {locator_type}, variant string"""
        if files.glob_files(self.spark, f"{_escape_glob(log_path)}/*.parquet"):
            # Deduplicate, since a batch retried after a failure can log the same rows twice.
            log_df = (
                self.spark.read.schema(schema)
                .parquet(_escape_glob(log_path))
                .distinct()
            )
        else:
            log_df = create_literal_df(self.spark, [], schema)
        group_keys = ["first_locator", "variant"]
        aggregations = {
            "size": "count(*)",
            "best": "min(struct(-chars, id IS NULL, id, locator))",
        }
        return log_df.join(
            aggregate_for_skew_join(log_df, group_keys, aggregations), group_keys
        ).selectExpr(
            f"id AS {quoted(self.id_column)}",
            "best.id AS keep_id",
            "size AS group_size",
            "locator = best.locator AS kept",
            "sha256 AS text_sha256",
            "first_id",
        )

    @cached_property
    def _source_schema(self) -> StructType:
        source_df = self.spark.read.parquet(_escape_glob(self.source))
        return source_df.select(quoted(self.id_column), quoted(self.text_column)).schema

    def _texts(self, source_df: DataFrame) -> DataFrame:
        return source_df.selectExpr(
            f"{quoted(self.id_column)} AS id",
            "struct(_metadata.file_path AS file, _metadata.row_index AS row) AS locator",
            f"coalesce({quoted(self.text_column)}, '') AS text",
        )

    def _fingerprints(self, source_df: DataFrame) -> DataFrame:
        hashed = self._texts(source_df).selectExpr(
            "id",
            "locator",
            "length(text) AS chars",
            f"sha2({_strip_whitespace('text')}, 256) AS sha256",
        )
        # With a nullable join key, Spark would hash every text again to filter out nulls.
        digest_expr = f"coalesce(unhex(left(sha256, {2 * self.digest_bytes})), X'')"
        return hashed.selectExpr("*", f"{digest_expr} AS digest")

    def _log_arrivals(self, state_updates: DataFrame, _batch_id: int) -> None:
        """Append a micro-batch's rows to the log. ``variant`` is empty unless digests collide."""
        with workspace(self.spark) as materialize:
            state_updates = materialize(state_updates)
            if not (
                batch_paths := _collect_file_paths(
                    state_updates.filter("digest IS NULL").select("file")
                )
            ):
                return
            first_seen = state_updates.selectExpr(
                "digest", "first.id AS first_id", "first.locator AS first_locator"
            )
            batch_df = self._fingerprints(self._read(batch_paths)).join(
                first_seen, "digest"
            )
            batch_df = materialize(batch_df.drop("digest"))
            candidates = batch_df.filter("locator != first_locator")
            texts = self._texts(
                self._read(
                    batch_paths
                    | _collect_file_paths(candidates.select("first_locator.file"))
                )
            )
            text_pairs = candidates.join(
                texts.selectExpr("locator", "text"), "locator"
            ).join(
                texts.selectExpr("locator AS first_locator", "text AS first_text"),
                "first_locator",
            )
            text_expr = _strip_whitespace("text")
            first_text_expr = _strip_whitespace("first_text")
            variant_expr = f"if(text = first_text OR {text_expr} = {first_text_expr}, '', concat(' ', {text_expr}))"
            first_occurrences = batch_df.filter("locator = first_locator").selectExpr(
                "*", "'' AS variant"
            )
            log_df = first_occurrences.union(
                text_pairs.selectExpr(*batch_df.columns, f"{variant_expr} AS variant")
            )
            with configured(self.spark, WRITE_SETTINGS):
                log_df.write.mode("append").parquet(f"{self.folder}/arrivals")

    def _read(self, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self._source_schema).parquet(*sorted(paths))


def _strip_whitespace(expr: str) -> str:
    """Build SQL to remove whitespace. Byte-level replace is several times faster than a regex."""
    for char in _WHITE_SPACE:
        expr = f"replace({expr}, char({ord(char)}))"
    return expr


def _collect_file_paths(uris: DataFrame) -> set[str]:
    """Collect distinct file paths. The size is bounded by the stream's own file listing."""
    return {_escape_glob(unquote(uri)) for (uri,) in uris.distinct().collect()}


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
