"""Exact deduplication of a Parquet directory using stateful Structured Streaming.

Texts are duplicates if they are identical after removing ASCII whitespace. A RocksDB state store with no
expiry maps each digest to the id and locator (file and row) of its first occurrence. A later row with
that digest is a candidate duplicate: both texts are fetched by locator and compared in full, so a hash
collision cannot merge different texts. Only candidate texts are fetched, and no Python runs in tasks.
"""

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from acequia.llm.corpus import null_as_empty
from acequia.llm.spread import broadcast_keys_if_small, salted_join
from acequia.session import ROCKSDB_STATE_CONF, create_isolated_session
from acequia.sources import storage
from acequia.sources.readers import read_stream

TEXT_SCHEMA = "doc_id bigint, text string"
LOCATOR_TYPE = "struct<file: bigint, row: bigint>"
DEDUP_INPUT_SCHEMA = (
    f"digest binary, doc_id bigint, n_chars int, locator {LOCATOR_TYPE}"
)
DEDUP_OUTPUT_SCHEMA = f"{DEDUP_INPUT_SCHEMA}, first_id bigint, first_locator {LOCATOR_TYPE}, variant string"
MAX_NAMED_FILES = 10_000

STATE_STORE_CONF = {
    **ROCKSDB_STATE_CONF,
    # Each executor hosts many state stores, so share one memory budget and disable disk preallocation.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(body: Column) -> Column:
    """Return the binary SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(body, 256))


@dataclass(frozen=True)
class CopyLedger:
    """Deduplication state for the Parquet documents at `source`, stored in the shared directory `folder`.

    The source is append-only: existing files must not be modified or moved. Null text is treated as empty.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: Callable[[Column], Column] = sha256

    @classmethod
    def of(cls, docs: DataFrame) -> "CopyLedger":
        """Create a ledger for `docs`, writing it to Parquet first unless it is a plain scan of a Parquet directory."""
        spark = docs.sparkSession
        return cls(
            spark, _get_parquet_dir(docs), storage.new_temp_path(spark, "copies")
        )

    def catch_up(self) -> "CopyLedger":
        """Ingest the files added since the last call. Safe to retry after a failure."""
        session = create_isolated_session(self.spark, STATE_STORE_CONF)
        source_stream = _select_with_locator(
            read_stream(session, self.source, TEXT_SCHEMA)
        )
        hashed = source_stream.select(
            self.digest(_text_without_whitespace()).alias("digest"),
            "doc_id",
            "n_chars",
            "locator",
        )
        self._drain(
            hashed.writeStream.format("parquet").option("path", self._path("arrivals")),
            "digests",
        )

        digest_stream = session.readStream.schema(DEDUP_INPUT_SCHEMA).parquet(
            self._path("arrivals")
        )
        first_seen = F.min(F.struct("seen_at", "doc_id", "locator")).alias("first")
        state_updates = (
            digest_stream.withColumn("seen_at", F.current_timestamp())
            .groupBy("digest")
            .agg(first_seen)
        )
        changes = digest_stream.unionByName(state_updates, allowMissingColumns=True)
        self._drain(
            changes.writeStream.outputMode("update").foreachBatch(self._record), "state"
        )
        return self

    def verdicts(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, the hex `digest` and `locator` for each ingested row.

        Each duplicate group keeps the text with the most characters, breaking ties by smallest id (nulls
        last). Identical rows each count towards `group_size`, and only one row per group is `kept`.
        """
        output_dir = self._path("sightings")
        paths = [output_dir] if storage.exists(self.spark, output_dir) else []
        records = self.spark.read.schema(DEDUP_OUTPUT_SCHEMA).parquet(*paths)
        group_keys = ["first_locator", "variant"]
        sort_key = F.struct(
            -F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "locator"
        )
        groups = records.groupBy(*group_keys).agg(
            F.min(sort_key).alias("best"), F.count("*").alias("group_size")
        )
        return salted_join(records, groups, group_keys, "locator").select(
            "doc_id",
            F.col("best.doc_id").alias("keep_id"),
            "group_size",
            (F.col("locator") == F.col("best.locator")).alias("kept"),
            F.lower(F.hex("digest")).alias("digest"),
            "locator",
        )

    def survivors(self) -> DataFrame:
        """Return the source rows with all their columns, excluding those that `verdicts` marks as not kept."""
        duplicates = broadcast_keys_if_small(
            self.verdicts().filter(~F.col("kept")).select("locator")
        )
        source_df = self.spark.read.parquet(self.source)
        return source_df.join(
            duplicates, _row_locator(source_df) == duplicates["locator"], "anti"
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write each micro-batch row with the first occurrence of its digest. Replays overwrite the batch's output."""
        changes = storage.materialize(batch_df, "copy-changes")
        new_rows = changes.filter(F.col("first").isNull()).drop("first")
        first_seen = changes.filter(F.col("first").isNotNull()).select(
            "digest",
            F.col("first.doc_id").alias("first_id"),
            F.col("first.locator").alias("first_locator"),
        )
        matched = storage.materialize(
            salted_join(new_rows, first_seen, ["digest"], "locator"), "copy-matches"
        )
        candidates = matched.filter(F.col("locator") != F.col("first_locator")).select(
            "locator", "first_locator"
        )
        verified = matched.join(self._collisions(candidates), "locator", "left").fillna(
            "", "variant"
        )
        verified.write.parquet(
            self._path("sightings", f"batch={batch_id}"), mode="overwrite"
        )

    def _collisions(self, candidates: DataFrame) -> DataFrame:
        """Return candidates whose text differs from the first occurrence, with the full text as grouping key `variant`."""
        locators = broadcast_keys_if_small(
            candidates.select(
                F.explode(F.array("locator", "first_locator")).alias("locator")
            )
        )
        source_df = candidates.sparkSession.read.schema(TEXT_SCHEMA).parquet(
            self.source
        )
        file_ids = [
            file_id
            for (file_id,) in locators.select("locator.file")
            .distinct()
            .limit(MAX_NAMED_FILES + 1)
            .collect()
        ]
        if len(file_ids) <= MAX_NAMED_FILES:
            source_df = source_df.filter(_row_locator(source_df)["file"].isin(file_ids))
        fetched = (
            _select_with_locator(source_df)
            .join(locators, "locator", "semi")
            .select("locator", _text_without_whitespace().alias("body"))
        )
        texts = storage.materialize(fetched, "copy-bodies")
        with_first_text = salted_join(
            candidates,
            texts.toDF("first_locator", "first_body"),
            ["first_locator"],
            "locator",
        )
        mismatches = with_first_text.join(texts, "locator").filter(
            F.col("body") != F.col("first_body")
        )
        return storage.materialize(
            mismatches.select("locator", F.concat(F.lit("="), "body").alias("variant")),
            "collisions",
        )

    def _drain(self, writer: DataStreamWriter, checkpoint_name: str) -> None:
        checkpointed_writer = writer.option(
            "checkpointLocation", self._path("checkpoints", checkpoint_name)
        )
        checkpointed_writer.trigger(availableNow=True).start().awaitTermination()

    def _path(self, *parts: str) -> str:
        return storage.join_path(self.folder, *parts)


def _text_without_whitespace() -> Column:
    return F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")


def _row_locator(df: DataFrame) -> Column:
    metadata = df.metadataColumn("_metadata")
    return F.struct(
        F.xxhash64(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("row"),
    )


def _select_with_locator(df: DataFrame) -> DataFrame:
    text = null_as_empty(F.col("text"))
    return df.select(
        "doc_id",
        text.alias("text"),
        F.length(text).alias("n_chars"),
        _row_locator(df).alias("locator"),
    )


def _get_parquet_dir(docs: DataFrame) -> str:
    spark = docs.sparkSession
    files = docs.inputFiles()
    typed = docs.withColumns(
        {"doc_id": F.col("doc_id").cast("bigint"), "text": F.col("text").cast("string")}
    )
    is_scan = docs._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    if (
        is_scan
        and files
        and typed.dtypes == docs.dtypes
        and all(file.endswith(".parquet") for file in files)
    ):
        directory = unquote(files[0].rpartition("/")[0])
        listed_files = {
            storage.join_path(directory, name)
            for name in storage.matching_names(spark, directory, "[!_.]*")
        }
        if (
            listed_files == set(map(unquote, files))
            and spark.read.parquet(directory).dtypes == docs.dtypes
        ):
            return directory
    directory = storage.new_temp_path(spark, "documents")
    typed.write.parquet(directory)
    return directory
