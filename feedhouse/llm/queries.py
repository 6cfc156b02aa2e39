"""Queries that run each operator on a full table in a data directory with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from feedhouse.llm import piece_encoding, warc
from feedhouse.llm.decontamination import find_contamination
from feedhouse.llm.host_quality import judge_quality
from feedhouse.llm.line_dedup import dedup_lines
from feedhouse.llm.near_dedup import find_near_duplicates
from feedhouse.llm.substring_dedup import remove_repeated_passages
from feedhouse.llm.suffix_dedup import remove_repeated_bytes
from feedhouse.llm.suffix_tree import SuffixTreeModel
from feedhouse.llm.token_counts import count_tokens
from feedhouse.sources.workspace import new_work_path

CONTEXT_TOKENS = 4096


def load(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    deduped_df = dedup_lines(load(spark, data_dir))
    return deduped_df.select("doc_id", "n_lines", n_removed, "text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate passages and hash the remaining text."""
    single_spaced = regexp_replace(
        coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    digest = sha2(trim(single_spaced), 256).alias("kept_sha256")
    deduped_df = remove_repeated_passages(load(spark, data_dir))
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item IDs."""
    flagged_df = find_contamination(
        load(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    return flagged_df.select("doc_id", "contaminated", "item_ids", "similarity")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return count_tokens(load(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_tokens", over_limit
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model fit on an 80% training split."""
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    docs = load(spark, data_dir)
    model = SuffixTreeModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        *("base_score", "score"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its minimum document ID."""
    is_canonical = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    clustered_df = find_near_duplicates(load(spark, data_dir))
    return clustered_df.select("doc_id", "n_shingles", "component_id", is_canonical)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in long duplicate substrings and hash the remaining bytes."""
    return remove_repeated_bytes(load(spark, data_dir)).select(
        *("doc_id", "n_bytes", "n_removed"),
        size("removed_bytes").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it and its host pass the quality rules."""
    base_failed = arrays_overlap("failed_rules", lit(["too_short", "repeated_words"]))
    return judge_quality(load(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        *("kept", "host", "host_failure_rate"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, then read the archives back and summarize each record.

    Revisit records report the payload size and digest of their original response.
    """
    archive_dir = new_work_path(spark, "archives")
    warc.write_warc(load(spark, data_dir, "pages"), archive_dir)
    summary_cols = {
        "page_id": warc.page_id(),
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records_df = warc.read_warc(spark, archive_dir).withColumns(summary_cols)
    return warc.resolve_revisits(records_df, list(summary_cols)).select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        coalesce("original.payload_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded text."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return piece_encoding.round_trip(load(spark, data_dir)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
