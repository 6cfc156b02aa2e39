"""Byte-level substring deduplication using a bucketed suffix array.

Suffixes are bucketed by minimizer: the minimum hash over the seeds (substrings of half the match
length) in their leading bytes. Suffixes with the same prefix therefore share a bucket, as do most
adjacent suffixes in a text, which are shuffled together as one run. A bucket whose seed occurs only
once in the corpus cannot contain duplicates and is skipped. The rest are sorted in bounded-size
blocks by :mod:`feedhouse.llm.suffix_sort`, and suffixes with equal ranks are duplicates.

A bucket too large for one block is split into parts that are sorted separately. Each part emits one
fingerprint per distinct suffix, and the fingerprints are matched across parts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    length,
    lit,
    make_valid_utf8,
    nvl2,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from feedhouse.llm import arrays
from feedhouse.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_column,
    iter_text_slices,
    iter_group_slices,
)
from feedhouse.llm.corpus import Corpus, steps, unpack_doc_columns
from feedhouse.llm.repeats import (
    MARKS_SCHEMA,
    Occurrences,
    build_known_marks,
    read_spans,
    find_repeated_spans,
)
from feedhouse.llm.suffix_sort import rank_suffixes
from feedhouse.operators.joins import lookup_join
from feedhouse.sources.workspace import materialize

_SUFFIX_RUNS_SCHEMA = "bucket long, row long, start int, suffixes int, seeds int"
_DEDUP_RESULT_TYPE = (
    f"struct<kept: binary, n_removed: long, spans: {arrays.SPANS_TYPE}>"
)
_BYTE_HASHES = arrays.mix64(np.arange(1, 257))
_HASH_CHUNK_BYTES = 1 << 16


def remove_repeated_bytes(
    docs: DataFrame, match_bytes: int = 400, part_stretches: int = 2048
) -> DataFrame:
    """Remove every substring of ``match_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones, and matches never cross document
    boundaries. Adds ``n_bytes``, ``n_removed``, ``removed_bytes`` (maximal half-open ranges) and
    ``kept_bytes``. Partially removed characters become U+FFFD in the output ``text``. Null texts
    stay null; see :mod:`feedhouse.llm.corpus` for other edge cases. ``part_stretches``, the target
    number of suffix runs per bucket part, bounds task memory and does not affect the result.
    """
    corpus = Corpus(docs)
    text_bytes = coalesce("doc.text", lit("")).cast("binary")
    texts_df = corpus.rows.select("row", text_bytes.alias("text"))
    with steps(corpus.spark) as persist:
        runs_df = persist(_find_suffix_runs(texts_df, match_bytes))
        n_parts = ceil(count("*") / part_stretches).alias("parts")
        bucket_stats_df = runs_df.groupBy("bucket").agg(
            n_parts, F.sum("seeds").alias("seeds")
        )
        buckets_df = persist(bucket_stats_df.filter(col("seeds") > 1).drop("seeds"))
        candidate_runs = collect_list(
            struct("bucket", "parts", "start", "suffixes")
        ).alias("wanted")
        runs_by_row_df = persist(
            lookup_join(runs_df, buckets_df, "bucket")
            .groupBy("row")
            .agg(candidate_runs)
        )

        run_bytes = col("suffixes") + match_bytes - 1
        candidates_df = texts_df.join(runs_by_row_df, "row").select(
            "row", "text", inline("wanted")
        )
        candidates_df = candidates_df.select(
            *("bucket", "row", "start"),
            pmod(xxhash64("row", "start"), "parts").alias("part"),
            (col("parts") > 1).alias("is_split"),
            substring("text", col("start") + 1, run_bytes).alias("text"),
        )
        blocks_df = candidates_df.repartition("bucket", "part").sortWithinPartitions(
            "bucket", "part"
        )
        marks_df = persist(
            map_batches(blocks_df, partial(_sort_blocks, match_bytes), MARKS_SCHEMA)
        )
        duplicate_spans_df = materialize(find_repeated_spans(marks_df))

    dedup_result = map_column(
        struct(text_bytes.alias("text"), "spans"),
        partial(_remove_duplicate_spans, match_bytes),
        _DEDUP_RESULT_TYPE,
    )
    return unpack_doc_columns(
        corpus.beside(duplicate_spans_df).withColumn("cut", dedup_result),
        text=nvl2("spans", make_valid_utf8(col("cut.kept").cast("string")), "doc.text"),
        n_bytes=length(text_bytes).cast("long"),
        n_removed=col("cut.n_removed"),
        removed_bytes=col("cut.spans"),
        kept_bytes=col("cut.kept"),
    )


def _find_suffix_runs(texts_df: DataFrame, depth: int) -> DataFrame:
    """Group consecutive suffixes in the same bucket into runs of at most ``depth`` suffixes.

    ``seeds`` is 2 if the bucket's seed recurs within the run, otherwise 1. Long texts are hashed in
    overlapping chunks, so each chunk contains the first ``depth`` bytes of all its suffixes.
    """

    def generate_runs(batches: Batches) -> Iterator[Columns]:
        for batch in iter_text_slices(batches):
            runs = [
                _find_batch_suffix_runs(depth, part)
                for part in iter_text_slices([batch], _HASH_CHUNK_BYTES)
            ]
            yield map(np.concatenate, zip(*runs))

    chunk_offsets = sequence(lit(0), length("text") - depth, lit(_HASH_CHUNK_BYTES))
    chunks_df = texts_df.filter(length("text") >= depth).withColumn(
        "origin", explode(chunk_offsets)
    )
    chunk_text = substring("text", col("origin") + 1, _HASH_CHUNK_BYTES + depth - 1)
    return map_batches(
        chunks_df.withColumn("text", chunk_text), generate_runs, _SUFFIX_RUNS_SCHEMA
    )


def _find_batch_suffix_runs(depth: int, batch: pa.RecordBatch) -> Columns:
    data, offsets = arrays.texts_to_bytes(batch["text"])
    seed_bytes = (depth + 1) // 2
    seed_hashes = arrays.window_hashes(_BYTE_HASHES[data], seed_bytes)
    counts = np.maximum(np.diff(offsets) - depth + 1, 0)
    starts = arrays.concat_ranges(offsets[:-1], counts)
    chunk_indices = np.repeat(np.arange(len(counts)), counts)
    minimizer_pos = _sliding_argmin(seed_hashes, depth - seed_bytes + 1)[starts]

    group_offsets = arrays.group_offsets(chunk_indices, seed_hashes[minimizer_pos])
    n_runs = -(-np.diff(group_offsets) // depth)
    run_starts = np.repeat(group_offsets[:-1], n_runs) + depth * arrays.local_indices(
        n_runs
    )
    run_sizes = np.diff(run_starts, append=len(starts))
    chunk_indices = chunk_indices[run_starts]
    seed_counts = 1 + (
        minimizer_pos[run_starts] != minimizer_pos[run_starts + run_sizes - 1]
    )
    buckets = seed_hashes[minimizer_pos[run_starts]].view(np.int64)
    rows = batch["row"].to_numpy()[chunk_indices]
    positions = (
        batch["origin"].to_numpy()[chunk_indices]
        + starts[run_starts]
        - offsets[chunk_indices]
    )
    return buckets, rows, positions, run_sizes, seed_counts


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return each sliding window's argmin by the upper 32 bits, taking the first index on ties."""
    keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return (keys & 0xFFFFFFFF).view(np.int64)


def _sort_blocks(depth: int, batches: Batches) -> Iterator[Columns]:
    for block, _ in iter_group_slices(batches, ["bucket", "part"], "text"):
        # Identical runs have identical suffixes, so deduplicate them before sorting.
        runs = block["text"].dictionary_encode()
        data, offsets = arrays.texts_to_bytes(runs.dictionary)
        counts = np.diff(offsets) - depth + 1
        codes = runs.indices.to_numpy()
        starts = arrays.concat_ranges(offsets[:-1], counts)
        suffix_indices = arrays.concat_ranges(
            arrays.sizes_to_offsets(counts)[codes], counts[codes]
        )
        ranks = rank_suffixes(data, starts, depth)[suffix_indices]

        rows = np.repeat(block["row"].to_numpy(), counts[codes])
        positions = arrays.concat_ranges(block["start"].to_numpy(), counts[codes])
        is_duplicate = np.bincount(ranks)[ranks] > 1
        yield build_known_marks(rows[is_duplicate], positions[is_duplicate])

        is_split = block["is_split"].to_numpy(zero_copy_only=False)
        if is_split.any():
            to_emit = np.flatnonzero(np.repeat(is_split, counts[codes]))
            to_emit = to_emit[np.unique(ranks[to_emit], return_index=True)[1]]
            fingerprints = arrays.window_fingerprints(
                _BYTE_HASHES[data], depth, starts[suffix_indices[to_emit]]
            )
            yield Occurrences(*fingerprints, rows[to_emit], positions[to_emit]).marks(
                is_duplicate[to_emit]
            )


def _remove_duplicate_spans(depth: int, marked: pa.StructArray) -> pa.StructArray:
    data, offsets = arrays.texts_to_bytes(marked.field("text"))
    doc_indices, starts, ends = read_spans(marked.field("spans"))
    spans = arrays.Spans.merged(doc_indices, starts, ends + depth - 1, len(marked))
    doc_offsets = offsets[spans.owners]
    deduped = arrays.remove_byte_ranges(
        data, offsets, doc_offsets + spans.starts, doc_offsets + spans.ends
    )
    return arrays.to_struct_array(
        kept=deduped, n_removed=spans.lengths(), spans=spans.to_arrow()
    )
