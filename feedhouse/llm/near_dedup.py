"""Near-duplicate document detection using a multi-index Hamming join on b-bit MinHash signatures.

1. An aggregation deduplicates documents with identical shingle sets, passing on only the first.
2. Signatures are split into chunks. If two differ in at most ``radius`` symbols, then by the
   pigeonhole principle some chunk has at most ``chunk_errors`` mismatches. Each chunk is indexed
   once for every way of masking that many symbols, so such pairs are guaranteed to share a bucket.
3. Documents whose signatures are within the radius are clustered into candidate groups.
4. Within each group, edges are verified by the Jaccard similarity of the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, nvl2
from xxhash import xxh3_128_digest

from feedhouse.llm import arrays
from feedhouse.llm.batches import Batches, Columns, map_batches, iter_text_slices
from feedhouse.llm.corpus import Corpus, coalesce_zero, steps, unpack_doc_columns
from feedhouse.llm.group_links import SimilarityPredicate, link_groups
from feedhouse.llm.repeats import Occurrences, find_repeats, read_spans
from feedhouse.llm.union_find import find_roots
from feedhouse.operators.joins import lookup_join
from feedhouse.session import get_shuffle_partitions
from feedhouse.sources.workspace import Materializer, materialize

_SIGNATURE_SCHEMA = "row long, n_shingles long, digest binary, signature binary"
_INDEXED_BYTES = 1 << 17


@dataclass(frozen=True)
class ShingleSets:
    """Jaccard similarity over sets of hashed word shingles, with ``percent`` as the threshold."""

    words: int = 5
    percent: int = 75

    def decode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted shingle set. A text shorter than a shingle is one shingle."""
        words = arrays.words(pc.ascii_lower(texts))
        padding = self.words - 1
        offsets = arrays.sizes_to_offsets(words.sizes + padding)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[arrays.concat_ranges(offsets[:-1], words.sizes)] = words.hashes
        shingles = arrays.mix64(arrays.window_hashes(padded, self.words))
        counts = np.maximum(words.sizes - padding, words.sizes > 0)
        sorted_shingles = (
            np.sort(shingles[start : start + count])
            for start, count in zip(offsets, counts)
        )
        return [
            hashes[np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]]
            for hashes in sorted_shingles
        ]

    def among(self, sets: list[np.ndarray]) -> SimilarityPredicate:
        """Build a Jaccard predicate using each set's delta from the majority shingle set.

        Two sets have the same symmetric difference as their deltas, which are small for near-duplicates.
        """
        sizes = np.array(list(map(len, sets)))
        set_indices = np.repeat(np.arange(len(sets)), sizes)
        codes, _ = pd.factorize(np.concatenate(sets))
        is_majority_code = 2 * np.bincount(codes) > len(sets)
        in_majority = is_majority_code[codes]
        is_missing = np.ones((len(sets), is_majority_code.sum()), bool)
        is_missing[
            set_indices[in_majority],
            (np.cumsum(is_majority_code) - 1)[codes[in_majority]],
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        set_indices = np.concatenate([set_indices[~in_majority], missing_rows])
        codes = np.concatenate(
            [codes[~in_majority], np.flatnonzero(is_majority_code)[missing_cols]]
        )
        deltas = arrays.InvertedIndex(set_indices, codes, len(sets))
        postings = arrays.InvertedIndex(codes, set_indices, len(is_majority_code))

        def is_similar(index: int, candidates: np.ndarray) -> np.ndarray:
            overlap = np.bincount(postings.of(deltas.of([index])), minlength=len(sets))[
                candidates
            ]
            diff_size = deltas.sizes[index] + deltas.sizes[candidates] - 2 * overlap
            total_size = sizes[index] + sizes[candidates]
            return 100 * (total_size - diff_size) >= self.percent * (
                total_size + diff_size
            )

        return is_similar


@dataclass(frozen=True)
class MinHasher:
    """MinHash signatures of ``chunks * chunk_symbols`` symbols with ``bits`` (8, 16 or 32) each.

    With the defaults, a pair with similarity 0.75 differs in 30 of 120 symbols on average and falls
    outside the radius of 47 with probability 1 in 5,000; at 0.8 this drops to 1 in 3 million.
    Above a billion documents, use 16 bits to avoid bucket collisions between unrelated documents.
    """

    bits: int = 8
    chunks: int = 24
    chunk_symbols: int = 5
    chunk_errors: int = 1

    @property
    def radius(self) -> int:
        """Maximum Hamming distance at which two signatures are guaranteed to share a bucket."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def encode(self, sets: list[np.ndarray]) -> list[bytes]:
        """Compute the signature of each shingle set. The sets must be non-empty."""
        values = np.concatenate(sets).astype(np.uint32)
        starts = arrays.sizes_to_offsets(list(map(len, sets)))[:-1]
        multipliers = arrays.mix64(
            np.arange(self.chunks * self.chunk_symbols) + 1
        ).astype(np.uint32)
        minima = [
            np.minimum.reduceat(values * odd_multiplier, starts)
            for odd_multiplier in multipliers | 1
        ]
        return list(
            map(
                bytes,
                arrays.mix64(np.column_stack(minima)).astype(f"<u{self.bits // 8}"),
            )
        )

    def decode(self, signatures: pa.Array) -> np.ndarray:
        """Decode signatures into a matrix with one row of symbols per signature."""
        symbols = arrays.texts_to_bytes(signatures)[0].view(f"<u{self.bits // 8}")
        return symbols.reshape(len(signatures), -1)

    def among(self, symbols: np.ndarray) -> SimilarityPredicate:
        """Build a predicate that checks whether signatures are within the Hamming radius."""
        radius = self.radius
        return (
            lambda index, candidates: (symbols[candidates] != symbols[index]).sum(
                1, np.uint16
            )
            <= radius
        )

    def buckets(self, signatures: pa.Array) -> np.ndarray:
        """Return each signature's bucket keys, one per chunk and combination of masked symbols."""
        symbols = self.decode(signatures)
        positional_hashes = arrays.mix64(symbols + (np.arange(symbols.shape[1]) << 32))
        chunks = positional_hashes.reshape(
            len(symbols), self.chunks, self.chunk_symbols
        )
        subsets = combinations(
            range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
        )
        return np.hstack([chunks[:, :, positions].sum(axis=2) for positions in subsets])


def find_near_duplicates(
    docs: DataFrame,
    sets: ShingleSets = ShingleSets(),
    signatures: MinHasher = MinHasher(),
    cell_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept``, which flags one row per component.

    A component's id is its smallest document id. Words are compared after ASCII lowercasing. A text
    without words matches nothing, not even an identical text; see :mod:`feedhouse.llm.corpus` for
    other edge cases. ``cell_bytes`` limits how much text a task compares at once and does not affect
    the result.
    """
    corpus = Corpus(docs)
    with steps(corpus.spark) as checkpoint:
        doc_signatures = checkpoint(
            map_batches(
                corpus.texts,
                partial(_compute_signatures, sets, signatures),
                _SIGNATURE_SCHEMA,
            )
        )
        digest_groups = doc_signatures.groupBy("digest").agg(
            F.min("row").alias("root"), F.count("*").alias("n")
        )
        exact_matches = lookup_join(
            doc_signatures.select("row", "digest"),
            checkpoint(digest_groups.where("n > 1")),
            "digest",
        )
        exact_duplicates = checkpoint(
            exact_matches.where(col("row") != col("root")).select("row", "root")
        )
        deduplicated = doc_signatures.select("row", "signature").join(
            exact_duplicates, "row", "left_anti"
        )

        candidate_groups = _find_candidate_groups(
            deduplicated, signatures, max(cell_bytes // 8, 1), checkpoint
        )
        texts = checkpoint(
            corpus.texts.join(candidate_groups, "row").withColumnRenamed(
                "text", "payload"
            )
        )
        roots = find_roots(
            link_groups(texts, sets, cell_bytes, checkpoint).union(exact_duplicates),
            checkpoint,
        )

        doc_ids = corpus.rows.select(
            col("row").alias("root"), col("doc.doc_id").alias("root_id")
        )
        components = lookup_join(roots, doc_ids, "root").withColumnRenamed(
            "node", "row"
        )
        results = materialize(
            doc_signatures.select("row", "n_shingles").join(components, "row", "left")
        )

    return unpack_doc_columns(
        corpus.beside(results),
        n_shingles=coalesce_zero("n_shingles"),
        component_id=nvl2("root", "root_id", "doc.doc_id"),
        kept=col("root").isNull(),
    )


def _find_candidate_groups(
    doc_signatures: DataFrame,
    signatures: MinHasher,
    cell_bytes: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Return each ``row`` within the Hamming radius of another, with its component as ``group``."""
    with steps(doc_signatures.sparkSession) as temp_checkpoint:
        # Repartition first: each signature yields over a hundred keys, so even small inputs are costly.
        repartitioned = doc_signatures.repartition(
            get_shuffle_partitions(doc_signatures.sparkSession), "row"
        )
        shared_buckets = temp_checkpoint(
            find_repeats(repartitioned, partial(_index, signatures))
        )
        schema = "group long, row long, payload binary"
        members = map_batches(
            repartitioned.join(shared_buckets, "row"),
            partial(_emit_bucket_members, signatures),
            schema,
        )
        edges = link_groups(
            temp_checkpoint(members), signatures, cell_bytes, temp_checkpoint
        )
        roots = find_roots(edges, temp_checkpoint)
        self_edges = roots.select("root", "root").distinct()
        return checkpoint(roots.union(self_edges).toDF("row", "group"))


def _compute_signatures(
    sets: ShingleSets, signatures: MinHasher, batches: Batches
) -> Iterator[Columns]:
    for batch in iter_text_slices(batches):
        row_shingles = zip(batch["row"].to_pylist(), sets.decode(batch["text"]))
        if sets_by_row := {
            row: shingles for row, shingles in row_shingles if len(shingles)
        }:
            shingle_sets = list(sets_by_row.values())
            digests = list(map(xxh3_128_digest, shingle_sets))
            yield list(sets_by_row), list(
                map(len, shingle_sets)
            ), digests, signatures.encode(shingle_sets)


def _index(signatures: MinHasher, batches: Batches) -> Iterator[Occurrences]:
    for batch in iter_text_slices(batches, _INDEXED_BYTES, "signature"):
        keys = signatures.buckets(batch["signature"])
        row_indices, key_indices = np.divmod(np.arange(keys.size), keys.shape[1])
        row_ids = batch["row"].to_numpy()[row_indices]
        yield Occurrences(
            keys.ravel(), np.zeros(keys.size, np.uint64), row_ids, key_indices
        )


def _emit_bucket_members(signatures: MinHasher, batches: Batches) -> Iterator[Columns]:
    """Emit each signature once per shared bucket listed in its ``spans``."""
    for batch in iter_text_slices(batches, _INDEXED_BYTES, "signature"):
        row_indices, starts, ends = read_spans(batch["spans"])
        row_indices = np.repeat(row_indices, ends - starts)
        key_indices = arrays.concat_ranges(starts, ends - starts)
        keys = signatures.buckets(batch["signature"])[row_indices, key_indices].view(
            np.int64
        )
        yield keys, batch["row"].take(row_indices), batch["signature"].take(row_indices)
