"""Word-level substring deduplication using difference-cover anchors.

Only anchors (short windows at the positions of a difference cover) are hashed and shuffled at
first. Any two copies of a full window contain an anchor at the same offset, regardless of their
alignment in their documents. Each duplicate anchor is extended to the full windows containing it,
and only those are compared, using 128-bit fingerprints. No step enumerates pairs of duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, nvl2, struct

from feedhouse.llm import arrays
from feedhouse.llm.batches import Batches, map_column, iter_text_slices
from feedhouse.llm.corpus import Corpus, steps, unpack_doc_columns, sanitize_text
from feedhouse.llm.difference_cover import DifferenceCover
from feedhouse.llm.repeats import Occurrences, find_repeats, read_spans
from feedhouse.sources.workspace import materialize

_DEDUP_RESULT_TYPE = (
    f"struct<text: string, n_words: long, n_removed: long, spans: {arrays.SPANS_TYPE}>"
)


def remove_repeated_passages(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove from ``text`` every window of words that occurs more than once in the corpus.

    All occurrences are removed, including the first. Matching ignores whitespace between words, and
    a word is removed together with its trailing whitespace. Adds ``n_words``, ``n_removed`` and
    ``removed_words`` (half-open word index ranges). Texts shorter than a window are unchanged and
    null texts stay null; see :mod:`feedhouse.llm.corpus` for other edge cases.
    """
    corpus = Corpus(docs)
    hasher = _WindowHasher(window_words)
    with steps(corpus.spark) as persist:
        anchors_df = persist(find_repeats(corpus.texts, hasher.anchors))
        candidates_df = persist(corpus.texts.join(anchors_df, "row"))
        duplicate_spans_df = materialize(find_repeats(candidates_df, hasher.extensions))

    marked = struct(sanitize_text().alias("text"), "spans")
    dedup_result = map_column(
        marked, partial(_remove_duplicate_spans, window_words), _DEDUP_RESULT_TYPE
    )
    return unpack_doc_columns(
        corpus.beside(duplicate_spans_df).withColumn("cut", dedup_result),
        text=nvl2("spans", "cut.text", "doc.text"),
        n_words=col("cut.n_words"),
        n_removed=col("cut.n_removed"),
        removed_words=col("cut.spans"),
    )


class _WindowHasher:
    """Computes fingerprints for anchors and full windows.

    A longer period gives fewer but shorter anchors, which produce more false positives.
    """

    def __init__(self, width: int) -> None:
        self._width = width
        self._cover = DifferenceCover.sparsest(2 * width // 3)
        self._anchor_width = width - self._cover.period + 1

    def anchors(self, batches: Batches) -> Iterator[Occurrences]:
        """Yield anchor hashes, numbering the anchors from 0 within each text."""
        for batch in iter_text_slices(batches):
            words = arrays.words(batch["text"])
            n_starts = np.where(
                words.sizes < self._width, 0, words.sizes - self._anchor_width + 1
            )
            counts = self._cover.count_below(n_starts)
            ordinals = arrays.local_indices(counts)
            starts = np.repeat(words.offsets[:-1], counts) + self._cover.position(
                ordinals
            )
            hashes = arrays.window_hashes(words.hashes, self._anchor_width)[starts]
            rows = np.repeat(batch["row"].to_numpy(), counts)
            yield Occurrences(hashes, np.zeros_like(hashes), rows, ordinals)

    def extensions(self, batches: Batches) -> Iterator[Occurrences]:
        """Yield fingerprints of the full windows that contain an anchor listed in ``spans``."""
        for batch in iter_text_slices(batches):
            words = arrays.words(batch["text"])
            doc_indices, first, end = read_spans(batch["spans"])
            doc_offsets = np.repeat(words.offsets[doc_indices], end - first)
            anchors = doc_offsets + self._cover.position(
                arrays.concat_ranges(first, end - first)
            )
            min_starts = np.maximum(anchors - self._cover.period + 1, doc_offsets)
            starts = words.window_starts(self._width)
            starts = starts[
                arrays.coverage_mask(min_starts, anchors + 1, len(words.codes))[starts]
            ]
            rows = batch["row"].to_numpy()[words.owners[starts]]
            fingerprints = arrays.window_fingerprints(words.hashes, self._width, starts)
            yield Occurrences(*fingerprints, rows, words.positions[starts])


def _remove_duplicate_spans(width: int, marked: pa.StructArray) -> pa.StructArray:
    data, offsets = arrays.texts_to_bytes(marked.field("text"))
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    follows_boundary = np.concatenate([[True], is_space])
    follows_boundary[offsets] = True
    word_starts = np.append(
        np.flatnonzero(follows_boundary[:-1] & ~is_space), len(data)
    )
    first_word_indices = word_starts.searchsorted(offsets)

    doc_indices, starts, ends = read_spans(marked.field("spans"))
    spans = arrays.Spans.merged(doc_indices, starts, ends + width - 1, len(marked))
    doc_offsets = first_word_indices[spans.owners]
    byte_ends = np.minimum(
        word_starts[doc_offsets + spans.ends], offsets[spans.owners + 1]
    )
    return arrays.to_struct_array(
        text=arrays.remove_byte_ranges(
            data, offsets, word_starts[doc_offsets + spans.starts], byte_ends
        ),
        n_words=np.diff(first_word_indices),
        n_removed=spans.lengths(),
        spans=spans.to_arrow(),
    )
