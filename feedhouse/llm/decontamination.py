"""Detect documents that contain an exact or near-duplicate copy of a benchmark item.

Items are grouped into size classes. For each class, a window of about that length slides over every
document, with a stride small enough that one window falls entirely inside any copied item. Its
SimHash is looked up in an index of all item windows, so an exact match is never missed. Each
candidate is then verified by the weighted fraction of the item's shingles found in the passage.

An excerpt differs too much from the full item for that search. Document shingles are therefore also
looked up directly, and a long run of one item's shingles matches regardless of its similarity.

The index is broadcast, so documents are searched without a shuffle. A benchmark too large for one
index is split into shards of bounded size, and the documents are scanned once per shard.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    log1p,
    sort_array,
    struct,
)

from feedhouse.llm import arrays
from feedhouse.llm.batches import Batches, Columns, map_batches, iter_text_slices
from feedhouse.llm.corpus import Corpus, steps, unpack_doc_columns, sanitize_text
from feedhouse.llm.simhash import (
    MAX_WINDOW_WORDS,
    HammingIndex,
    WindowSimHash,
    word_weights,
)
from feedhouse.operators.joins import lookup_join
from feedhouse.sources.workspace import Materializer, materialize

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Each word needs 128 bytes of counters, so search in chunks of this many window start positions.
_SEARCH_CHUNK_WORDS = 1 << 13
# Shingles at or below this fraction of their item's maximum weight are treated as template text.
_TEMPLATE_WEIGHT = 0.5
_SHINGLE_SLOTS = 1 << 18


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds, including the maximum Hamming distance between SimHashes (``radius``)."""

    shingle_words: int = 5
    min_similarity: float = 0.75
    radius: int = 11
    excerpt_words: int = 13


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    shard_words: int = 50_000,
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids`` and the best ``similarity`` (or null).

    Similarity is the weighted fraction of an item's shingles found in a passage. An item matches if
    that reaches ``min_similarity``, or if its shingles cover ``excerpt_words`` consecutive words of
    the document, which catches excerpts and copies with missing lines.

    ``items`` has ``item_id`` and ``text``. Case and ASCII punctuation are ignored. Shingles are
    IDF-weighted across items, so a shared template does not cause false positives. Items shorter
    than one shingle, including null texts, never match; an item with a null id can match but is
    not listed. See :mod:`feedhouse.llm.corpus` for document edge cases. ``shard_words`` limits
    the broadcast size, at about a kilobyte per word, and has no effect on the result.
    """
    corpus = Corpus(docs)
    schema = "row long, item_id long, similarity double"
    with steps(corpus.spark) as checkpoint:
        match_dfs = [corpus.spark.createDataFrame([], schema).limit(0)]
        for shard in _shard_items(
            _weight_item_shingles(items, config, checkpoint), shard_words
        ):
            index = corpus.spark.sparkContext.broadcast(_ItemIndex(shard, config))
            match_dfs.append(
                checkpoint(
                    map_batches(corpus.texts, partial(_search_batches, index), schema)
                )
            )
            index.destroy()
        item_ids = sort_array(collect_set("item_id")).alias("item_ids")
        by_row = reduce(DataFrame.union, match_dfs).groupBy("row")
        matches = materialize(
            by_row.agg(item_ids, F.max("similarity").alias("similarity"))
        )

    return unpack_doc_columns(
        corpus.beside(matches),
        contaminated=col("similarity").isNotNull(),
        item_ids=coalesce("item_ids", array()),
        similarity=col("similarity"),
    )


def _normalize_and_tokenize(texts: pa.Array) -> arrays.TokenBatch:
    data, offsets = arrays.texts_to_bytes(pc.utf8_lower(texts))
    normalized = np.frombuffer(
        data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    return arrays.words(arrays.bytes_to_texts(normalized, offsets))


def _weight_item_shingles(
    items: DataFrame, config: MatchConfig, checkpoint: Materializer
) -> DataFrame:
    """Return each item's ``item_id``, ``text``, ``n_words`` and IDF-weighted ``shingles``."""

    def extract_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in iter_text_slices(batches):
            words = _normalize_and_tokenize(batch["text"])
            starts = words.window_starts(config.shingle_words)
            hashes = arrays.window_hashes(words.hashes, config.shingle_words).view(
                np.int64
            )
            item_idx = words.owners[starts]
            yield batch["row"].take(item_idx), words.sizes[item_idx], hashes[starts]

    benchmark = Corpus(items.select(col("item_id").alias("doc_id"), "text"))
    schema = "row long, n_words long, shingle long"
    shingles_df = checkpoint(
        map_batches(benchmark.texts, extract_shingles, schema).distinct()
    )
    weight = log1p(benchmark.size / count("*")).alias("weight")
    weighted_df = lookup_join(
        shingles_df, checkpoint(shingles_df.groupBy("shingle").agg(weight)), "shingle"
    )
    shingles = sort_array(collect_list(struct("shingle", "weight"))).alias("shingles")
    enriched_df = benchmark.rows.join(
        weighted_df.groupBy("row", "n_words").agg(shingles), "row"
    )
    item_columns = col("doc.doc_id").alias("item_id"), sanitize_text().alias("text")
    return checkpoint(enriched_df.select(*item_columns, "n_words", "shingles"))


def _shard_items(items: DataFrame, shard_words: int) -> Iterator[list[Row]]:
    """Yield shards of at most ``shard_words`` words. An oversized item gets its own shard."""
    shard, words = [], 0
    for item in items.toLocalIterator():
        if shard and words + item.n_words > shard_words:
            yield shard
            shard, words = [], 0
        shard.append(item)
        words += item.n_words
    if shard:
        yield shard


def _search_batches(index: Broadcast, batches: Batches) -> Iterator[Columns]:
    for batch in iter_text_slices(batches):
        if matches := list(index.value.quotations(batch["text"])):
            doc_idx, item_ids, similarities = map(list, zip(*matches))
            yield batch["row"].take(doc_idx), item_ids, similarities


def _size_class(words: int) -> int:
    """Round ``words`` down to a size class. Each class is about 25% larger than the previous."""
    size = 1
    while (next_size := size + max(size // 4, 1)) <= min(words, MAX_WINDOW_WORDS):
        size = next_size
    return size


class _SizeClassIndex:
    """SimHash index of all item windows in one size class.

    The stride guarantees that any ``size`` consecutive document words contain a full window.
    """

    def __init__(
        self,
        size: int,
        item_idx: np.ndarray,
        words: arrays.TokenBatch,
        simhash: WindowSimHash,
        radius: int,
    ) -> None:
        self._step = max(size // 5, 1)
        self.width = size - self._step + 1
        starts = arrays.concat_ranges(
            words.offsets[item_idx], words.sizes[item_idx] - self.width + 1
        )
        self._items = words.owners[starts]
        self._positions = words.positions[starts]
        self._index = HammingIndex(simhash.at(starts, self.width), radius)

    def starts_in(self, words: arrays.TokenBatch) -> np.ndarray:
        """Return the window start positions for a batch of documents."""
        counts = np.maximum((words.sizes - self.width) // self._step + 1, 0)
        return np.repeat(
            words.offsets[:-1], counts
        ) + self._step * arrays.local_indices(counts)

    def candidates(self, starts: np.ndarray, simhash: WindowSimHash) -> Iterator[tuple]:
        """Return (window start, item index, offset in item) for each pair of similar windows."""
        query_idx, match_idx = self._index.search(simhash.at(starts, self.width))
        columns = starts[query_idx], self._items[match_idx], self._positions[match_idx]
        return zip(*(column.tolist() for column in columns))


class _ExcerptIndex:
    """Inverted index from non-template shingles to their first position in each item."""

    def __init__(
        self, words: arrays.TokenBatch, weights: list[dict], config: MatchConfig
    ) -> None:
        self._width = config.shingle_words
        self._least_words = config.excerpt_words
        shingles = arrays.window_hashes(words.hashes, self._width).view(np.int64)
        thresholds = [
            _TEMPLATE_WEIGHT * max(item_weights.values()) for item_weights in weights
        ]
        first_starts = {}
        for start in words.window_starts(self._width):
            item_idx = words.owners[start]
            shingle = shingles[start]
            if weights[item_idx][shingle] > thresholds[item_idx]:
                first_starts.setdefault((item_idx, shingle), start)
        starts = np.array(list(first_starts.values()))
        self._shingles = shingles[starts]
        self._items = words.owners[starts]
        self._positions = words.positions[starts]
        slots = self._shingles % _SHINGLE_SLOTS
        self._filed = arrays.InvertedIndex(
            slots, np.arange(len(starts)), _SHINGLE_SLOTS
        )

    def find(
        self, words: arrays.TokenBatch, shingles: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (document index, item index, implied item start) for each long matching run."""
        starts = words.window_starts(self._width)
        slots = shingles[starts] % _SHINGLE_SLOTS
        starts = np.repeat(starts, self._filed.sizes[slots])
        postings = self._filed.of(slots)
        match_idx = np.flatnonzero(shingles[starts] == self._shingles[postings])
        by_item = match_idx[np.argsort(self._items[postings[match_idx]], kind="stable")]
        starts = starts[by_item]
        postings = postings[by_item]

        doc_idx = words.owners[starts]
        item_idx = self._items[postings]
        gaps = np.cumsum(np.diff(starts, prepend=0) > self._width)
        run_offsets = arrays.group_offsets(doc_idx, item_idx, gaps)
        first_idx = run_offsets[:-1]
        last_idx = run_offsets[1:] - 1
        excerpt_idx = first_idx[
            starts[last_idx] + self._width - starts[first_idx] >= self._least_words
        ]
        columns = doc_idx, item_idx, starts - self._positions[postings]
        return zip(*(column[excerpt_idx].tolist() for column in columns))


class _ItemIndex:
    """Search index for one benchmark shard."""

    def __init__(self, items: list[Row], config: MatchConfig) -> None:
        words = _normalize_and_tokenize(pa.array([item.text for item in items]))
        simhash = WindowSimHash(words.hashes, word_weights(words))
        classes = np.array(list(map(_size_class, words.sizes)))
        self._classes = [
            _SizeClassIndex(
                size, np.flatnonzero(classes == size), words, simhash, config.radius
            )
            for size in np.unique(classes).tolist()
        ]
        self._matching = config
        self._sizes = words.sizes.tolist()
        self._ids = [item.item_id for item in items]
        self._weights = [dict(item.shingles) for item in items]
        self._excerpts = _ExcerptIndex(words, self._weights, config)

    def quotations(self, texts: pa.Array) -> Iterator[tuple[int, int | None, float]]:
        """Yield (document index, item id, similarity) for each verified match."""
        words = _normalize_and_tokenize(texts)
        width = self._matching.shingle_words
        shingles = arrays.window_hashes(words.hashes, width).view(np.int64)
        excerpts = set(self._excerpts.find(words, shingles))
        for doc_idx, item_idx, item_start in excerpts.union(self._candidates(words)):
            # Pad the passage to allow for words inserted into the copy.
            size, weights = self._sizes[item_idx], self._weights[item_idx]
            start = max(item_start - size // 4, words.offsets[doc_idx])
            end = min(item_start + size + size // 4, words.offsets[doc_idx + 1])
            passage = set(shingles[start : end - width + 1].tolist())
            matched_weight = sum(
                weight for shingle, weight in weights.items() if shingle in passage
            )
            similarity = round(matched_weight / sum(weights.values()), 9)
            if (
                similarity >= self._matching.min_similarity
                or (doc_idx, item_idx, item_start) in excerpts
            ):
                yield doc_idx, self._ids[item_idx], similarity

    def _candidates(self, words: arrays.TokenBatch) -> Iterator[tuple[int, int, int]]:
        """Yield (document index, item index, implied item start) for each SimHash candidate."""
        weights = word_weights(words)
        starts = [size_class.starts_in(words) for size_class in self._classes]
        for chunk_start in range(0, len(weights), _SEARCH_CHUNK_WORDS):
            chunk = slice(
                chunk_start, chunk_start + _SEARCH_CHUNK_WORDS + self._classes[-1].width
            )
            simhash = WindowSimHash(words.hashes[chunk], weights[chunk])
            for size_class, class_starts in zip(self._classes, starts):
                low, high = class_starts.searchsorted(
                    [chunk_start, chunk_start + _SEARCH_CHUNK_WORDS]
                )
                for start, item_idx, offset in size_class.candidates(
                    class_starts[low:high] - chunk_start, simhash
                ):
                    yield words.owners[
                        chunk_start + start
                    ], item_idx, chunk_start + start - offset
