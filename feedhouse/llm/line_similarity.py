"""Line similarity over character shingles, using DataFrame functions or Arrow batches.

Both implementations use the same algorithm. The DataFrame version needs no Python on the executors.
The Arrow version uses less CPU time because its hashing is vectorized.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    encode,
    explode,
    expr,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from feedhouse.functions.evaluation import compute_once
from feedhouse.llm import arrays
from feedhouse.llm.batches import map_column

LINE_KEY_COLUMNS = ("row", "number")
PARITY_WORDS = [f"parity_{word}" for word in range(32)]

_EMPTY_BIN = -1
# At or below this many shingles, one-permutation bands overlap too much to be reliable.
_FEW_SHINGLES = 20

# The Arrow version packs a line index and a shingle hash into one integer; the hash gets the low bits.
_HASH_BITS = 44
_SLICE_BYTES = 1 << 17


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and LSH candidate generation for near-duplicate lines.

    Signatures use one-permutation MinHash: hashes are distributed over a ring of bins, and each bin
    keeps its minimum. A band takes the next non-empty bins from its starting position. As with
    independent permutations, each band row matches with a probability close to the lines'
    similarity. With the defaults, a pair right at the threshold shares a band 99% of the time.

    For a line with few shingles, such a band covers nearly the whole set. These lines, and any small
    enough to be similar to them, therefore also get bands with an independent permutation per row.

    Each input line has its document's ``row``, its line ``number`` and its ``text``.
    """

    shingle_chars: int = 8
    percent: int = 80
    bands: int = 14
    band_rows: int = 5

    def is_reached(self, total_size: Column, diff_size: Column) -> Column:
        """Check the Jaccard threshold given two sets' total size and symmetric difference size."""
        return (100 + self.percent) * diff_size <= (100 - self.percent) * total_size

    def buckets(self, lines: DataFrame) -> DataFrame:
        """Return ``row``, ``number`` and an LSH ``bucket`` for each band of each line.

        No shuffle is needed if the input is partitioned by ``row``.
        """
        return self._ring_buckets(lines).union(self._small_set_buckets(lines))

    def sketches(self, lines: DataFrame) -> DataFrame:
        """Compute each line's ``shingles`` count and a parity bitmap where each shingle flips a bit."""
        shingles = lines.select(
            *LINE_KEY_COLUMNS, explode(self._shingle_set("text")).alias("shingle")
        )
        bit_masks = shingles.select(
            *LINE_KEY_COLUMNS,
            pmod(shiftright("shingle", 6), len(PARITY_WORDS)).alias("word"),
            expr("shiftleft(1L, int(shingle & 63)) AS flip"),
        )
        parity_cols = (
            coalesce(expr(f"bit_xor(flip) FILTER (WHERE word = {word})"), lit(0)).alias(
                name
            )
            for word, name in enumerate(PARITY_WORDS)
        )
        return bit_masks.groupBy(*LINE_KEY_COLUMNS).agg(
            count("*").alias("shingles"), *parity_cols
        )

    def similar_pairs(self, pairs: DataFrame) -> DataFrame:
        """Filter to pairs whose ``left_text`` and ``right_text`` meet the exact Jaccard threshold."""
        shingle_sets = {
            "a": self._shingle_set("left_text"),
            "b": self._shingle_set("right_text"),
        }
        total_size = size("a").cast("long") + size("b")
        overlap = size("a") - size(array_except("a", "b"))
        return compute_once(pairs, **shingle_sets).filter(
            self.is_reached(total_size, total_size - 2 * overlap)
        )

    @property
    def _small_set_size(self) -> int:
        """Maximum size of a set that can be similar to one with ``_FEW_SHINGLES`` shingles."""
        return _FEW_SHINGLES * 100 // max(self.percent, 1)

    def _ring_buckets(self, lines: DataFrame) -> DataFrame:
        """Return a bucket per one-permutation band, skipping empty bands as they repeat the next."""
        band_rows = self.band_rows
        num_bins = self.bands * self.band_rows
        rings = self._signatures(lines).select(
            *LINE_KEY_COLUMNS, concat("minima", "minima").alias("ring")
        )
        # Reference the ring in the generator, otherwise Spark recomputes it for every band.
        starts = sequence(lit(1), size("ring") - num_bins, lit(band_rows))
        bands = rings.withColumn("start", explode(starts))
        band_bins = F.slice("ring", "start", band_rows)
        densified_bins = F.slice(
            array_remove(F.slice("ring", "start", num_bins), _EMPTY_BIN), 1, band_rows
        )
        min_hashes = when(array_min(band_bins) > _EMPTY_BIN, band_bins).otherwise(
            densified_bins
        )
        non_empty_bands = bands.filter(array_max(band_bins) > _EMPTY_BIN)
        return non_empty_bands.select(
            *LINE_KEY_COLUMNS, xxhash64(min_hashes).alias("bucket")
        )

    def _small_set_buckets(self, lines: DataFrame) -> DataFrame:
        """Return a bucket per independent-permutation band for lines with small shingle sets."""
        max_size = self._small_set_size
        shingles = self._shingle_set("text")
        # Check the prefix first: a long line has a small set only if its prefix is repetitive too.
        prefix_shingles = self._shingle_set(
            substring("text", 1, max_size + self.shingle_chars)
        )
        small_set_lines = lines.filter(
            when(size(prefix_shingles) <= max_size, size(shingles) <= max_size)
        )
        bands = explode(sequence(lit(1), lit(self.bands)))
        with_bands = compute_once(small_set_lines, shingles=shingles).withColumn(
            "band", bands
        )

        def min_hash(band_row: int) -> Column:
            permuted = transform(
                "shingles", lambda shingle: xxhash64(shingle, "band", lit(band_row))
            )
            return array_min(permuted)

        return with_bands.select(
            *LINE_KEY_COLUMNS,
            xxhash64(*map(min_hash, range(self.band_rows))).alias("bucket"),
        )

    def _signatures(self, lines: DataFrame) -> DataFrame:
        """Compute the per-bin hash ``minima`` for each ``row`` and ``number``.

        Spark interprets lambdas per element, but compiles a generator and an aggregate into a single
        loop. Filtering each ``min`` means that loop updates only one bin per shingle.
        """
        num_bins = self.bands * self.band_rows
        shingle_bytes = 2 * self.shingle_chars
        # Also group by a hash: small consecutive keys collide in the aggregate's first-level hash map.
        encoded = compute_once(
            lines, spread=xxhash64(*LINE_KEY_COLUMNS), units=encode("text", "UTF-16BE")
        )
        shingle = substring("units", col("start"), shingle_bytes)
        shingles = (
            encoded.withColumn("start", explode(self._starts(col("units"), 2)))
            .withColumn("hash", shiftrightunsigned(xxhash64(shingle), 1))
            .withColumn("bin", col("hash") % num_bins)
        )
        min_aggs = (
            expr(f"min(hash) FILTER (WHERE bin = {i})") for i in range(num_bins)
        )
        minima = array(*(coalesce(value, lit(_EMPTY_BIN)) for value in min_aggs))
        return shingles.groupBy(*LINE_KEY_COLUMNS, "spread").agg(minima.alias("minima"))

    def _shingle_set(self, text: Column | str) -> Column:
        """Return the distinct shingle hashes of ``text``."""

        def hash_shingles(encoded: Column) -> Column:
            shingle_bytes = 4 * self.shingle_chars
            starts = self._starts(encoded, 4)
            return transform(
                starts, lambda start: xxhash64(substring(encoded, start, shingle_bytes))
            )

        # A lambda's argument is read in place, whereas a column would be copied for every shingle.
        return array_distinct(
            transform(array(encode(text, "UTF-32")), hash_shingles)[0]
        )

    def _starts(self, encoded: Column, char_bytes: int) -> Column:
        """Return shingle start positions in a fixed-width encoding. A short line is one shingle."""
        last_start = length(encoded) - self.shingle_chars * char_bytes + 1
        return sequence(lit(1), greatest(last_start, lit(1)), lit(char_bytes))


class ArrowLineSimilarity(LineSimilarity):
    """A :class:`LineSimilarity` that vectorizes character-level work with NumPy."""

    def buckets(self, lines: DataFrame) -> DataFrame:
        bands = map_column(col("text"), self._bands_of, "array<long>", _SLICE_BYTES)
        with_bands = lines.select("row", "number", bands.alias("bands"))
        return with_bands.select("row", "number", explode("bands").alias("bucket"))

    def sketches(self, lines: DataFrame) -> DataFrame:
        fields = ", ".join(f"{name}: long" for name in ("shingles", *PARITY_WORDS))
        sketch = map_column(
            col("text"), self._sketches_of, f"struct<{fields}>", _SLICE_BYTES
        )
        return lines.select(*LINE_KEY_COLUMNS, sketch.alias("sketch")).select(
            *LINE_KEY_COLUMNS, "sketch.*"
        )

    def similar_pairs(self, pairs: DataFrame) -> DataFrame:
        texts = struct("left_text", "right_text")
        schema = "struct<total: long, differing: long>"
        with_sizes = pairs.withColumn(
            "sets", map_column(texts, self._compare, schema, _SLICE_BYTES)
        )
        return with_sizes.filter(
            self.is_reached(col("sets.total"), col("sets.differing"))
        )

    def _sets_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingles as a flat array with per-text offsets."""
        sizes = pc.utf8_length(texts).to_numpy()
        padding = self.shingle_chars - 1
        padded = ("\n" * padding).join([*texts.to_numpy(zero_copy_only=False), ""])
        chars = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        counts = np.maximum(sizes - padding, 1)
        starts = arrays.concat_ranges(
            arrays.sizes_to_offsets(sizes + padding)[:-1], counts
        )
        hashes = arrays.mix64(arrays.window_hashes(chars, self.shingle_chars)[starts])
        line_prefixes = np.arange(len(texts) + 1) << _HASH_BITS
        truncated_hashes = (hashes >> (64 - _HASH_BITS)).view(np.int64)
        shingles = np.sort(np.repeat(line_prefixes[:-1], counts) | truncated_hashes)
        shingles = shingles[np.append(True, shingles[1:] != shingles[:-1])]
        return shingles, shingles.searchsorted(line_prefixes)

    def _bands_of(self, texts: pa.Array) -> pa.ListArray:
        shingles, offsets = self._sets_of(texts)
        band_bounds = (np.arange(self.bands + 1) << _HASH_BITS) // self.bands
        band_offsets = shingles.searchsorted(
            (np.arange(len(texts))[:, None] << _HASH_BITS) + band_bounds
        )
        is_non_empty = np.diff(band_offsets) > 0
        line_indices = np.nonzero(is_non_empty)[0][:, None]
        ring_positions = (
            band_offsets[:, :-1][is_non_empty][:, None]
            - offsets[line_indices]
            + np.arange(self.band_rows)
        )
        min_hashes = shingles[
            offsets[line_indices] + ring_positions % np.diff(offsets)[line_indices]
        ]
        buckets = (
            arrays.mix64(min_hashes - (line_indices << _HASH_BITS))
            .sum(axis=1)
            .view(np.int64)
        )

        sizes = np.diff(offsets)
        band_counts = is_non_empty.sum(axis=1)
        is_small = sizes <= self._small_set_size
        small_sets = shingles[np.repeat(is_small, sizes)] % (1 << _HASH_BITS)
        insert_positions = np.repeat(np.cumsum(band_counts)[is_small], self.bands)
        buckets = np.insert(
            buckets,
            insert_positions,
            self._small_set_bands(small_sets, sizes[is_small]),
        )
        return arrays.to_list_array(
            buckets, arrays.sizes_to_offsets(band_counts + self.bands * is_small)
        )

    def _small_set_bands(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute independent-permutation band hashes for concatenated sets, in set order."""
        starts = arrays.sizes_to_offsets(sizes)[:-1]
        bands = np.zeros((len(sizes), self.bands), np.uint64)
        for i in range(self.bands * self.band_rows):
            permuted = arrays.mix64(shingles | ((i + 1) << _HASH_BITS))
            bands[:, i // self.band_rows] += np.minimum.reduceat(permuted, starts)
        return bands.ravel().view(np.int64)

    def _sketches_of(self, texts: pa.Array) -> pa.StructArray:
        shingles, offsets = self._sets_of(texts)
        parity_words = np.zeros((len(PARITY_WORDS), len(texts)), np.int64)
        indices = (shingles >> 6) % len(PARITY_WORDS), shingles >> _HASH_BITS
        np.bitwise_xor.at(parity_words, indices, 1 << (shingles & 63))
        return arrays.to_struct_array(
            shingles=np.diff(offsets), **dict(zip(PARITY_WORDS, parity_words))
        )

    def _compare(self, pairs: pa.StructArray) -> pa.StructArray:
        (left, left_offsets), (right, right_offsets) = map(
            self._sets_of, pairs.flatten()
        )
        overlap_pair_indices = (
            np.intersect1d(left, right, assume_unique=True) >> _HASH_BITS
        )
        total_size = np.diff(left_offsets + right_offsets)
        diff_size = total_size - 2 * np.bincount(
            overlap_pair_indices, minlength=len(pairs)
        )
        return arrays.to_struct_array(total=total_size, differing=diff_size)
