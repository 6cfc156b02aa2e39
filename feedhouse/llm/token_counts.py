"""Count tokens per document without materializing token ids.

A text's token count is the sum over its pre-tokens, and a corpus has far fewer distinct pre-tokens
than words. The piece count of each distinct pre-token is therefore computed once, joined to its
per-document frequency, and summed. Frequent pre-tokens would skew that join, so a bounded number
of them are broadcast and joined map-side; only the rare ones are shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from feedhouse.llm import arrays
from feedhouse.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_column,
    iter_partial_sum_batches,
    iter_text_slices,
)
from feedhouse.llm.corpus import Corpus, coalesce_zero, steps, unpack_doc_columns
from feedhouse.llm.frequent import most_frequent
from feedhouse.llm.piece_model import load_model, read_model
from feedhouse.sources.workspace import materialize

_MAX_BROADCAST_PRE_TOKEN_LENGTH = 64


def count_tokens(
    docs: DataFrame, model_path: str | None = None, broadcast_rows: int = 100_000
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the SentencePiece token count excluding BOS and EOS.

    Both are 0 for a null or empty text; see :mod:`feedhouse.llm.corpus` for other edge cases.
    ``broadcast_rows`` limits the broadcast size and does not affect the counts.
    """
    corpus = Corpus(docs)
    model = read_model(model_path)
    with steps(corpus.spark) as keep:
        partial_counts = map_batches(
            corpus.texts,
            partial(_count_pre_tokens, model),
            "pre_token string, uses long",
        )
        piece_count = map_column(
            col("pre_token"), partial(_count_pieces, model), "long"
        )
        pre_token_counts = partial_counts.groupBy("pre_token").agg(
            F.sum("uses").alias("uses")
        )
        vocabulary = keep(pre_token_counts.withColumn("pieces", piece_count))

        broadcastable = vocabulary.filter(
            octet_length("pre_token") <= _MAX_BROADCAST_PRE_TOKEN_LENGTH
        )
        top_pre_tokens = (
            most_frequent(broadcastable, "uses", broadcast_rows).toArrow().to_pydict()
        )
        frequent = corpus.spark.sparkContext.broadcast(
            dict(zip(top_pre_tokens["pre_token"], top_pre_tokens["pieces"]))
        )
        counts_by_doc = keep(
            map_batches(
                corpus.texts,
                partial(_count_pre_tokens_by_document, model, frequent),
                "row long, pre_token string, amount long",
            )
        )
        frequent_counts = counts_by_doc.filter(col("pre_token").isNull()).select(
            "row", "amount"
        )
        rare_counts = counts_by_doc.join(vocabulary, "pre_token").select(
            "row", col("amount") * col("pieces")
        )
        totals = materialize(
            frequent_counts.union(rare_counts)
            .groupBy("row")
            .agg(F.sum("amount").alias("total"))
        )

    # Compute the size before the join, so the text is not shuffled if the caller drops it.
    docs_with_counts = corpus.rows.withColumn("size", octet_length("doc.text")).join(
        totals, "row", "left"
    )
    return unpack_doc_columns(
        docs_with_counts, n_bytes=coalesce_zero("size"), n_tokens=coalesce_zero("total")
    )


def _count_pre_tokens(model: bytes, batches: Batches) -> Iterator[Columns]:
    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        tokens = load_model(model).pre_tokens(batch["text"])
        return pa.table(
            {"pre_token": tokens.distinct, "uses": np.bincount(tokens.codes)}
        )

    return iter_partial_sum_batches(map(count_batch, iter_text_slices(batches)))


def _count_pieces(model: bytes, pre_tokens: pa.Array) -> pa.Array:
    return pa.array(
        map(len, load_model(model).library_ids(pre_tokens.to_pylist())), pa.int64()
    )


def _count_pre_tokens_by_document(
    model: bytes, frequent: Broadcast, batches: Batches
) -> Iterator[Columns]:
    """Yield the frequency of each rare pre-token per document.

    A row with a null pre-token holds the total piece count of the document's frequent pre-tokens.
    """
    for batch in iter_text_slices(batches):
        row_ids = batch["row"].to_numpy()
        tokens = load_model(model).pre_tokens(batch["text"])
        distinct_tokens = tokens.distinct.to_numpy(zero_copy_only=False)
        piece_counts = np.fromiter(
            map(frequent.value.get, distinct_tokens, repeat(0)), np.int64
        )[tokens.codes]
        yield row_ids, pa.nulls(len(row_ids), pa.string()), arrays.segment_sums(
            piece_counts, tokens.offsets
        )

        is_rare = piece_counts == 0
        pairs = tokens.owners[is_rare] << 32 | tokens.codes[is_rare]
        pairs, frequencies = np.unique(pairs, return_counts=True)
        yield row_ids[pairs >> 32], tokens.distinct.take(
            pairs & 0xFFFFFFFF
        ), frequencies
