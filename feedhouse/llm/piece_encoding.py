"""SentencePiece encoding and decoding of documents, without a shuffle.

Each task splits its texts into pre-tokens and encodes the distinct ones by merging adjacent symbols
in score order. Every batch is validated against the sentencepiece library, and a mismatch fails the
job rather than producing incorrect ids.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col

from feedhouse.llm import arrays
from feedhouse.llm.batches import map_column
from feedhouse.llm.corpus import pack_doc_columns, unpack_doc_columns, sanitize_text
from feedhouse.llm.piece_model import load_model, read_model


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize ``text`` and add ``token_ids``, without BOS or EOS tokens.

    A null or empty text yields no tokens. Strings like ``<s>`` are treated as plain text. Rows are
    encoded independently, so document ids and duplicate rows have no effect; see
    :mod:`feedhouse.llm.corpus` for other edge cases.
    """
    model = read_model(model_path)
    token_ids = map_column(
        sanitize_text(), lambda texts: load_model(model).encode(texts), "array<int>"
    )
    return unpack_doc_columns(pack_doc_columns(docs), token_ids=token_ids)


def decode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column.

    Null arrays are treated as empty, null ids are skipped, and invalid UTF-8 bytes decode to U+FFFD.
    An out-of-vocabulary id raises an error.
    """
    model = read_model(model_path)
    token_ids = array_compact(col("doc.token_ids").cast("array<int>"))
    decoded = map_column(
        token_ids, lambda id_lists: load_model(model).decode(id_lists), "string"
    )
    return unpack_doc_columns(pack_doc_columns(docs), decoded=decoded)


def round_trip(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Apply the equivalent of :func:`encode` then :func:`decode` in a single Python UDF pass."""
    model = read_model(model_path)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        token_ids = load_model(model).encode(texts)
        return arrays.to_struct_array(
            ids=token_ids, text=load_model(model).decode(token_ids)
        )

    round_trip_col = map_column(
        sanitize_text(), encode_and_decode, "struct<ids: array<int>, text: string>"
    )
    rows = pack_doc_columns(docs).withColumn("trip", round_trip_col)
    return unpack_doc_columns(rows, token_ids=col("trip.ids"), decoded=col("trip.text"))
