"""Clean and tokenize raw documents for language model training.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes the session, the previous stage's output, and the data directory. Its output is
written as Parquet to the cluster's shared storage and read back by the next stage, so losing an
executor only requires recomputing part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct

from feedhouse.llm.decontamination import find_contamination
from feedhouse.llm.host_quality import judge_quality
from feedhouse.llm.line_dedup import dedup_lines
from feedhouse.llm.near_dedup import find_near_duplicates
from feedhouse.llm.piece_encoding import round_trip
from feedhouse.llm.queries import load
from feedhouse.session import session_builder
from feedhouse.sources.workspace import ScratchSpace, materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that have null text or fail a document- or host-level quality rule."""
    quality_df = judge_quality(_isolate_columns(docs, "source"))
    return _restore_columns(quality_df.filter("kept"), docs)


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank."""
    deduped_df = dedup_lines(_isolate_columns(docs))
    should_keep = (size("removed_lines") == 0) | col("text").rlike(r"\S")
    filtered_df = _restore_columns(deduped_df.filter(should_keep), docs)
    if "n_chars" not in docs.columns:
        return filtered_df
    return filtered_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact or near duplicates."""
    return _restore_columns(
        find_near_duplicates(_isolate_columns(docs)).filter("kept"), docs
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that overlap with an item in the data directory's ``benchmark`` table."""
    flagged_df = find_contamination(
        _isolate_columns(docs), load(spark, data_dir, "benchmark")
    )
    return _restore_columns(flagged_df.filter(~col("contaminated")), docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a flag for lossless decoding.

    Null text is treated as empty. Input columns that share an output column's name are overwritten.
    """
    encoded_df = round_trip(_isolate_columns(docs))
    output_cols = {
        "token_ids": col("token_ids"),
        "n_tokens": size("token_ids").cast("long"),
        "round_trips": col("decoded") == coalesce("text", lit("")),
    }
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("text", *output_cols)
    ]
    return encoded_df.select(
        *(col("others")[name].alias(name) for name in passthrough_cols),
        *(expr.alias(name) for name, expr in output_cols.items()),
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the data directory's ``documents``. Empty input gives an empty result."""
    docs = load(spark, data_dir)
    *filter_stages, (_, last_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, data_dir))
        return materialize(last_stage(spark, docs, data_dir))


def _isolate_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select an operator's inputs and pack non-text columns in a struct to avoid name conflicts."""
    passthrough_cols = [
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    ]
    return docs.select(
        "doc_id", "text", *required_cols, struct(*passthrough_cols).alias("others")
    )


def _restore_columns(df: DataFrame, original_df: DataFrame) -> DataFrame:
    columns = (
        col(name) if name == "text" else col("others")[name]
        for name in original_df.columns
    )
    return df.select(*columns).toDF(*original_df.columns)


def main() -> None:
    """Run the pipeline and write its result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenized documents")
    options = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    run(spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
