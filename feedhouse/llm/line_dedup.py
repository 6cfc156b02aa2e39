"""Corpus-wide removal of exact and near-duplicate lines.

1. An aggregation finds and excludes exact duplicates, so a frequent line is processed only once.
2. Each distinct line gets MinHash bands over its character shingles. Lines with a matching band
   share an LSH bucket.
3. Candidates are verified by exact Jaccard similarity. Each is first compared with its bucket's
   leader (the most central line), which resolves a group of near-duplicates in linear time. Pairs
   in a bucket that are still in different components are checked next, so none is missed.
4. Union-find merges the verified pairs, and the first line of each component is kept.

Only DataFrame functions are used, unless the caller opts for the Arrow shingling implementation.
Each line is keyed by a ``line`` struct of its document's ``row`` and its line ``number``.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bit_count,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    lower,
    ltrim,
    nvl2,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from feedhouse.llm.corpus import Corpus, steps, unpack_doc_columns, sanitize_text
from feedhouse.llm.line_similarity import LINE_KEY_COLUMNS, PARITY_WORDS, LineSimilarity
from feedhouse.llm.union_find import find_roots, replace_with_roots
from feedhouse.operators.joins import lookup_join
from feedhouse.session import setting, get_shuffle_partitions
from feedhouse.sources.workspace import Materializer, materialize

_WHITE_SPACE = " \t\x0b\x0c\r"
_LINES_PER_SALT = 256
_BLOOM_FILTER_THRESHOLD_CONF = (
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
)


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove duplicate lines from ``text``; add ``n_lines`` and zero-based ``removed_lines``.

    Text is split on line feeds, and whole lines are compared after lowercasing and trimming. A line
    shorter than a shingle matches only its exact duplicates, and blank lines are always kept. Each
    component keeps its earliest line in its earliest document. A null text has no lines and stays
    null; see :mod:`feedhouse.llm.corpus` for other edge cases.
    """
    corpus = Corpus(docs)
    with steps(corpus.spark) as checkpoint:
        exact_duplicates = checkpoint(_find_exact_duplicates(corpus, checkpoint))
        candidates = _candidates(corpus, exact_duplicates, similarity, checkpoint)
        near_duplicates = _find_near_duplicates(candidates, similarity, checkpoint)
        removed = materialize(
            _collect_line_numbers(exact_duplicates.union(near_duplicates))
        )

    # Avoid a broadcast: arrays of small integers compress so well that file size understates memory use.
    rows = corpus.beside(removed.hint("merge")).withColumn(
        "lines", _split_lines(sanitize_text())
    )
    remaining_lines = transform(
        _remaining_line_numbers(), lambda number: col("lines")[number]
    )
    return unpack_doc_columns(
        rows,
        text=nvl2("numbers", array_join(remaining_lines, "\n"), "doc.text"),
        n_lines=when(col("doc.text") != "", size("lines")).otherwise(0).cast("long"),
        removed_lines=coalesce(sort_array("numbers"), array()),
    )


def _find_exact_duplicates(corpus: Corpus, checkpoint: Materializer) -> DataFrame:
    """Return each ``line`` that is an exact duplicate of an earlier one."""
    numbered_lines = corpus.texts.select(
        "row", posexplode(_split_lines("text")).alias("number", "text")
    )
    digest = [xxhash64(lit(half), "text").alias(half) for half in ("high", "low")]
    line_hashes = checkpoint(
        numbered_lines.filter(_is_non_blank()).select(_line_key(), *digest)
    )
    groups = line_hashes.groupBy("high", "low").agg(
        F.min("line").alias("first"), count("*").alias("n")
    )
    duplicates = lookup_join(
        line_hashes, checkpoint(groups.filter(col("n") > 1)), ["high", "low"]
    )
    return duplicates.filter(col("line") != col("first")).select("line")


def _candidates(
    corpus: Corpus,
    exact_duplicates: DataFrame,
    similarity: LineSimilarity,
    checkpoint: Materializer,
) -> DataFrame:
    """Return each ``line`` with shared ``buckets``, plus its ``text`` and those buckets' total size."""
    # A task holds the signatures of all its lines, which take about twice the memory of their text.
    num_partitions = 2 * get_shuffle_partitions(corpus.spark)
    duplicates_by_doc = _collect_line_numbers(exact_duplicates).repartition(
        num_partitions, "row"
    )
    documents = corpus.texts.repartition(num_partitions, "row").join(
        duplicates_by_doc, "row", "left"
    )
    remaining_lines = transform(_remaining_line_numbers(), _numbered_text)
    distinct_lines = documents.withColumn("lines", _split_lines("text")).select(
        "row", inline(remaining_lines)
    )

    # Few bands and documents have a match, so runtime Bloom filters prune them before the shuffle.
    # Spark adds these only if the other join side has a filter. It splits skewed buckets itself.
    with steps(corpus.spark) as temp_checkpoint, setting(
        corpus.spark, _BLOOM_FILTER_THRESHOLD_CONF, "0"
    ):
        members = temp_checkpoint(similarity.buckets(_normalize_lines(distinct_lines)))
        is_shared = col("count") > 1
        shared_buckets = temp_checkpoint(
            members.groupBy("bucket").count().filter(is_shared)
        )
        candidates_by_doc = temp_checkpoint(
            members.join(shared_buckets.filter(is_shared), "bucket")
            .groupBy("row", "number")
            .agg(
                collect_list("bucket").alias("buckets"),
                F.sum("count").alias("centrality"),
            )
            .groupBy("row")
            .agg(
                collect_list(struct("number", "buckets", "centrality")).alias("wanted")
            )
        )
        with_text = transform(
            "wanted", lambda line: line.withField("text", col("lines")[line["number"]])
        )
        candidate_docs = corpus.texts.join(
            candidates_by_doc.filter(size("wanted") > 0), "row"
        )
        lines = candidate_docs.withColumn("lines", _split_lines("text")).select(
            "row", inline(with_text)
        )
        return checkpoint(
            _normalize_lines(lines).select(_line_key(), "text", "buckets", "centrality")
        )


def _find_near_duplicates(
    candidates: DataFrame, similarity: LineSimilarity, checkpoint: Materializer
) -> DataFrame:
    """Return every candidate except the first of each connected component."""
    members = candidates.select(
        "line", "centrality", explode("buckets").alias("bucket")
    )
    leader = F.max(struct("centrality", "line"))["line"].alias("leader")
    buckets = checkpoint(
        members.groupBy("bucket").agg(leader, count("*").alias("bucket_size"))
    )
    with_leaders = lookup_join(members.drop("centrality"), buckets, "bucket")
    non_leaders = checkpoint(with_leaders.filter(col("line") != col("leader")))
    leader_pairs = non_leaders.select("line", "leader")
    roots = find_roots(
        _verify_pairs(leader_pairs, candidates, similarity, checkpoint), checkpoint
    )

    # All pairs involving a leader are resolved, so only buckets with multiple non-leaders remain.
    remaining = non_leaders.filter(col("bucket_size") > 2)
    with_components = replace_with_roots(
        remaining.withColumn("component", col("line")), roots, "component"
    )
    with_components = checkpoint(replace_with_roots(with_components, roots, "leader"))
    pairs = _find_unresolved_pairs(with_components, candidates, similarity, checkpoint)
    edges = checkpoint(_verify_pairs(pairs, candidates, similarity, checkpoint))
    merged_roots = find_roots(
        replace_with_roots(replace_with_roots(edges, roots, "left"), roots, "right"),
        checkpoint,
    )
    return roots.union(merged_roots).select("node")


def _find_unresolved_pairs(
    members: DataFrame,
    candidates: DataFrame,
    similarity: LineSimilarity,
    checkpoint: Materializer,
) -> DataFrame:
    """Return potentially similar pairs that share a bucket but are in different components.

    At least one line of each pair is outside the bucket leader's component. Buckets are salted in
    proportion to their size. The Hamming distance between two parity sketches is a lower bound on
    the size of the shingle sets' symmetric difference, so the join prunes nearly all dissimilar
    pairs with no false negatives.
    """
    is_unmatched = col("component") != col("leader")
    unresolved = checkpoint(
        lookup_join(members, members.filter(is_unmatched), "bucket", "left_semi")
    )
    lines = candidates.join(unresolved, "line", "left_semi").select("line.*", "text")
    sketches = similarity.sketches(lines).select(_line_key(), "shingles", *PARITY_WORDS)
    with_sketches = checkpoint(unresolved.join(sketches, "line"))

    num_salts = ceil(col("bucket_size") / _LINES_PER_SALT)
    unmatched = with_sketches.filter(is_unmatched).withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    salted_members = with_sketches.withColumn("salt", pmod(xxhash64("line"), num_salts))
    xor_words = (col(f"a.{word}").bitwiseXOR(col(f"b.{word}")) for word in PARITY_WORDS)
    # Summing as doubles is exact for these small counts and avoids an overflow check per addition.
    bit_counts = (bit_count(bits).cast("double") for bits in xor_words)
    left_size = col("a.shingles")
    right_size = col("b.shingles")
    min_diff_size = greatest(reduce(add, bit_counts), F.abs(left_size - right_size))
    return (
        unmatched.alias("a")
        .join(salted_members.alias("b"), ["bucket", "salt"])
        .filter(col("a.component") != col("b.component"))
        .filter(similarity.is_reached(left_size + right_size, min_diff_size))
        .select(least("a.line", "b.line"), greatest("a.line", "b.line"))
    )


def _verify_pairs(
    pairs: DataFrame,
    candidates: DataFrame,
    similarity: LineSimilarity,
    checkpoint: Materializer,
) -> DataFrame:
    """Return the distinct ``(left, right)`` pairs whose shingle sets meet the Jaccard threshold."""
    pairs = checkpoint(pairs.toDF("left", "right").distinct())
    for side in pairs.columns:
        texts = candidates.select(
            col("line").alias(side), col("text").alias(f"{side}_text")
        )
        pairs = lookup_join(pairs, texts, side)
    return similarity.similar_pairs(pairs).select("left", "right")


def _normalize_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines, then trim and lowercase ``text`` for comparison."""
    normalized_text = lower(btrim("text", lit(_WHITE_SPACE)))
    return lines.filter(_is_non_blank()).withColumn("text", normalized_text)


def _is_non_blank() -> Column:
    return ltrim("text", lit(_WHITE_SPACE)) != ""


def _line_key() -> Column:
    return struct(*LINE_KEY_COLUMNS).alias("line")


def _split_lines(text: Column | str) -> Column:
    return split(text, "\n")


def _numbered_text(number: Column) -> Column:
    return struct(number.alias("number"), col("lines")[number].alias("text"))


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    return lines.groupBy("line.row").agg(collect_list("line.number").alias("numbers"))


def _remaining_line_numbers() -> Column:
    all_line_numbers = sequence(lit(0), size("lines") - 1)
    return array_except(all_line_numbers, coalesce("numbers", array()))
