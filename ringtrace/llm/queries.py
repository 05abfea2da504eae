"""Queries that run the corpus operators with production settings on a directory of tables.

A ``<NAME>_SQL`` constant next to a query is the equivalent DuckDB SQL, and the tests compare their results.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrace.llm import bpe, web
from ringtrace.llm.alignment import align_tokens, score_links
from ringtrace.llm.batches import to_utf8_bytes
from ringtrace.llm.exact import longest_first, mark_exact_duplicates, without_whitespace
from ringtrace.llm.jaccard import JaccardJoin
from ringtrace.llm.language import LanguageIdentifier, train_language_model
from ringtrace.llm.licenses import scan_licenses
from ringtrace.llm.lines import deduplicate_lines
from ringtrace.llm.mixing import mix_sources, repetition_rates
from ringtrace.llm.neighbours import nearest_neighbours
from ringtrace.llm.quality import score_quality, train_quality_model
from ringtrace.llm.runs import collapse_runs
from ringtrace.llm.simhash import group_near_duplicates
from ringtrace.llm.token_models import ByteLevelModel, PieceModel
from ringtrace.plans.skew import repartition_small_scan

RANK_FILE = "byte_bpe_50k.tiktoken"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# The licence report counts exact matches of these phrases.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_small_scan(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def load_default_token_models(
    tokenizer_dir: str | None = None,
) -> tuple[ByteLevelModel, PieceModel]:
    """Load the byte-level and SentencePiece tokenizers from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return ByteLevelModel.from_file(
        tokenizer_dir / BYTE_LEVEL_FILE
    ), PieceModel.from_file(tokenizer_dir / PIECE_FILE)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, positions of exact base phrase matches, and best notice match score."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*BASE_PHRASES),
    )
    return scanned_df.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(notices.label)), ',') AS labels",
        "coalesce(array_max(transform(notices, notice -> 1 - notice.edits / length(notice.phrase))), 0D) AS score",
        "to_json(notices) AS spans",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product among all other rows, for each embedding id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, load_default_vocabulary()).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and the smallest id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of four.
    """
    groups_df = group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4
    )
    return groups_df.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being good prose, using a model trained on the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(docs))


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and page. Each row has either a ``doc_id`` or a ``page_id``.

    The text model is trained on the document labels. Extra signals are a page's markup and URL, and a document's source.
    """
    docs = read_table(spark, data_dir, "documents")
    html = F.col("html")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        web.extract_visible_text(html).alias("text"),
        web.extract_declared_language(html).alias("declared"),
        web.extract_host(F.col("url")).alias("host"),
    )
    corpus = docs.selectExpr("doc_id", "text", "source AS host").unionByName(
        pages, allowMissingColumns=True
    )
    identifier = LanguageIdentifier(
        train_language_model(docs), declared=F.col("declared"), host=F.col("host")
    )
    return identifier.identify(corpus, carry=("doc_id", "page_id"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within one word edit or one character edit of an earlier line in the corpus.

    Short lines can be that similar by chance, so word edits require at least 5 words and character edits 11 characters.
    """
    docs = read_table(spark, data_dir, "documents")
    return deduplicate_lines(
        docs, max_edits=1, min_chars=11, max_word_edits=1, min_words=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the corpus at its original size, weighting each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, repetition_rates(docs, temperature=2.0), with_draws=True)


EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best = 1 AS kept, sha256(content) AS text_sha256
FROM texts WINDOW best AS (PARTITION BY content ORDER BY points DESC, doc_id NULLS LAST)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates ignoring whitespace, mark the longest as kept, and add a digest of the normalised text."""
    digest = F.sha2(to_utf8_bytes(without_whitespace(F.col("text"))), 256).alias(
        "text_sha256"
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", digest)
    marked_df = mark_exact_duplicates(docs, without_whitespace, longest_first())
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    docs = read_table(spark, data_dir, "documents")
    aligned_df = align_tokens(
        docs, *load_default_token_models(), fields=[*count_cols, "groups", "id_pairs"]
    )
    digest = "if(n_groups > 0, sha2(groups, 256), '') AS groups_sha256"
    scored_df = score_links(
        aligned_df.selectExpr("doc_id", *count_cols, digest, "id_pairs")
    )
    return scored_df.select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's three-word shingle count and the smallest id in its connected component.

    Documents are connected when their Jaccard similarity is at least 0.9.
    """
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    ).groups()


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Summarise each row's periodic runs of at least 12 words.

    Returns the run count, the longest run, and digests of the run list and the collapsed text. Ties for the longest run
    are broken by earliest start, then shortest period. The longest-run columns are null if there are no runs.
    """
    sortable_runs = "transform(runs, run -> struct(-run.length AS order, run.start, run.period, run.length))"
    formatted_runs = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return (
        collapse_runs(docs, min_words=12)
        .withColumn("longest", F.expr(f"array_min({sortable_runs})"))
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "longest.start",
            "longest.length",
            "longest.period",
            "1000 * longest.length DIV longest.period AS exponent_milli",
            f"sha2(array_join({formatted_runs}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )
