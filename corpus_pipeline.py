"""Build a deduplicated, source-balanced and tokenized training corpus from raw documents.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output is
written to Parquet and read back as the next stage's ``docs``, so executor loss recomputes at most part of one stage.

All stages process texts without truncation and return an empty table for empty input. Extra columns pass through
unchanged regardless of name, except for those listed in the ``tokenize`` docstring.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrace.llm import bpe
from ringtrace.llm.batches import to_utf8_bytes
from ringtrace.llm.exact import drop_exact_duplicates, longest_first, without_whitespace
from ringtrace.llm.language import (
    UNDETERMINED,
    LanguageIdentifier,
    train_language_model,
)
from ringtrace.llm.mixing import mix_sources, repetition_rates
from ringtrace.llm.queries import read_table, load_default_vocabulary
from ringtrace.llm.simhash import drop_near_duplicates
from ringtrace.plans.scratch import save


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or cannot be confidently classified as one of the labeled languages.

    Null and empty texts are dropped. A null ``lang`` or ``source`` is ignored, and duplicate rows are kept or dropped
    together. If no row has a language label, warn and return the input unchanged.
    """
    model = train_language_model(docs)
    if model.languages == (UNDETERMINED,):
        warnings.warn(
            "no document has a language label, so none is rejected", stacklevel=2
        )
        return docs
    return LanguageIdentifier(
        model, declared=F.col("lang"), host=F.col("source")
    ).filter(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace, and keep the longest in each group.

    Ties are broken by smallest id, nulls last. Null, empty and blank texts form one group. Duplicate rows collapse to
    a single row.
    """
    return drop_exact_duplicates(docs, without_whitespace, longest_first())


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the document with the smallest id in each cluster.

    Fingerprints within Hamming distance 4 are clustered transitively. Null ids sort last, and different texts with the
    same id are ordered by hash. Null, empty and blank texts have fingerprint 0. Duplicate rows collapse to a single row.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents so that each source's share is proportional to the square root of its size.

    A null source is treated as its own source, and a null text has the same weight as an empty one. Upsampled copies
    keep their id, and every occurrence of a duplicate row gets the same number of copies.
    """
    return mix_sources(docs, repetition_rates(docs, temperature=2.0))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its BPE ``token_ids``, the token count ``n_tokens`` and a ``lossless`` round-trip flag.

    Null and empty texts produce no tokens, and duplicate rows are all encoded. Input columns with any of these three
    names are overwritten, and an input column named ``decoded`` is dropped.
    """
    summary = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "lossless": F.col("decoded") == to_utf8_bytes("text"),
    }
    return (
        bpe.round_trip(docs, load_default_vocabulary())
        .withColumns(summary)
        .drop("text", "decoded")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", balance_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, discarding each stage's output once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        previous_checkpoint = checkpoint
        checkpoint = save(stage(spark, docs, sf_dir))
        docs = checkpoint.rows
        if previous_checkpoint is not None:
            previous_checkpoint.discard()
    return docs
