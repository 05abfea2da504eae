"""Bayesian language identification from a document's text, declared language and host.

    posterior = normalise(P(text | language) * P(declared language | language) * P(language | host))

The text likelihood comes from a byte trigram model, and the reliability of declared languages is estimated from the
corpus. The prior is a leave-one-out estimate from the host's other documents, with hierarchical smoothing from host to
domain to TLD to corpus. Long texts are therefore classified mostly by content, while short ones rely more on the prior.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtrace.llm.batches import (
    map_arrow_partitions,
    make_row_udf,
    batches_to_rows,
    to_utf8_bytes,
)
from ringtrace.llm.rows import (
    pack_columns,
    identity,
    broadcast_if_small,
    pack_rows,
    uniform,
    unpack_rows,
)
from ringtrace.llm.web import extract_domain, extract_tld
from ringtrace.plans.scratch import materialize, save
from ringtrace.plans.skew import skew_join

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Country-code TLDs where each language is commonly used.
LANGUAGE_TLDS = {
    "de": ("at", "ch", "de", "li"),
    "en": ("au", "ca", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("be", "ca", "ch", "fr", "lu", "mc"),
    "it": ("ch", "it"),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("be", "nl"),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "hk", "tw"),
}
_TLD_PRIOR_ODDS = 20.0

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_LETTERS_ONLY = re.sub(rb"[^a-z\x80-\xff]", b" ", bytes(range(256)))
# Assumed fraction of any text that consists of names, quotations and noise.
_FOREIGN_SHARE = 0.1
_TRIGRAMS_PER_STEP = 1 << 16


def _hash_trigrams(text: bytes) -> np.ndarray:
    """Return the hash bucket of the trigram centred on each byte of each word."""
    letters = f" {text.decode(errors='replace').lower()} ".encode().translate(
        _LETTERS_ONLY
    )
    codes = np.frombuffer(letters, np.uint8).astype(np.uint32)
    trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[
        codes[1:-1] != ord(" ")
    ]
    return trigrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios against random text, per trigram bucket and language.

    The last language is ``UNDETERMINED``, which represents the random baseline and covers all unknown languages.
    """

    languages: tuple[str, ...]
    log_odds: np.ndarray

    def evidence(self, text: bytes) -> np.ndarray | None:
        """Return the text's log-likelihood per language, up to a constant, or None if it has no letters."""
        buckets = _hash_trigrams(text)
        total = np.zeros(len(self.languages))
        for start in range(0, len(buckets), _TRIGRAMS_PER_STEP):
            total += np.einsum(
                "ij->j",
                self.log_odds.take(buckets[start : start + _TRIGRAMS_PER_STEP], axis=0),
            )
        # Correct for each byte being counted in three overlapping trigrams.
        return total / 3 if len(buckets) else None


def train_language_model(
    labelled: DataFrame, docs_per_language: int = 20_000
) -> LanguageModel:
    """Train a trigram model on ``text`` and ``lang``, sampling about ``docs_per_language`` rows per language.

    Unlabelled rows are ignored. If there are no labels, the model classifies every text as undetermined.
    """
    labelled = labelled.select("lang", to_utf8_bytes("text").alias("text")).filter(
        ~F.col("lang").isin("", UNDETERMINED)
    )
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    counts = np.zeros((_BUCKETS, len(doc_counts) + 1))
    if doc_counts:
        indexed = labelled.select(
            (F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1).alias(
                "language"
            ),
            "text",
        )
        fraction = F.lit(
            [docs_per_language / n_docs for n_docs in doc_counts.values()]
        )[F.col("language")]
        count_fn = partial(_count_trigrams, languages=len(doc_counts))
        partial_counts = map_arrow_partitions(
            indexed.filter(uniform("text") < fraction),
            count_fn,
            "language int, bucket int, count bigint",
        )
        bucket, language, count = (
            partial_counts.groupBy("bucket", "language").sum("count").toArrow().columns
        )
        counts[bucket.to_numpy(), language.to_numpy()] = count.to_numpy()
    odds = (1 - _FOREIGN_SHARE) * _BUCKETS * counts / np.maximum(
        counts.sum(axis=0), 1
    ) + _FOREIGN_SHARE
    odds[:, -1] = 1
    return LanguageModel((*doc_counts, UNDETERMINED), np.log(odds).astype(np.float32))


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], languages: int
) -> Iterator[dict]:
    counts = np.zeros((languages, _BUCKETS), np.int64)
    for language, text in batches_to_rows(batches):
        np.add.at(counts[language], _hash_trigrams(text), 1)
    language, bucket = np.nonzero(counts)
    yield {"language": language, "bucket": bucket, "count": counts[language, bucket]}


@dataclass(frozen=True)
class LanguageIdentifier:
    """Predicts each document's language from its text and, optionally, its ``declared`` language and ``host``.

    ``host`` is a hostname or any other source label. Null or empty hosts and declared languages are ignored. Each
    level of the prior gives its parent level a pseudo-count of ``smoothing`` documents. Text without letters is
    undetermined with confidence 1; text that matches no known language is undetermined with its posterior as the
    confidence. Ties are broken by language sort order. A document is ``kept`` if its language is known, is in
    ``wanted`` (if set), and has a confidence of at least ``min_confidence``.
    """

    model: LanguageModel
    declared: Column | None = None
    host: Column | None = None
    wanted: tuple[str, ...] | None = None
    min_confidence: float = 0.5
    smoothing: float = 10.0

    def identify(
        self, docs: DataFrame, carry: tuple[str, ...] = ("doc_id",)
    ) -> DataFrame:
        """Return the ``carry`` columns, ``language``, ``confidence`` and ``kept`` per row, including duplicates."""
        return unpack_rows(
            self._decide(docs, pack_columns(carry)), "language", "confidence", "kept"
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the language filter, with their columns unchanged."""
        join_key = F.struct(
            identity(),
            F.xxhash64(F.array(*self._context()).cast("string")).alias("context"),
        )
        # Materialize first, or predicate pushdown would inline the whole chain of prior expressions into the filter.
        predictions = materialize(self._decide(docs, join_key))
        rejected = save(
            predictions.filter("NOT kept").selectExpr("row AS key").distinct()
        )
        return unpack_rows(
            skew_join(
                pack_rows(docs, join_key.alias("key")),
                broadcast_if_small(rejected),
                "key",
                "anti",
            )
        )

    def _context(self) -> list[Column]:
        columns = {"declared": self.declared, "host": self.host}
        return [
            F.nullif(F.lit(value).cast("string"), F.lit("")).alias(name)
            for name, value in columns.items()
        ]

    def _decide(self, docs: DataFrame, row: Column) -> DataFrame:
        if self.smoothing <= 0:
            raise ValueError("smoothing must be positive")
        languages = self.model.languages
        votes = self._votes(docs, row)
        scored = self._with_prior(votes).withColumn(
            "joint", F.zip_with("vote", "prior", lambda vote, p: vote * p)
        )
        top_language = F.get(
            F.lit(list(languages)),
            F.array_position("joint", F.array_max("joint")).cast("int") - 1,
        )
        predictions = scored.select(
            "row",
            F.coalesce(top_language, F.lit(UNDETERMINED)).alias("language"),
            # Round because floating-point summation order affects the last digits.
            F.coalesce(
                F.round(F.array_max("joint") / _array_sum("joint"), 9), F.lit(1.0)
            ).alias("confidence"),
        )
        allowed = [
            lang
            for lang in languages[:-1]
            if self.wanted is None or lang in self.wanted
        ]
        return predictions.withColumn(
            "kept",
            F.col("language").isin(allowed)
            & (F.col("confidence") >= self.min_confidence),
        )

    def _votes(self, docs: DataFrame, row: Column) -> DataFrame:
        """Return ``(row, host, vote)``, where ``vote`` is the document's language distribution before the prior.

        It uses only the document's text and declared language, and is null if the text has no letters.
        """
        languages = [lang.lower() for lang in self.model.languages]
        log_likelihood = make_row_udf(
            docs.sparkSession, self.model.evidence, "array<double>"
        )(to_utf8_bytes("text"))
        features = docs.select(
            row.alias("row"), *self._context(), log_likelihood.alias("evidence")
        )
        # A declared language unknown to the model maps to the last index, which is UNDETERMINED.
        declared_idx = F.pmod(
            F.array_position(F.lit(languages), F.lower("declared")) - 1, len(languages)
        ).cast("int")
        likelihood = F.transform(
            "evidence", lambda log_p: F.exp(log_p - F.array_max("evidence"))
        )
        agreement = F.get("likelihood", "claim") / _array_sum("likelihood")
        scored = save(
            features.select(
                "row",
                "host",
                declared_idx.alias("claim"),
                likelihood.alias("likelihood"),
            ),
            claims=F.count(agreement),
            agreeing=F.sum(agreement),
        )
        # Estimate declared-language accuracy with a 9-in-10 prior. Errors are assumed uniform over the other languages.
        reliability = ((scored.totals["agreeing"] or 0) + 9) / (
            scored.totals["claims"] + 10
        )
        odds = max(
            1.0, reliability * (len(languages) - 1) / max(1 - reliability, math.ulp(1))
        )
        combined = F.transform(
            "likelihood",
            lambda p, i: p * F.when(i == F.col("claim"), odds).otherwise(1.0),
        )
        return scored.rows.withColumn("fused", combined).select(
            "row", "host", _normalise_array("fused").alias("vote")
        )

    def _with_prior(self, votes: DataFrame) -> DataFrame:
        """Add each document's ``prior``. Votes are pre-aggregated by host, so the documents are joined only once."""
        n_languages = len(self.model.languages)

        def sum_elementwise(column: str) -> Column:
            return F.array(
                *(
                    F.coalesce(F.sum(F.col(column)[i]), F.lit(0.0))
                    for i in range(n_languages)
                )
            )

        host_votes = votes.groupBy("host").agg(
            sum_elementwise("vote").alias("host_votes")
        )
        levels = {
            "domain": extract_domain(F.col("host")),
            "suffix": extract_tld(F.col("host")),
        }
        hosts = save(host_votes.withColumns(levels)).rows
        corpus_votes = hosts.agg(sum_elementwise("host_votes")).first()[0]
        host_lookup = hosts
        for level in levels:
            level_votes = hosts.groupBy(level).agg(
                sum_elementwise("host_votes").alias(f"{level}_votes")
            )
            host_lookup = skew_join(host_lookup, level_votes, level, "left")
        df = skew_join(votes, save(host_lookup).rows, "host", "left").withColumn(
            "corpus_votes", F.lit(corpus_votes)
        )

        df = self._refined(
            df.withColumn("prior", F.lit([1 / n_languages] * n_languages)),
            "corpus_votes",
        )
        tld_matches = (
            F.col("suffix").isin(*LANGUAGE_TLDS.get(lang, ()))
            for lang in self.model.languages
        )
        tld_odds = F.array(
            *(
                F.when(is_match, _TLD_PRIOR_ODDS).otherwise(1.0)
                for is_match in tld_matches
            )
        )
        df = df.withColumn(
            "weights", F.zip_with("prior", tld_odds, lambda p, odds: p * odds)
        )
        df = df.withColumn("prior", _normalise_array("weights"))
        for votes_col in ("suffix_votes", "domain_votes", "host_votes"):
            df = self._refined(df, votes_col)
        return df

    def _refined(self, df: DataFrame, votes_col: str) -> DataFrame:
        """Update ``prior`` to the Dirichlet posterior mean given one level's votes, excluding the document's own."""
        weights = F.transform(
            "prior",
            lambda p, i: self.smoothing * p
            + F.greatest(F.col(votes_col)[i] - F.col("vote")[i], F.lit(0.0)),
        )
        return df.withColumn("weights", weights).withColumn(
            "prior", _normalise_array("weights")
        )


def _array_sum(column: str) -> Column:
    return F.aggregate(column, F.lit(0.0), lambda acc, x: acc + x)


def _normalise_array(column: str) -> Column:
    return F.zip_with(
        column,
        F.array_repeat(_array_sum(column), F.array_size(column)),
        lambda x, total: x / total,
    )
