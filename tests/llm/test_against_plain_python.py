"""Check the full output of the aggregation and training operators against plain Python reference implementations."""

import math
import random
import struct
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from ringtrace.llm import queries
from ringtrace.llm.language import LanguageIdentifier, train_language_model
from ringtrace.llm.quality import (
    ABSTAIN,
    GOOD,
    JUNK,
    LabellingFunction,
    score_quality,
    train_quality_model,
)
from ringtrace.llm.text_signals import hashed_features, measures
from tests.llm import brute
from tests.support import keyed, collect_tuples


def spark_hash(*values: bytes) -> int:
    """Compute Spark's ``xxhash64`` as an unsigned integer, using each value's hash as the seed for the next."""
    result = 42
    for value in values:
        result = xxhash.xxh64_intdigest(value, result)
    return result


def shares(weights) -> list[float]:
    weights = list(weights)
    return [weight / sum(weights) for weight in weights]


def test_exact_copies_matches_reference(spark, corpus_dir, given):
    groups = defaultdict(list)
    for doc in given("documents"):
        groups["".join(brute.split_words(doc["text"]))].append(
            (-len(doc["text"] or ""), doc["doc_id"])
        )
    assert max(map(len, groups.values())) > 2
    assert keyed(queries.exact_copies(spark, corpus_dir)) == {
        doc_id: (
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            brute.sha256(content),
        )
        for content, group in groups.items()
        for _, doc_id in group
    }


def test_source_mix_rows_and_order_match_reference(spark, corpus_dir, given):
    docs = given("documents")
    sizes = Counter()
    expected = []
    for doc in docs:
        sizes[doc["source"]] += len(doc["text"].encode()) + 1
    share_by_source = dict(zip(sizes, shares(map(math.sqrt, sizes.values()))))
    for doc in docs:
        rate = share_by_source[doc["source"]] * sizes.total() / sizes[doc["source"]]
        seed = spark_hash(
            struct.pack("<i", 0), struct.pack("<q", doc["doc_id"]), doc["text"].encode()
        )
        draw = (spark_hash(struct.pack("<Q", seed)) >> 11) / 2**53
        copy_no = 0
        while (
            draw := draw - math.exp(-rate) * rate**copy_no / math.factorial(copy_no)
        ) >= 0:
            key = spark_hash(struct.pack("<Q", seed), struct.pack("<q", copy_no))
            expected.append(
                (key - 2**64 * (key >= 2**63), doc["doc_id"], copy_no, doc["text"])
            )
            copy_no += 1
    actual = (
        queries.source_mix(spark, corpus_dir)
        .toArrow()
        .select(["shuffle_key", "doc_id", "copy_no", "text"])
    )
    assert collect_tuples(actual) == sorted(expected)


def test_language_posterior_matches_reference(frame):
    # Synthetic texts in two languages that share the word "taxi".
    rng, langs = random.Random(0), ["de", "fr", "und"]
    model = train_language_model(
        frame(
            [("de", "und ich taxi"), ("fr", "les mot taxi")], "lang string, text string"
        )
    )
    hosts = [
        None,
        *(
            f"{sub}.{site}.{tld}"
            for sub in "ab"
            for site in ("one", "two")
            for tld in ("de", "fr", "test")
        ),
    ]
    texts = ["taxi", "taxi un", "taxi le", "ich", "mot", "xy", "ich mot"]
    docs = [
        (
            n,
            rng.choice(texts),
            rng.choice([None, None, "de", "fr", "pl"]),
            rng.choice(hosts),
        )
        for n in range(80)
    ]

    likelihoods = {
        n: shares(map(math.exp, model.evidence(text.encode())))
        for n, text, _, _ in docs
    }
    declared = {
        n: langs.index(lang if lang in langs else "und")
        for n, _, lang, _ in docs
        if lang
    }
    accuracy = (
        sum(likelihoods[n][lang_index] for n, lang_index in declared.items()) + 9
    ) / (len(declared) + 10)
    votes = {
        n: shares(
            p * (accuracy if declared.get(n) == i else (1 - accuracy) / 2)
            for i, p in enumerate(likelihood)
        )
        for n, likelihood in likelihoods.items()
    }

    def update_prior(prior: list[float], excluded_id: int, suffix: str) -> list[float]:
        other_votes = [
            votes[n]
            for n, _, _, host in docs
            if n != excluded_id and (host or "").endswith(suffix)
        ]
        return shares(
            10 * p + sum(vote[i] for vote in other_votes) for i, p in enumerate(prior)
        )

    docs_df = frame(docs, "doc_id bigint, text string, declared string, host string")
    actual = keyed(
        LanguageIdentifier(model, F.col("declared"), F.col("host")).identify(docs_df)
    )
    for n, _, _, host in docs:
        prior = update_prior([1 / 3] * 3, n, "")
        if host:
            prior = shares(
                p * (20 if host.endswith(f".{lang}") else 1)
                for p, lang in zip(prior, langs)
            )
            for suffix in (host[5:], host[1:], host):
                prior = update_prior(prior, n, suffix)
        confidence, language = max(
            zip(shares(p * vote for p, vote in zip(prior, votes[n])), langs)
        )
        assert actual[n] == (
            language,
            pytest.approx(confidence, abs=1e-8),
            language != "und" and confidence >= 0.5,
        )


def test_label_model_and_quality_scorer_match_reference(documents):
    # Synthetic prose with varying levels of noise.
    rng, words = random.Random(1), [
        "we",
        "walked",
        "along",
        "the",
        "river",
        "BUY",
        "NOW",
        "###",
    ]
    texts = [
        " ".join(rng.choices(words[: rng.choice([5, 6, 8])], k=rng.randint(4, 30)))
        for _ in range(40)
    ]
    limits = {"capitals": (0.2, 0.1), "symbols": (0.05, 0.01), "top_word": (0.45, 0.3)}
    labellers = [
        LabellingFunction(name, f"{name} > {hi}", f"{name} < {lo}")
        for name, (hi, lo) in limits.items()
    ]
    model = train_quality_model(documents(enumerate(texts)), labellers)

    votes = [
        [
            JUNK if signals[name] > hi else GOOD if signals[name] < lo else ABSTAIN
            for name, (hi, lo) in limits.items()
        ]
        for signals in (measures(text.encode()) for text in texts)
    ]

    def compute_joint(
        doc_votes: list[int], probs: list[float], pseudocounts: list[float]
    ) -> float:
        counts = (
            sum(p for row, p in zip(votes, probs) if row[i] == vote)
            for i, vote in enumerate(doc_votes)
        )
        rates = (
            (n + pseudocounts[vote]) / (sum(probs) + sum(pseudocounts))
            for n, vote in zip(counts, doc_votes)
        )
        return (sum(probs) + 1) * math.prod(rates)

    good = [0.25 ** row.count(JUNK) for row in votes]
    for _ in range(500):
        junk = [1 - p for p in good]
        good = [
            shares(
                [compute_joint(v, good, [0.1, 2, 1]), compute_joint(v, junk, [2, 1, 1])]
            )[0]
            for v in votes
        ]
    assert list(model.labels.posterior(votes)) == pytest.approx(good, abs=1e-4)

    doc_features = [hashed_features(text.encode()) for text in texts]
    sparse = [
        dict(zip(doc["index"].tolist(), doc["value"].tolist())) for doc in doc_features
    ]
    dense = [
        [vector.get(index, 0) for index in sorted(set().union(*sparse))]
        for vector in sparse
    ]
    mean = [sum(column) / len(texts) for column in zip(*dense)]
    inputs = [
        [doc["trust"] * (x - mu) for x, mu in zip(row, mean)]
        for doc, row in zip(doc_features, dense)
    ]
    prior = math.log((sum(good) + 1) / (len(good) - sum(good) + 1))
    step = 4 / max(1 - math.sumprod(mean, mean), 0.1)

    def predict(weights: list[float]) -> list[float]:
        return [
            1 / (1 + math.exp(-prior - math.sumprod(weights, row))) for row in inputs
        ]

    weights = lookahead = [0.0] * len(mean)
    for epoch in range(150):
        errors = [
            (score - target) / len(texts)
            for score, target in zip(predict(lookahead), good)
        ]
        updated = [
            w - step * (math.sumprod(errors, column) + 1e-5 * w)
            for w, column in zip(lookahead, zip(*inputs))
        ]
        weights, lookahead = updated, [
            new + epoch / (epoch + 3) * (new - old)
            for new, old in zip(updated, weights)
        ]
    actual = keyed(score_quality(documents(enumerate(texts)), model).drop("kept"))
    assert actual == pytest.approx(dict(enumerate(predict(weights))), abs=1e-3)
