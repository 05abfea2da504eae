import base64
import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given as for_all
from hypothesis import settings, strategies

from ringtrace.llm import queries
from ringtrace.llm.bpe import SPLIT_PATTERN, Vocabulary, decode, encode, round_trip
from tests.support import keyed

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoder(filename: str):
    lines = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], filename).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        filename, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    return vocabulary.encode(pa.array(texts, pa.binary())).to_pylist()


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    return build_tiktoken_encoder(queries.RANK_FILE)


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    small_vocab = Vocabulary(
        SINGLE_BYTE_RANKS
        | {b"bc": 256, b"ab": 257, b"aa": 258, b"abc": 259, b"xyz": 260}
    )
    expected = {
        "aaa": [258, 97],
        "abcb": [259, 98],
        "aab": [97, 257],
        "xyz": [260],
        "xyzx": list(b"xyzx"),
    }
    assert encode_texts(small_vocab, list(expected)) == list(expected.values())


@settings(max_examples=150, deadline=None, derandomize=True)
@for_all(
    strategies.lists(
        strategies.text("aeinst'AZ019 \n\t\r\x1c\x85  .,<|>éß中文😀́\0"), max_size=20
    )
)
def test_arbitrary_texts_match_tiktoken_and_round_trip(vocabulary, expected_ids, texts):
    ids = encode_texts(vocabulary, texts)
    assert ids == list(map(expected_ids, texts))
    assert vocabulary.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [
        text.encode() for text in texts
    ]


def test_multilingual_vocabulary_matches_tiktoken(given):
    filename = "byte_bpe_multi_50k.tiktoken"
    texts = [doc["text"] for doc in given("documents")[:100]]
    multilingual_vocab = Vocabulary.from_rank_file(
        Path(os.environ["TOKENIZER_DIR"], filename)
    )
    assert encode_texts(multilingual_vocab, texts) == list(
        map(build_tiktoken_encoder(filename), texts)
    )


def test_long_pretokens_are_merged_without_splitting(vocabulary, expected_ids):
    rng = random.Random(0)
    texts = [
        "a" * 50_001,
        "=" * 4096,
        *("".join(rng.choices("etaoé中", k=300)) for _ in range(20)),
    ]
    assert encode_texts(vocabulary, texts) == list(map(expected_ids, texts))


def test_round_trip_preserves_edge_case_rows(
    documents, cluttered, vocabulary, expected_ids
):
    rows = [
        (None, None),
        (1, ""),
        (2, "<|endoftext|>"),
        (2, "<|endoftext|>"),
        (3, "many words, " * 100_000),
    ]
    docs = cluttered(documents(rows))
    result = decode(encode(docs, vocabulary), vocabulary)
    assert result.columns == [*docs.columns, "token_ids", "decoded"]
    assert [(row.doc_id, row.token_ids, row.decoded) for row in result.collect()] == [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert round_trip(docs, vocabulary).toArrow().equals(result.toArrow())
    assert decode(encode(documents([]), vocabulary), vocabulary).collect() == []


def test_round_trip_encodes_only_once(spark, corpus_dir):
    plan = (
        queries.token_round_trip(spark, corpus_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("<lambda>(") == 1


def test_null_and_unknown_ids_decode_to_null(spark, vocabulary):
    id_lists = [[64], None, [64, None], [-1], [50_256], []]
    encoded = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<int>"
    )
    assert [row.decoded for row in decode(encoded, vocabulary).collect()] == [
        b"a",
        None,
        None,
        None,
        None,
        b"",
    ]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_query_returns_token_id_and_text_digests(
    spark, corpus_dir, given, expected_ids
):
    def summarise(text: str) -> tuple:
        ids = expected_ids(text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )

    expected = {doc["doc_id"]: summarise(doc["text"]) for doc in given("documents")}
    assert keyed(queries.token_round_trip(spark, corpus_dir)) == expected


def test_batch_chunking_does_not_change_results(vocabulary, monkeypatch):
    texts = pa.array(
        [
            b"",
            b"one text that is longer than a portion " * 9,
            b"",
            *(b"%d-th" % n for n in range(99)),
        ]
    )
    unchunked_ids = vocabulary.encode(texts)
    monkeypatch.setattr("ringtrace.llm.bpe._BYTES_AT_A_TIME", 64)
    assert (
        vocabulary.encode(texts) == unchunked_ids
        and vocabulary.decode(unchunked_ids) == texts
    )
    with_invalid_ids = pa.concat_arrays(
        [unchunked_ids, pa.array([None, [-1]], unchunked_ids.type), unchunked_ids]
    )
    assert vocabulary.decode(with_invalid_ids).to_pylist() == [
        *texts.to_pylist(),
        None,
        None,
        *texts.to_pylist(),
    ]
