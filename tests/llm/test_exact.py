import hashlib
from collections import Counter

import pyarrow.parquet as pq

from ringtrace.llm import queries, rows
from ringtrace.llm.exact import (
    drop_exact_duplicates,
    longest_first,
    mark_exact_duplicates,
    without_whitespace,
)
from tests.support import (
    assert_same_rows,
    bag,
    run_sql,
    measure_shuffled_rows,
    collect_tuples,
)


def collect_duplicate_marks(docs, *rules) -> Counter:
    return bag(
        mark_exact_duplicates(docs, *rules).select(
            "doc_id", "keep_id", "group_size", "kept"
        )
    )


def test_keeps_smallest_id_among_duplicates(documents):
    docs = documents([(7, "a b"), (3, "a b"), (5, "a  b"), (9, "a b")])
    assert collect_duplicate_marks(docs) == Counter(
        [(3, 3, 3, True), (7, 3, 3, False), (9, 3, 3, False), (5, 5, 1, True)]
    )


def test_keeps_longest_of_texts_differing_only_in_ascii_whitespace(documents):
    docs = documents(
        [(1, "ab"), (3, "a\t\x0bb"), (2, "\r\x0cab"), (4, "a b"), (5, "A b")]
    )
    expected = [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]
    assert collect_duplicate_marks(
        docs, without_whitespace, longest_first()
    ) == Counter(expected)


def test_hash_collisions_are_resolved_by_byte_comparison(documents):
    # A published MD5 collision of printable characters.
    text = "TEXTCOLLBYfGiJUETHQ4hAcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak"
    colliding_text = text.replace("4hAcK", "4hEcK")
    assert (
        hashlib.md5(text.encode()).digest()
        == hashlib.md5(colliding_text.encode()).digest()
    )
    assert collect_duplicate_marks(
        documents([(1, text), (2, colliding_text), (3, colliding_text)])
    ) == Counter([(1, 1, 1, True), (2, 2, 2, True), (3, 2, 2, False)])


def test_keeps_one_row_per_group_with_nulls_and_duplicate_rows(documents):
    docs = documents(
        [(None, None), (4, ""), (1, "x"), (1, "x"), (1, "y"), (None, "z"), (None, "z")]
    )
    assert bag(drop_exact_duplicates(docs)) == Counter(
        [(4, ""), (1, "x"), (1, "y"), (None, "z")]
    )
    assert collect_duplicate_marks(docs).total() == 7


def test_long_texts_are_compared_without_truncation(documents):
    prefix = "word " * 400_000
    deduplicated = drop_exact_duplicates(
        documents([(1, prefix + "a"), (2, prefix + "b"), (3, prefix + "a")])
    )
    assert sorted(collect_tuples(deduplicated.select("doc_id"))) == [(1,), (2,)]


def test_extra_columns_pass_through_unless_overwritten_by_output(documents, cluttered):
    docs = cluttered(documents([(1, "x"), (2, "x")]))
    assert drop_exact_duplicates(docs).collect() == docs.filter("doc_id = 1").collect()
    assert bag(mark_exact_duplicates(docs).select("kept", "digest")) == Counter(
        [(True, "digest"), (False, "digest")]
    )


def test_empty_input_returns_no_rows(documents):
    assert not collect_duplicate_marks(documents([]))


def test_result_is_unchanged_when_duplicate_hashes_exceed_broadcast_threshold(
    documents, monkeypatch
):
    docs = documents((doc_id, str(doc_id % 3 and doc_id)) for doc_id in range(60))
    broadcast_result = collect_duplicate_marks(docs)
    monkeypatch.setattr(rows, "BROADCAST_BYTES", 0)
    assert (
        collect_duplicate_marks(docs) == broadcast_result
        and broadcast_result[57, 0, 20, False] == 1
    )


def test_drop_duplicates_returns_rows_marked_as_kept(spark, corpus_dir):
    docs = queries.read_table(spark, corpus_dir, "documents")
    rules = (without_whitespace, longest_first())
    expected = mark_exact_duplicates(docs, *rules).filter("kept").select(*docs.columns)
    assert bag(drop_exact_duplicates(docs, *rules)) == bag(expected) != bag(docs)


def test_drop_duplicates_shuffles_texts_only_once(documents, no_broadcasts):
    docs = documents((doc_id, str(doc_id % 3 and doc_id)) for doc_id in range(300))
    assert 300 < measure_shuffled_rows(drop_exact_duplicates(docs)) < 310


def test_query_matches_reference_sql(spark, corpus_dir, warehouses):
    for data_dir in (corpus_dir, warehouses["odd"]):
        result = queries.exact_copies(spark, data_dir).toArrow()
        assert (
            result.num_rows
            == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
        )
        assert_same_rows(result, run_sql(queries.EXACT_COPIES_SQL, data_dir))
