from collections import Counter

import pytest

import corpus_pipeline
from ringtrace.llm import bpe
from ringtrace.llm.queries import read_table, load_default_vocabulary
from ringtrace.plans.scratch import materialize
from tests.support import bag, collect_tuples

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def run_stages(spark, docs, data_dir: str) -> dict:
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = materialize(stage(spark, docs, data_dir))
    return stage_outputs


def ids(df) -> list:
    return [doc_id for (doc_id,) in collect_tuples(df.select("doc_id"))]


@pytest.fixture(scope="module")
def planted(spark, frame, cluttered, data_root):
    """Return a small corpus with synthetic per-stage cases and edge-case rows, plus the output of each stage."""
    data_dir = str(data_root / "sf0.001")
    base_df = read_table(spark, data_dir, "documents")
    words = (
        base_df.filter("lang = 'en'")
        .orderBy("doc_id")
        .limit(30)
        .selectExpr("listagg(text, ' ')")
        .first()[0]
        .split()
    )
    english_text = " ".join(reversed(words))
    texts = [
        None,
        "",
        "404 - 500",
        "совсем другой язык " * 9,
        english_text,
        english_text + "  ",
        english_text + " the end",
    ]
    rows = [(1000 + i, text, None, None, None) for i, text in enumerate(texts)]
    rows += [(None, " ".join(words[:99]), "en", "src1", 0)] * 2
    docs = cluttered(base_df.unionByName(frame(rows, DOCUMENT_SCHEMA)))
    return {"input": docs} | run_stages(spark, docs, data_dir)


def test_each_filter_drops_only_targeted_rows(planted):
    input_ids, language_ids, exact_dedup_ids, simhash_ids = (
        ids(df) for df in list(planted.values())[:4]
    )
    assert set(input_ids) - set(language_ids) == {1000, 1001, 1002, 1003}
    assert (
        {1005, 1006} <= set(exact_dedup_ids)
        and 1004 not in exact_dedup_ids
        and exact_dedup_ids.count(None) == 1
    )
    assert len(exact_dedup_ids) == len(
        {
            "".join(text.split())
            for (text,) in collect_tuples(planted["language_id"].select("text"))
        }
    )
    assert (
        1005 in simhash_ids
        and 1006 not in simhash_ids
        and len(simhash_ids) > 0.9 * len(exact_dedup_ids)
    )


def test_source_mixing_upsamples_deduplicated_docs_and_all_rows_are_encoded(planted):
    mixed = bag(planted["source_mixing"].selectExpr("doc_id", "binary(text)"))
    assert max(mixed.values()) > 1 and {doc_id for doc_id, _ in mixed} < set(
        ids(planted["simhash_near_dedup"])
    )
    assert (
        bag(
            bpe.decode(planted["bpe_encoding"], load_default_vocabulary()).select(
                "doc_id", "decoded"
            )
        )
        == mixed
    )
    assert bag(planted["bpe_encoding"].select("lossless")) == {(True,): mixed.total()}


def test_stages_before_encoding_preserve_schema(planted):
    assert all(
        df.dtypes == planted["input"].dtypes for df in list(planted.values())[:-1]
    )


def test_run_applies_all_stages_to_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = run_stages(
        spark, read_table(spark, data_dir, "documents").repartition(3), data_dir
    )["bpe_encoding"]
    assert bag(corpus_pipeline.run(spark, data_dir)) == bag(expected) != {}


@pytest.fixture
def on_odd_rows(spark, frame, cluttered, corpus_dir, no_broadcasts):
    """Run one stage on edge-case rows normally filtered out upstream, and check that extra columns are preserved."""
    long_text = "the river runs past the mill " * 20_000
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " ", "en", None, 1)]
    rows += [(doc_id, "the mill runs", "en", "a", 13) for doc_id in (None, 5, 4, 4)]
    rows += [(6, long_text, "en", "b", None), (7, long_text + "again", None, "b", None)]
    docs = cluttered(frame(rows, DOCUMENT_SCHEMA))

    def run_stage(name: str):
        result = materialize(
            dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
        )
        assert set(collect_tuples(result.select("row", "identity", "`a.b`"))) == {
            ("row", "identity", "a.b")
        }
        return result

    return run_stage


@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        ("language_id", [None, 4, 4, 5, 6, 7]),
        ("exact_dedup", [3, 4, 6, 7]),
        ("simhash_near_dedup", [1, 4, 6]),
    ],
)
def test_filters_handle_edge_case_rows(on_odd_rows, stage, staying):
    assert Counter(ids(on_odd_rows(stage))) == Counter(staying)


def test_source_mixing_handles_edge_case_rows(on_odd_rows):
    id_counts = Counter(ids(on_odd_rows("source_mixing")))
    assert {None, 1, 2, 3, 4, 5} <= set(id_counts) and id_counts[4] % 2 == 0


def test_bpe_encodes_all_edge_case_rows(on_odd_rows):
    encoded = on_odd_rows("bpe_encoding")
    assert bag(encoded.selectExpr("n_tokens = 0", "lossless")) == {
        (True, True): 2,
        (False, True): 7,
    }


def test_language_filter_warns_and_keeps_unlabeled_corpus(spark, frame, corpus_dir):
    docs = frame(
        [(1, "the mill runs", None, "a", 13), (2, None, None, None, None)],
        DOCUMENT_SCHEMA,
    )
    with pytest.warns(UserWarning, match="no document has a language label"):
        assert bag(
            corpus_pipeline.keep_known_languages(spark, docs, corpus_dir)
        ) == bag(docs)


@pytest.mark.filterwarnings("ignore:no document has a language label")
def test_empty_corpus_returns_no_rows(spark, frame, tmp_path):
    frame([], DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
