import pytest
from pyspark.sql import functions as F

from ringtrace.llm.language import LanguageIdentifier, train_language_model
from ringtrace.llm.licenses import scan_licenses
from ringtrace.llm.quality import score_quality, train_quality_model
from tests.support import bag

PASSTHROUGH_COLUMNS = ("doc_id", "text", "row", "a.b", "two words")


def licence_scan(docs, **options):
    return scan_licenses(docs, **options)


def quality_scores(docs, **options):
    return score_quality(docs, train_quality_model(docs), **options)


def languages(docs, **options):
    return LanguageIdentifier(
        train_language_model(docs.withColumn("lang", F.lit("en")))
    ).identify(docs, **options)


@pytest.mark.parametrize(
    ("annotate", "added"),
    [
        (licence_scan, ["n_words", "notices"]),
        (quality_scores, ["quality_score", "kept"]),
        (languages, ["language", "confidence", "kept"]),
    ],
)
def test_passthrough_columns_are_unchanged(documents, cluttered, annotate, added):
    docs = cluttered(
        documents(
            [(1, "All rights reserved."), (1, "Another text of that id."), (None, None)]
            * 2
        )
    )
    annotated = annotate(docs, carry=PASSTHROUGH_COLUMNS)
    assert annotated.columns == [*PASSTHROUGH_COLUMNS, *added]
    assert bag(annotated.drop(*added)) == bag(
        docs.select(*(f"`{name}`" for name in PASSTHROUGH_COLUMNS))
    )


def test_output_column_overwrites_passthrough_column_with_same_name(documents):
    docs = documents([(1, "three plain words")]).withColumn("n_words", F.lit("stale"))
    assert bag(scan_licenses(docs, carry=("n_words", "doc_id")).drop("notices")) == {
        (1, 3): 1
    }
