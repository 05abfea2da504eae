from collections import Counter
from html.entities import html5

import pytest
from pyspark.sql import functions as F

from ringtrace.llm import queries, web
from ringtrace.llm.language import LanguageIdentifier, train_language_model
from tests.support import bag, keyed, collect_tuples

PAGE_SCHEMA = "doc_id bigint, text string, declared string, host string"
# Two synthetic languages with the same structure that share only the word "taxi".
GERMAN = "und ich und ich taxi"
FRENCH = "les mot les mot taxi"
EITHER = "taxi"


@pytest.fixture(scope="module")
def identifier(frame):
    model = train_language_model(
        frame(
            [("de", GERMAN), ("fr", FRENCH), (None, "other")],
            "lang string, text string",
        )
    )
    return LanguageIdentifier(model, declared=F.col("declared"), host=F.col("host"))


@pytest.fixture(scope="module")
def decided(frame, identifier):
    """Return predictions by case name for ambiguous and unambiguous texts in a small, language-balanced corpus."""
    background_rows = [
        (None, GERMAN, None, "a.one.example"),
        (None, FRENCH, None, "b.one.example"),
    ] * 20
    background_rows += [
        (None, GERMAN, None, "www.two.example"),
        (None, FRENCH, None, "www.three.example"),
    ] * 20
    cases = {
        "bare": (EITHER, None, None),
        "declared": (EITHER, "FR", None),
        "suffix": (EITHER, None, "new.fr"),
        "host": (EITHER, None, "b.one.example"),
        "domain": (EITHER, None, "new.three.example"),
        "clear": (GERMAN * 3, "fr", "b.one.example"),
        "foreign": ("совсем другой язык", None, "b.one.example"),
    }
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases.values())]
    predictions = keyed(
        identifier.identify(frame(rows + background_rows, PAGE_SCHEMA)).filter(
            "doc_id IS NOT NULL"
        )
    )
    return {name: predictions[doc_id] for doc_id, name in enumerate(cases)}


@pytest.mark.parametrize("evidence", ["declared", "suffix", "host", "domain"])
def test_each_metadata_signal_resolves_ambiguous_text(decided, evidence):
    assert decided["bare"][1] < 0.55
    assert decided[evidence][0] == "fr" and decided[evidence][1] > 0.75


def test_unambiguous_text_overrides_declared_language_and_host(decided):
    assert decided["clear"] == ("de", 1, True)
    assert decided["foreign"] == ("und", pytest.approx(1, abs=0.01), False)


def test_document_is_excluded_from_its_own_prior(frame, identifier):
    prediction = identifier.identify(
        frame([(1, EITHER, "fr", "only.example")], PAGE_SCHEMA)
    ).first()
    # The declared language has likelihood 0.5, so its smoothed accuracy is 9.5/11; the other two classes split the rest.
    assert prediction.confidence == pytest.approx(9.5 / (9.5 + 0.75), abs=1e-4)


def test_handles_edge_case_rows(frame, cluttered, identifier):
    rows = [
        (None, None, None, None),
        (1, "", "de", "a.de"),
        (2, "12 + 3", "", ""),
        (3, FRENCH * 50_000, "xx", None),
    ]
    docs = cluttered(
        frame(
            [*rows, *[(None, GERMAN, None, None)] * 2, (1, GERMAN, None, None)],
            PAGE_SCHEMA,
        )
    )
    assert bag(identifier.identify(docs).drop("confidence")) == Counter(
        [
            (None, "und", False),
            (1, "und", False),
            (2, "und", False),
            (3, "fr", True),
            (1, "de", True),
        ]
        + [(None, "de", True)] * 2
    )
    german_docs = LanguageIdentifier(identifier.model, wanted=("de",)).filter(docs)
    assert german_docs.dtypes == docs.dtypes and bag(
        german_docs.select("doc_id", "kept")
    ) == {(None, "kept"): 2, (1, "kept"): 1}


def test_language_ties_are_broken_alphabetically(frame, identifier):
    assert (
        identifier.identify(frame([(1, EITHER, None, None)], PAGE_SCHEMA))
        .first()
        .language
        == "de"
    )


def test_handles_empty_input_and_empty_training_data(frame, identifier):
    assert identifier.filter(frame([], PAGE_SCHEMA)).isEmpty()
    untrained = LanguageIdentifier(
        train_language_model(frame([], "lang string, text string"))
    )
    assert collect_tuples(
        untrained.identify(frame([(1, GERMAN, None, None)], PAGE_SCHEMA))
    ) == [(1, "und", 1, False)]


def test_extracts_fields_from_urls_and_html(frame):
    pages = [
        (
            "HTTPS://me@Blog.Shop.co.uk.:80/x",
            "<HTML class=x LANG='en-GB'><script>'</p>'</script>a&amp;b<!-- c -->",
        ),
        (
            "//a.b.example?q=x.de",
            '<html><meta content="de_AT" http-equiv="Content-Language">1 < 2',
        ),
        ("no address", None),
    ]
    host = web.extract_host(F.col("url"))
    html = F.col("html")
    columns = (
        host,
        web.extract_domain(host),
        web.extract_tld(host),
        web.extract_declared_language(html),
        F.trim(web.extract_visible_text(html)),
    )
    assert collect_tuples(frame(pages, "url string, html string").select(*columns)) == [
        ("blog.shop.co.uk", "shop.co.uk", "uk", "en", "a&b"),
        ("a.b.example", "b.example", "example", "de", "1 < 2"),
        (None, None, None, None, None),
    ]


def test_html_entity_encoding_does_not_change_prediction(frame):
    texts = {"de": "für größere Höfe", "fr": "l'été à Noël", "ru": "совсем другой язык"}
    entities = {char: f"&{name}" for name, char in html5.items() if name.endswith(";")}
    encoders = (
        str,
        entities.get,
        lambda char: f"&#{ord(char)};",
        lambda char: f"&#X{ord(char):x};",
    )
    pages = [
        (
            language,
            "<p>" + "".join(char if char.isascii() else encode(char) for char in text),
        )
        for language, text in texts.items()
        for encode in encoders
    ]
    docs = frame(pages, "lang string, html string").withColumn(
        "text", web.extract_visible_text(F.col("html"))
    )
    identifier = LanguageIdentifier(
        train_language_model(frame(texts.items(), "lang string, text string"))
    )
    actual = bag(identifier.identify(docs, carry=("lang", "text")))
    assert {row[:3]: n for row, n in actual.items()} == {
        (lang, f" {text}", lang): 4 for lang, text in texts.items()
    }


def test_edge_case_html_entities_are_decoded_once_and_not_parsed_as_markup(frame):
    text_by_html = {"&lt;b&gt; &amp;lt; &nosuch;": "<b> &lt; &nosuch;"}
    text_by_html[f"&#{'0' * 5000}65;&#{'9' * 5000};&#xD800;"] = "A\ufffd\ufffd"
    assert (
        keyed(
            frame(zip(text_by_html), "html string").select(
                "html", web.extract_visible_text(F.col("html"))
            )
        )
        == text_by_html
    )


def test_identifies_language_of_held_out_documents(spark, corpus_dir):
    docs = queries.read_table(spark, corpus_dir, "documents")
    is_held_out = F.pmod(F.xxhash64("text"), 2) == 0
    model = train_language_model(docs.filter(~is_held_out), docs_per_language=40)
    predictions = collect_tuples(
        LanguageIdentifier(model).identify(docs.filter(is_held_out), carry=("lang",))
    )
    assert sum(
        label == language and kept for label, language, _, kept in predictions
    ) >= 0.99 * len(predictions)


def test_query_covers_all_documents_and_pages(spark, corpus_dir, given):
    expected = {(doc["doc_id"], None): doc["lang"] for doc in given("documents")}
    expected |= {
        (None, page["page_id"]): page["url"].split("/")[3] for page in given("pages")
    }
    actual = {
        row[:2]: row[2]
        for row in collect_tuples(queries.corpus_languages(spark, corpus_dir))
    }
    assert actual.keys() == expected.keys() and len(
        actual.items() & expected.items()
    ) >= 0.99 * len(expected)
