import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.language import LanguageIdentifier, declared_language
from millrace.llm.language_model import TrigramModel
from millrace.session import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import sample, table

SCHEMA = "doc_id long, text string, site string, claim string"

# Two synthetic languages that have one word in common.
GERMAN = "zug und berg"
FRENCH = "eau est joli"
EITHER = "taxi"


@pytest.fixture(scope="module")
def model(spark) -> TrigramModel:
    examples = [
        (f"{GERMAN} {EITHER}", "de"),
        (f"{FRENCH} {EITHER}", "fr"),
        ("x", None),
        (None, "de"),
    ]
    return TrigramModel.fit(table(spark, examples, "text string, lang string"))


def identify(spark, model, rows, **settings) -> dict:
    predictions_df = LanguageIdentifier(model, **settings).identify(
        table(spark, rows, SCHEMA), host_column="site", declared_column="claim"
    )
    return {row.doc_id: row for row in predictions_df.collect()}


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(spark, model):
    rows = [(None, GERMAN, "a.one.example", None)] * 30
    rows += [(None, FRENCH, "a.two.example", None)] * 20
    cases = [
        ((EITHER, "a.one.example", None), "de"),
        ((EITHER, "a.two.example", None), "fr"),
        ((EITHER, "new.two.example", None), "fr"),
        ((EITHER, "new.test", None), "de"),
        ((EITHER, "new.fr", None), "fr"),
        ((EITHER, "other.test", "FR"), "fr"),
        ((EITHER, None, "tlh"), "de"),
        ((GERMAN, "b.two.fr", "fr"), "de"),
    ]
    predictions = identify(
        spark, model, rows + [(n, *case) for n, (case, _) in enumerate(cases)]
    )
    assert [predictions[n].language for n in range(len(cases))] == [
        language for _, language in cases
    ]
    assert predictions[1].confidence > predictions[2].confidence


def test_posterior_matches_manual_calculation(spark, model):
    predictions = identify(
        spark, model, [(1, EITHER, "a.de", "fr"), (2, f"{GERMAN} " * 9, "a.de", None)]
    )
    prior = (np.array([1, 0, 0]) + 5 / 3) / 6
    markup_likelihood = np.array([0.075, 0.85, 0.075])
    tld_likelihood = np.array([0.7, 0.15, 0.15])
    posterior = (
        prior
        * markup_likelihood
        * tld_likelihood
        * np.exp(model.log_likelihoods(EITHER.encode()))
    )
    assert predictions[1].confidence == pytest.approx(posterior.max() / posterior.sum())
    assert (predictions[1].language, predictions[1].text_language) == ("fr", "de")


def test_rejects_unknown_languages_and_scores_long_texts_in_full(spark, model):
    rejected = [None, "", "12 + 34 = 46 !!!", "совсем другой язык", "qwrtp xkcd vvvv"]
    mostly_french = f"{GERMAN} " * 20_000 + f"{FRENCH} " * 30_000
    texts = [*rejected, mostly_french, FRENCH.upper()]
    predictions = identify(
        spark, model, [(n, text, None, None) for n, text in enumerate(texts)]
    )
    expected = [("und", False)] * len(rejected) + [("fr", True)] * 2
    assert [
        (predictions[n].language, predictions[n].kept) for n in range(len(texts))
    ] == expected
    assert predictions[0].confidence == 0


def test_filters_by_accepted_language_and_min_confidence(spark, model):
    rows = [
        (n, text, f"host{n}", None) for n, text in enumerate([GERMAN, FRENCH, EITHER])
    ]
    predictions = identify(spark, model, rows, accepted={"de"}, min_confidence=0.9)
    assert [predictions[n].kept for n in range(3)] == [True, False, False]


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify(spark, model, []) == {}
    untrained = TrigramModel.fit(table(spark, [], "text string, lang string"))
    assert identify(spark, untrained, [(1, GERMAN, None, None)])[1].language == "und"


def test_extracts_declared_language_from_html(spark):
    cases = {
        '<!DOCTYPE html><HTML class="x" LANG = "en-GB">': "en",
        "<html xml:lang=de>": "de",
        '<html><meta content="FR" http-equiv="Content-Language"><p lang="es">': "fr",
        '<html data-lang="de" lang=""><p lang="es">': None,
        None: None,
    }
    html_df = create_literal_df(spark, zip(cases), "html string")
    assert_rows_equal(
        html_df.select("html", declared_language(F.col("html"))), list(cases.items())
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs = queries.table(spark, sample_dir, "documents")
    model = TrigramModel.fit(docs.filter("doc_id % 2 = 0"), examples_per_language=40)
    predictions_df = LanguageIdentifier(model).identify(
        docs.filter("doc_id % 2 = 1"), ["lang"], host_column="source"
    )
    assert (
        predictions_df.selectExpr("avg(int(language = lang AND kept))").first()[0]
        >= 0.99
    )


def test_classifies_all_sample_documents_and_pages(spark, sample_dir):
    labels = {
        (doc["doc_id"], None): doc["lang"] for doc in sample(sample_dir, "documents")
    }
    labels |= {
        (None, p["page_id"]): p["url"].split("/")[3]
        for p in sample(sample_dir, "pages")
    }
    predictions = queries.languages(spark, sample_dir).collect()
    assert len(predictions) == len(labels)
    assert sum(
        labels[row.doc_id, row.page_id] == row.language for row in predictions
    ) >= 0.99 * len(labels)
