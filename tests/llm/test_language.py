"""Tests for language identification: held-out accuracy and the contribution of each signal."""

import pyarrow as pa
import pytest

from attrhouse.llm import queries
from attrhouse.llm.language import LanguageModel, identify_languages, parse_pages
from attrhouse.sources.inputs import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, table, with_conflicting_columns

# All samples and pages are synthetic.
SAMPLES = {
    "de": "die kinder spielen nicht gern im schönen garten und wir gehen über die straße zum hotel",
    "en": "the children would rather play with their friends while we walk through the town hotel",
    "fr": "les enfants préfèrent jouer avec leurs amis pendant que nous allons à la ville hotel",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [*SAMPLES.items(), (None, "unlabelled"), ("en", None)]
    return LanguageModel.train(table(spark, rows, lang=pa.string(), text=pa.string()))


def predict_languages(spark, model, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    pages_df = table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    predictions = identify_languages(
        parse_pages(with_conflicting_columns(pages_df)), model
    ).collect()
    assert all(row.vote == row.prior == "theirs" for row in predictions)
    return sorted(predictions, key=lambda row: row.page_id)


def test_text_only_accuracy_on_held_out_documents(spark, large_dir):
    docs = read_table(spark, large_dir, "documents")
    model = LanguageModel.train(docs.where("doc_id % 2 = 0"))
    text_only_exprs = [
        "lang",
        "text",
        "STRING(NULL) AS host",
        "STRING(NULL) AS declared_language",
    ]
    predictions = identify_languages(
        docs.where("doc_id % 2 = 1").selectExpr(*text_only_exprs), model
    )
    assert predictions.selectExpr("avg(INT(language = lang))").first()[0] > 0.98


def test_query_matches_document_labels_and_url_path_languages(spark, large_dir):
    predictions = queries.corpus_languages(spark, large_dir)
    docs = read_table(spark, large_dir, "documents").join(predictions, "doc_id", "left")
    pages = read_table(spark, large_dir, "pages").join(predictions, "page_id", "left")
    assert docs.selectExpr("avg(INT(language <=> lang))").first()[0] > 0.98
    assert (
        pages.selectExpr("avg(INT(language <=> split_part(url, '/', 4)))").first()[0]
        > 0.98
    )


def test_context_resolves_ambiguous_text_without_overriding_clear_text(
    spark, model, as_if_large
):
    cases = [
        ("http://new.com/", "hotel", "en"),
        ("http://new2.com/", "<HTML class=a LANG='fr-CA'>hotel", "fr"),
        (
            "http://new3.com/",
            '<meta content="de" http-equiv="Content-Language">hotel',
            "de",
        ),
        ("http://user@neu.DE.:8080/", "hotel", "de"),
        ("http://paris.guide.com/", "hotel", "fr"),
        ("http://lyon.guide.com/", None, "fr"),
        ("http://berlin.guide.com/", "<script>the the with their</script>", "de"),
        ("http://paris.guide.com/", f'<html lang="fr"><p>{SAMPLES["en"]}', "en"),
        ("http://new4.com/", "sch&ouml;nen stra&szlig;e &uuml;ber", "de"),
    ]
    context_pages = [("http://paris.guide.com/", SAMPLES["fr"])] * 60
    context_pages += [("http://berlin.guide.com/", SAMPLES["de"])] * 25
    context_pages += [(f"http://site{n}.com/", SAMPLES["en"]) for n in range(150)]
    predictions = predict_languages(
        spark, model, [case[:2] for case in cases] + context_pages
    )
    assert [row.language for row in predictions[: len(cases)]] == [
        case[2] for case in cases
    ]
    assert len(predictions) == len(cases) + len(context_pages)


def test_ignores_language_declaration_shared_by_all_pages(spark, model):
    texts = ["hotel", *[SAMPLES["de"]] * 120, *[SAMPLES["en"]] * 40]
    predictions = predict_languages(
        spark, model, [(None, f'<html lang="en">{text}') for text in texts]
    )
    assert (predictions[0].declared_language, predictions[0].language) == ("en", "de")


def test_edge_case_pages_get_language_and_confidence(spark, model):
    malformed_html = [
        "<" * 50_000,
        "<script>" * 20_000,
        "<html " * 20_000,
        "&#" + "9" * 9000 + ";",
    ]
    pages = [
        (text, text)
        for text in [*EDGE_CASE_TEXTS, *malformed_html, '<html lang="xx">&#xD800;']
    ]
    predictions = predict_languages(spark, model, pages)
    assert len(predictions) == len(pages) and predictions[0].text_language is None
    assert all(
        row.language in SAMPLES and 1 / 3 <= row.confidence <= 1 for row in predictions
    )


def test_tie_selects_first_language_and_untrained_model_returns_undetermined(
    spark, model
):
    (prediction,) = predict_languages(spark, model, [(None, None)])
    assert (prediction.language, prediction.confidence) == ("de", pytest.approx(1 / 3))
    untrained_model = LanguageModel.train(
        table(spark, [], lang=pa.string(), text=pa.string())
    )
    assert (
        predict_languages(spark, untrained_model, [("http://a.de/", "text")])[
            0
        ].language
        == "und"
    )
