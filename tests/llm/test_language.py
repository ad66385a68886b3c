from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from assaylake.llm import pages, queries
from assaylake.llm.language import fit_text_model, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_passes_other_columns_through,
    collect_by_id,
    make_documents,
    generate_text,
)
from tests.made_up import make_df

AMBIGUOUS_TEXT = "kiwi"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(0, 3000, lang)} {f'{AMBIGUOUS_TEXT} ' * 50}"
        for lang in SYLLABLES
    ]
    return fit_text_model(
        make_documents(spark, texts, lang=list(SYLLABLES)), F.col("lang")
    )


def test_identifies_language_of_held_out_documents_from_text(spark, tables):
    docs = queries.read_table(spark, tables, "documents")
    is_held_out = F.col("doc_id") % 4 == 0
    actual = identify_languages(
        docs.where(is_held_out), fit_text_model(docs.where(~is_held_out), F.col("lang"))
    ).toPandas()
    assert (
        actual.language == actual.lang
    ).mean() >= 0.99 and actual.kept.mean() >= 0.99


def test_host_and_declared_language_priors_decide_only_ambiguous_text(
    spark, either_size, model
):
    host_languages = {
        "a.shop.example": "de",
        "b.shop.example": "de",
        "c.shop.example": "en",
        "news.test": "fr",
    }
    host_languages |= {f"site{i}.example": "en" for i in range(4)}
    rows = [
        (generate_text(seed, 30, lang), host, None, lang)
        for host, lang in host_languages.items()
        for seed in range(25)
    ]
    rows += [
        (AMBIGUOUS_TEXT, "C.shop.example", None, "en"),
        (AMBIGUOUS_TEXT, "new.shop.example", None, "de"),
        (AMBIGUOUS_TEXT, "unseen.test", None, "fr"),
        (AMBIGUOUS_TEXT, None, "FR-ca", "fr"),
        (AMBIGUOUS_TEXT, None, "xx", "en"),
        (generate_text(99, 40, "de"), "news.test", "fr", "de"),
        ("Совсем другой язык, которого модель не знает", "news.test", "fr", "und"),
        ("12 34 ...", "news.test", "fr", "und"),
    ]
    texts, hosts, tags, expected = zip(*rows)
    docs = make_documents(spark, texts, address=hosts, tag=tags)
    actual = collect_by_id(
        identify_languages(docs, model, F.col("address"), F.col("tag")),
        "language",
        "kept",
    )
    assert actual == {
        doc_id: (lang, lang != "und") for doc_id, lang in enumerate(expected)
    }


def test_corrects_systematically_wrong_declared_language(spark, model):
    texts = [
        AMBIGUOUS_TEXT,
        *(generate_text(seed, 30, lang) for lang in ("de", "en") for seed in range(40)),
    ]
    docs = make_documents(spark, texts, tag=["fr"] * 41 + [None] * 40)
    assert (
        collect_by_id(
            identify_languages(docs, model, declared=F.col("tag")), "language"
        )[0]
        == "de"
    )


def test_extracts_visible_text_declared_language_and_host(spark):
    html = """<HTML class=x lang='de-AT'><script>a="</p>"</script><nav>menu</nav><!-- x -->"""
    html += "<p>one&amp;<b>two</b><style>never closed"
    pages_df = make_df(
        spark,
        html=[html, None],
        url=["https://me@www.site.example.:80/a.b?c", "no address"],
    )
    html, url = F.col("html"), F.col("url")
    first, second = pages_df.select(
        pages.visible_text(html), pages.declared_language(html), pages.extract_host(url)
    ).collect()
    assert (first[0].split(), *first[1:]) == (
        ["one", "two"],
        "de-AT",
        "www.site.example",
    )
    assert second == (None, None, "")


def test_handles_edge_case_rows(odd, empty):
    result = identify_languages(
        odd, fit_text_model(odd, F.col("lang")), F.col("source"), F.col("lang")
    ).cache()
    rows = result.select("text", "language", "confidence", "kept").collect()
    assert sorted(row.text or "" for row in rows) == sorted(EDGE_CASE_TEXTS)
    assert {row[1:] for row in rows if not (row.text or "").strip()} == {
        ("und", 0.0, False)
    }
    assert {
        (row.language, row.kept) for row in rows if row.text == generate_text(1, 120)
    } == {("en", True)}
    assert_passes_other_columns_through(result, "language", "kept")
    untrained_model = fit_text_model(empty, F.col("lang"))
    assert identify_languages(empty, untrained_model).collect() == []
    assert set(
        identify_languages(odd, untrained_model).select("language", "kept").collect()
    ) == {("und", False)}


def test_accuracy_on_realistic_documents_and_pages(spark, tables, labelled):
    actual = queries.identified_languages(spark, tables).toPandas()
    crawled_pages = pd.read_parquet(f"{tables}/pages.parquet").merge(actual)
    docs = labelled.reset_index().merge(actual)
    assert len(docs) == len(labelled) and len(actual) == len(docs) + len(crawled_pages)
    assert (docs.language == docs.lang).mean() >= 0.99 and docs[
        docs.quality == 1
    ].kept.mean() >= 0.99
    assert (
        crawled_pages.language == crawled_pages.html.str.extract('lang="(..)"')[0]
    ).mean() >= 0.97
