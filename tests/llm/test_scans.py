from dayledger.llm.licence_texts import TEMPLATES
from dayledger.llm.licenses import scan_licenses
from dayledger.llm.urls import judge_urls
from texts import ODD, documents


def test_licence_places(spark):
    texts = [*ODD, "Under the MIT-License; mit license.", "cc by CC BY cc", "gnu general public", "GNU General\nPublic License",
             "permit license", "Gnu Lesser General Public License"]
    rows = {r.doc_id - len(ODD): r for r in scan_licenses(documents(spark, texts)).collect()}
    places = {k: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for k, r in rows.items() if k > 0}
    assert places == {1: (6, 2, 2, 4, "mit", "mit"), 2: (5, 2, 0, 2, "cc-by", "cc-by"), 3: (3, 0, None, None, "", ""),
                      4: (4, 1, 0, 0, "gpl", "gpl"), 5: (2, 0, None, None, "", ""), 6: (5, 0, None, None, "", "lgpl")}
    assert all(0 <= r.score <= 1 and (r.score > 0) == (r.labels != "") for r in rows.values())
    assert rows[1 - len(ODD)].n_words == 0
    assert scan_licenses(documents(spark, [])).count() == 0


def test_licence_texts_with_reworded_sentences(spark):
    whole = {t.label: " ".join(t.text.split()) for t in TEMPLATES}
    # Reworded and scrambled licences are made up for this test.
    reworded = whole["mit"].replace("Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
                                    "Everybody who gets this software may, at no cost and")
    no_key = reworded.replace("without restriction", "within reason")
    shuffled = " ".join(sorted(whole["mit"].split())) + " to deal in the software without restriction"
    texts = [*whole.values(), "intro " * 40 + reworded, no_key, shuffled, reworded + " x" * 99 + " " + whole["isc"], "warranty " * 3000]
    rows = {r.doc_id - 1: r for r in scan_licenses(documents(spark, texts), keys={}).collect()}
    labels = [set(filter(None, rows[k].labels.split(","))) for k in range(len(texts))]
    assert labels == [*[{label} for label in whole], {"mit"}, set(), set(), {"isc", "mit"}, set()]
    assert [r.base_labels for _, r in sorted(rows.items())] == [
        {"apache": "apache", "gpl": "gpl"}.get(label, "") for label in [*whole, *[""] * 5]]


def test_url_rules_and_models(spark):
    urls = [None, "", "no host", "http://A.Net/x", "http://a.example.net/en/1?q=/", "https://example.com/de/", "x://org/fr/#a",
            "http://notexample.com/de/", "http://a.net", "http://b.example.net/en/1"]
    pages = spark.createDataFrame([(k, u, None) for k, u in enumerate(urls)], "page_id int, url string, host string")
    rows = {r.page_id: r for r in judge_urls(pages).collect()}
    assert [(rows[k].host, rows[k].path, rows[k].rule) for k in range(9)] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.net", "/x", "net/"),
        ("a.example.net", "/en/1", "example.net/en/"), ("example.com", "/de/", "example.com/de/"),
        ("org", "/fr/", "org/fr/"), ("notexample.com", "/de/", None), ("a.net", "", None)]
    assert [rows[k].verdict for k in (3, 4, 5, 6)] == ["block", "allow", "block", "allow"]
    assert {r.verdict for r in rows.values()} == {"allow", "block"}
    # Without examples of both kinds nothing speaks against a URL.
    assert {r.verdict for r in judge_urls(pages.filter("page_id < 3")).collect()} == {"allow"}
    assert judge_urls(pages.limit(0)).count() == 0
