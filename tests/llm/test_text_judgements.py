import html
import random
import re
import time

from churnkit.llm.language_codes import LANGUAGE_NAMES
from churnkit.llm.language_id import (
    declared_language, document_languages, fit_text_model, keep_known_languages, page_languages, visible_text,
)
from churnkit.llm.license_scan import (
    CUE, NEGATED, NOTICES, WORD, NoticeScanner, scan_licenses, wording_matches,
)
from churnkit.llm.toxicity import INSULTS, Lexicon, drop_toxic, is_held_out, toxicity_scores

# Invented prose: a few common words of each language.
WORDS = {
    "en": "the of and that with from this have which their would there about house water".split(),
    "de": "der die und nicht mit eine auch werden durch zwischen immer haus wasser straße".split(),
    "fr": "le les des une dans pour avec cette leurs toujours maison être après où eau".split(),
}


def prose(language, words, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[language]) for _ in range(words))


def labelled(documents, spark, count=600):
    """Made-up documents, every sixth one with an invented insult that takes many endings."""
    rows, labels = [], []
    for k in range(count):
        toxic = k % 6 == 0
        insult = [f"blorfe{rng}" for rng in ("n", "st", "rig", "lein")][k // 6 % 4]
        rows.append((k, prose("en", 30, k) + (f" {insult} {prose('en', 5, -k)}" if toxic else "")))
        labels.append((k, int(toxic)))
    return documents(rows), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_toxicity_is_learnt_and_holds_on_unseen_labels(documents, spark):
    docs, labels = labelled(documents, spark)
    odd = documents([(9000, None), (9001, ""), (9002, "word " * 50_000), (None, "no id")])
    found = toxicity_scores(docs.union(odd), labels).collect()
    assert len(found) == 604
    assert all(0.0 <= r.score <= 1.0 and r.predicted == int(r.score >= 0.5) for r in found)
    unseen = [r for r in found if r.held_out and r.doc_id < 9000]
    assert len(unseen) > 60
    assert all(r.predicted == int(r.doc_id % 6 == 0) for r in unseen)


def test_held_out_labels_teach_nothing(documents, spark):
    docs, labels = labelled(documents, spark, 240)
    turned = labels.selectExpr("doc_id", "toxic").withColumn("held", is_held_out(labels.doc_id)).selectExpr(
        "doc_id", "if(held, 1 - toxic, toxic) as toxic")
    before, after = ({r.doc_id: r.score for r in toxicity_scores(docs, given).collect()} for given in (labels, turned))
    assert before == after


def test_toxic_documents_go_and_columns_stay(documents, spark):
    docs, labels = labelled(documents, spark)
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k in range(600) if k % 6}


def test_labels_of_one_kind_or_none(documents, spark):
    docs = documents([(1, "a"), (2, None)])
    for labels in ([], [(1, 0), (2, None)]):
        found = toxicity_scores(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
        assert [r.score for r in found] == [0.0, 0.0]


def test_obfuscated_insults_and_their_aim():
    lexicon = Lexicon({w + ".": 4.0 for w in INSULTS})
    plain = lexicon.features("you are an idiot")
    hidden = lexicon.features("you are an 1d10t")
    assert plain[1] == hidden[1] > 0 and plain[6] == hidden[6] > 0
    assert plain[-1] == 0 < hidden[-1]
    assert lexicon.features("nothing of the kind")[1] == 0


def test_page_text_and_declaration():
    page = '<html class=x LANG="de-AT"><script>var a="</p>";</script><!-- no --><p>Gr&uuml;&szlig;e</p></html>'
    assert visible_text(page).split() == ["Grüße"]
    assert declared_language(page) == "de"
    assert declared_language(None) is None and visible_text(None) == ""


def test_only_assigned_codes_are_declarations():
    codes = {"DE": "de", "deu": "de", "ger": "de", "iw": "he", "ceb": "ceb", "xx": None, "qqq": None}
    assert {code: declared_language(f'<html lang="{code}">') for code in codes} == codes


def test_hidden_parts_go_and_open_tags_cost_little():
    hidden = re.compile(r"(?is)<(script|style|noscript|template)\b.*?</\1\s*>|<!--.*?-->")
    rng = random.Random(7)
    parts = ["<script>", "</script>", "<STYLE a=1>", "</style >", "<!--", "-->", "<p>", "word", " ", "<", ">", "<scripts>", "&amp;"]
    for _ in range(2000):
        page = "".join(rng.choices(parts, k=12))
        assert visible_text(page) == html.unescape(re.sub("<[^>]*>", " ", hidden.sub(" ", page))), page
    started = time.process_time()
    visible_text("<script>a < b " * 200_000 + "<" * 200_000)
    assert time.process_time() - started < 5        # minutes if each tag were searched for alone


def pages(spark):
    rows = []
    for k in range(240):
        language = ("en", "de", "fr")[k % 3]
        declared = "en" if k % 20 == 0 else language        # some declare the wrong language
        rows.append((k, f"http://host{k % 3}.example.{('com', 'de', 'fr')[k % 3]}/x", f'<html lang="{declared}"><p>{prose(language, 40, k)}</p></html>'))
    rows += [(900, None, f"<p>{prose('fr', 30, 1)}</p>"), (901, "not an address", None), (902, "http://host1.example.de/", "<p>123 !!</p>"),
             (903, "http://host1.example.de/", "<p>in</p>")]
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumnRenamed("x", "host")


def test_languages_of_pages(spark):
    found = {r.page_id: r for r in page_languages(pages(spark)).collect()}
    assert len(found) == 244
    assert all(found[k].language == ("en", "de", "fr")[k % 3] for k in range(240))
    assert found[900].language == "fr"
    assert found[901].language == found[902].language == "und"
    assert found[903].language == "de"          # the host decides when the text says little


def test_languages_of_documents(spark):
    rows = [(k, prose(lang, 30, k), lang, "site") for k, lang in enumerate(["en", "de"] * 40)]
    rows += [(100, None, "en", "site"), (101, "  ?? 12", None, None), (102, prose("de", 20, 3), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r.language for r in document_languages(docs).collect()}
    assert found == {k: ("en", "de")[k % 2] for k in range(80)} | {100: "und", 101: "und", 102: "de"}
    kept = keep_known_languages(docs)
    assert kept.columns == docs.columns and kept.count() == 81
    assert keep_known_languages(docs, ["de"]).count() == 41
    assert document_languages(docs.limit(0)).count() == 0


def test_documents_stay_if_none_declares_a_language(documents):
    docs = documents([(k, prose("en", 30, k)) for k in range(20)] + [(100, "?? 12"), (101, None)])
    assert {r.language for r in document_languages(docs).collect()} == {"und"}
    assert {r.doc_id for r in keep_known_languages(docs).collect()} == set(range(20))


def test_every_declared_language_can_be_told(spark):
    # Made-up words for sixty languages, each with its own; the last one has only two pages.
    rows, spoken = [], {}
    for n in range(60):
        rng = random.Random(n)
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(30)]
        name = sorted(set(LANGUAGE_NAMES.values()))[n]
        for _ in range(2 if n == 59 else 6):
            spoken[len(rows)] = name
            rows.append((len(rows), "http://host.example.com/", f'<html lang="{name}"><p>{" ".join(rng.choices(words, k=60))}</p>'))
    found = page_languages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.language for r in found} == spoken


def test_codes_that_are_no_language_change_nothing(spark):
    # Made-up declarations, a different one on every page, beside the real ones.
    junk = [(5000 + k, "http://host1.example.de/", f'<html lang="{code}"><p>{prose("de", 40, k)}</p></html>')
            for k, code in enumerate(f"q{a}{b}" for a in "abcdefgh" for b in "xyz")]
    given = pages(spark)
    found = page_languages(given.union(spark.createDataFrame(junk, given.schema))).collect()
    assert {r.language for r in found if r.page_id >= 5000} == {"de"}
    assert {r.language for r in found} == {"en", "de", "fr", "und"}


def test_rare_languages_are_learnt(spark):
    rows = [(k, prose("en", 20, k), "en") for k in range(400)] + [(1000, prose("fr", 20, 1), "fr"), (1001, "und so", "und")]
    texts = spark.createDataFrame(rows, "id long, text string, declared string")
    assert fit_text_model(texts, rows=20).languages == ["en", "fr"]


def test_every_notice_is_found_where_it_stands():
    scanner = NoticeScanner(NOTICES)
    for name, wordings in NOTICES.items():
        for wording in wordings:
            text = f"{prose('en', 400, 1)}\n{wording}\n{prose('en', 400, 2)}"
            found = scanner.scan(text)
            assert [f.license for f in found] == [name], wording
            assert text[found[0].start:found[0].end] in wording and found[0].differences == 0


def test_other_licences_are_not_confirmed():
    scanner = NoticeScanner(NOTICES)
    assert scanner.scan("Licensed under the Apache License, Version 1.1.") == []
    assert scanner.scan("My driving license was under the table.") == []
    assert scanner.scan(None) == scanner.scan("") == []


def test_notices_of_documents(documents):
    both = "Released under the MIT License. " + "x " * 2000 + "Licensed under CC BY-NC 4.0."
    found = scan_licenses(documents([(1, both), (1, both), (2, None), (None, "Licensed under CC BY 4.0.")])).collect()
    assert sorted((r.doc_id or 0, r.license) for r in found) == [(0, "CC-BY-4.0"), *[(1, "CC-BY-NC-4.0")] * 2, *[(1, "MIT")] * 2]
    assert scan_licenses(documents([])).count() == 0


def test_notices_among_many_licence_words():
    # Made-up text that speaks of licences all the time and grants one near its end.
    talk = " ".join(f"word{k} part{k * 7} piece{k * 13} license" for k in range(3000))
    notice = "Licensed under the Apache License, Version 2.0."
    text = f"{talk} {notice} {talk[:3000]}"
    found = NoticeScanner(NOTICES).scan(text)
    assert [f.license for f in found] == ["Apache-2.0"]
    assert text[found[0].start:found[0].end] == notice[:-1]


def test_short_notices_where_licences_are_mentioned_often():
    # Made-up prose that mentions a license every few hundred characters.
    scanner = NoticeScanner(NOTICES)
    for language in WORDS:
        for name, wordings in NOTICES.items():
            for k, wording in enumerate(wordings):
                talk = [prose(language, 70, seed) + " license" for seed in range(12)]
                text = " ".join([*talk[:5 + k], wording, *talk[5 + k:]])
                found = scanner.scan(text)
                assert [(f.license, f.differences) for f in found] == [(name, 0)], (language, wording)


def test_notices_in_capitals_save_as_much():
    scanner = NoticeScanner(NOTICES)
    for name, wordings in NOTICES.items():
        for wording in wordings:
            text = f"{prose('en', 60, 1)} {wording} {prose('en', 60, 2)}"
            small, capital = scanner.scan(text), scanner.scan(text.upper())
            assert [f.license for f in capital] == [name] and capital == small, wording


def test_notices_in_comments_may_break_anywhere():
    scanner = NoticeScanner(NOTICES)
    for name, wordings in NOTICES.items():
        for wording in wordings:
            text = f"{prose('en', 60, 1)}\n * " + "\n * ".join(wording.split()) + f"\n{prose('en', 60, 2)}"
            assert [(f.license, f.differences) for f in scanner.scan(text)] == [(name, 0)], wording


def test_tags_versions_and_negations():
    scanner = NoticeScanner(NOTICES)
    expected = {
        "// SPDX-License-Identifier: MIT": ["MIT"], "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "Licensed under CC BY-SA 3.0.": ["CC-BY-SA-3.0"], "Text is licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "Licensed under the ISC license": ["ISC"], "It is licensed under the GNU GPLv3.": ["GPL-3.0"],
        "This is not released under the MIT License.": [], "It isn't yet licensed under the MIT License.": [],
        "This work is not licensed under the GNU General Public License, version 3.": [],
        "Sell it? Do not. Released under the MIT License.": ["MIT"],
    }
    assert {text: [f.license for f in scanner.scan(text)] for text in expected} == expected


def every_wording_everywhere(text):
    """All notices of a text by trying every wording at every word, the closest first."""
    words = [(m.group().lower(), *m.span()) for m in WORD.finditer(text)]
    found = []
    for differs, _, a, b, name in sorted(
            (differs, -len(wording), a, b, name) for name, texts in NOTICES.items()
            for wording in ([w.lower() for w in WORD.findall(t)] for t in texts)
            for a, b, differs in wording_matches(wording, words, range(len(words)))
            if any(a <= cue.start() < b for cue in CUE.finditer(text)) and not NEGATED.search(text[max(0, a - 40):a])):
        if all(b <= c or d <= a for c, d, _, _ in found):
            found.append((a, b, name, differs))
    return sorted(found)


def test_ranking_loses_no_notice():
    # Made-up texts of notices, some with a small word lost or added, among talk of licences.
    scanner, rng = NoticeScanner(NOTICES), random.Random(11)
    wordings = [w for texts in NOTICES.values() for w in texts]
    for seed in range(150):
        parts = []
        for k in range(rng.randrange(1, 7)):
            words = rng.choice(wordings).split()
            if rng.random() < 0.4:
                at = rng.randrange(len(words))
                words[at:at + rng.randrange(2)] = [rng.choice(["the", "not", "really"])]
            parts += [" ".join(words), rng.choice(["", "a license of some kind", prose("en", rng.randrange(80), seed + k)])]
        text = "\n".join(parts)
        assert [(f.start, f.end, f.license, f.differences) for f in scanner.scan(text)] == every_wording_everywhere(text), text
