import random
import re

import pytest

from mothcast.llm import html_text, quality_classifier, quality_rules
from mothcast.llm.html_text import extract_text, main_text
from mothcast.llm.license_scan import PHRASES, scan_licenses, summarise
from mothcast.llm.quality_classifier import score_quality
from mothcast.llm.quality_rules import judge, keep_good
from mothcast.llm.token_counts import Automaton, count_tokens
from tests.llm.helpers import ODD, documents, prose


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen: dict = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_quality_counts_match_brute_force(spark):
    draw = random.Random(4)
    few = [" ".join(draw.choices(["a", "b", "c", "é|", "#x"], k=draw.randint(1, 90))).replace(" b ", "\n") for _ in range(80)]
    texts = [*ODD, *few, "a b c\x1cd", "x\n\nx\n x\nx"]
    for r in judge(documents(spark, texts)).collect():
        n, chars, symbols, lines, repeated = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, lines, repeated)
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n)
        assert not (r.base_failed and r.kept)


def test_rules_keep_prose_and_reject_junk(spark):
    good = [prose(s, 120) for s in range(5)]
    junk = [" ".join(f"{w}###" for w in prose(6, 90).split()), prose(7, 90).upper(), prose(8, 90).replace(" ", " | "),
            " ".join(w for w in prose(9, 20).split() for _ in range(9)), None]
    table = documents(spark, good + junk)
    kept = keep_good(table)
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == list(range(5))
    assert {r.doc_id for r in judge(table).where("kept").collect()} == set(range(5))
    assert keep_good(table.where("false")).count() == 0


def passes(text: str) -> bool:
    n, chars, symbols, lines, repeated = counts(text)
    words, small, capital = re.findall(r"[^\x20\x09-\x0D]+", text), len(re.findall("[a-z]", text)), len(re.findall("[A-Z]", text))
    return not (n < 50 or 2 * repeated > n or 10 * symbols > n or 10 * capital > 7 * (small + capital)
                or (lines >= 3 and 10 * lines > 3 * len(text.split("\n"))) or 5 * sum(a == b for a, b in zip(words, words[1:])) > n
                or chars < 2 * n or chars > 20 * n)


def test_verdicts_match_brute_force(spark):
    """Each text has one fault in a varying share of its words, so that many lie near a limit."""
    draw = random.Random(12)
    faults = [str.upper, lambda w: w + "|", lambda w: w + "\n", lambda w: f"{w} {w}", lambda w: "x", lambda w: w * 9, lambda w: "\nsame\n"]
    texts = [" ".join(fault(w) if draw.random() < share / 20 else w for w in prose(draw.random(), draw.randint(45, 90)).split())
             for fault in faults for share in range(21)]
    found = {r.doc_id: r.kept for r in judge(documents(spark, texts)).collect()}
    assert found == {i: passes(text) for i, text in enumerate(texts)} and 20 < sum(found.values()) < len(texts) - 20
    assert {r.doc_id for r in keep_good(documents(spark, texts)).collect()} == {i for i, kept in found.items() if kept}


def test_cheap_strict_rules_come_first(spark):
    slow = quality_rules.Rule("slow", lambda text: sum(range(20_000)) < 0)
    strict = quality_rules.Rule("strict", lambda text: True)
    ordered = quality_rules.order_by_gain(documents(spark, [prose(s, 60) for s in range(20)]), (slow, strict), one_in=1)
    assert [r.name for r in ordered] == ["strict", "slow"]


def greedy(vocabulary: set[bytes], word: bytes) -> int:
    pieces = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in vocabulary), 1)
        word, pieces = word[size:], pieces + 1
    return pieces


def test_automaton_counts_as_greedy_longest_match():
    draw = random.Random(8)
    for _ in range(60):
        vocabulary = {bytes(draw.choices(b"abc", k=draw.randint(1, 6))) for _ in range(draw.randint(1, 14))}
        automaton = Automaton(sorted(vocabulary))
        for _ in range(40):
            word = bytes(draw.choices(b"abcd", k=draw.randint(0, 14)))
            assert automaton.count(word) == greedy(vocabulary, word)


def test_token_counts_of_odd_texts(spark, tmp_path):
    import base64
    vocabulary = {b" la", b" w", b"ord", b" word", b"or"}
    path = tmp_path / "pieces"
    path.write_bytes(b"".join(base64.b64encode(v) + b" %d\n" % i for i, v in enumerate(sorted(vocabulary))))
    table = documents(spark, ODD)
    for r in count_tokens(table, str(path)).collect():
        words = re.findall(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]", (ODD[r.doc_id] or "").encode())
        assert (r.n_words, r.n_tokens) == (len(words), sum(greedy(vocabulary, b" " + w) for w in words))
    assert count_tokens(table).where("doc_id = 3").first().n_tokens == 1


def test_license_phrases_match_brute_force(spark):
    draw = random.Random(2)
    parts = ["CC", "by", "CC-BY", "general", "Public license", "all rights reserved", ".", "é", "General public license,", "ccby"]
    texts = [*ODD, *[" ".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(80)]]
    for r in summarise(scan_licenses(documents(spark, texts))).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or ""))
        found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(found), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_license_notices_with_edits(spark):
    texts = ["Foo bar. Licensed under the Apache Licence, Version 2.0 (x)", "licensd under the Apache License Version 2.0",
             "This work is licensed under the GNU General Public License, version 3.", "Licensed to drive under the Apache",
             "Permission is herby granted, free of charge, to any persn obtaining a copy"]
    rows = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    notices = {d: [(f.label, f.first_word, f.edits) for f in r.finds if not f.exact] for d, r in rows.items()}
    assert notices == {0: [("apache-2.0", 2, 1)], 1: [("apache-2.0", 0, 1)], 2: [("gpl-3.0", 3, 0)], 3: [], 4: [("mit", 0, 2)]}


def test_empty_tables(spark, tmp_path):
    none = documents(spark, ["x"]).where("false")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (judge(none), count_tokens(none), summarise(scan_licenses(none)), extract_text(pages), score_quality(
            none, spark.createDataFrame([], "doc_id long, quality int"))):
        assert result.count() == 0 and result.columns


ARTICLE = "The story of the day is that the river was high and it is not a surprise for the people who live by it."


@pytest.mark.parametrize("html, text", [
    ("", ""),
    ("no markup &amp; all", "no markup & all"),
    (f"<body><header>Site</header><nav><a href=x>Home</a></nav><article><h1>River</h1><p>{ARTICLE}<p>Yes.</article><footer>c</footer>",
     f"River\n{ARTICLE}\nYes."),
    (f"<div id='cookie-notice'>We use the cookies.</div><div class=post><p>{ARTICLE}</p><p>So  it\n is.</p></div>"
     "<div class='comments'><p>I was there and it is not true.</p></div><form>Your name</form>", f"{ARTICLE}\nSo it is."),
    (f"<nav><ul><li>unclosed<article><p>{ARTICLE}</p><aside>ad</aside><script>var t='</p>';</script></article>", ARTICLE),
    (f"<p>{ARTICLE}</p><p><a href=1>One</a> <a href=2>Two</a> <a href=3>Three</a></p><!-- <p>hidden</p> -->", ARTICLE),
    ("<article><p>&lt;b&gt; caf&eacute; &#8364;</p><p>ABC | DEF | GHI</p></article>", "<b> café €\nABC | DEF | GHI"),
])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("html, text", [
    ("<div><p class=ad>Ad<p>First<p>Second</div>", "First\nSecond"),
    ("<div><p class=ad>Ad<p>First</p><p>Second</p></div>", "First\nSecond"),
    ("<div><p class=ad>Ad <b>now<div>First</div></div>Second", "First\nSecond"),
    ("<ul><li class=ad>Ad<ul><li>More ads</ul>Ad<li>First<li>Second</ul>", "First\nSecond"),
    ("<ul><li>First<li class=ad>Ad</ul><p>Second", "First\nSecond"),
    ("<dl><dt class=ad>Ad<dd>First<dd class=ad>Ad</dl>Second", "First\nSecond"),
    ("<table><tr><td class=ad>Ad<table><tr><td>Ad</table>Ad<td>First<tr class=ad><td>Ad<td>Ad<tr><td>Second</table>", "First\nSecond"),
    ("<article><p>First<p class=ad>Ad</article><p>Second", "First\nSecond"),
    ("<section><div class=ad>Ad</section>First", "First"),
    ("<div class=ad><p>Ad</p></span></p>Ad<div>Ad</div>Ad</div>First", "First"),
    ("<head><title>Of <p> and </div></title><meta name=a><body>First", "First"),
    ("<head><title>Site</title>First", "First"),
    ("<svg/>First<svg><path d=1 /><title/>Icon</svg> Second", "First\nSecond"),
])
def test_excluded_elements_end_where_their_end_tag_is_left_out(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("wrapper", [
    "class='content has-sidebar'", "id=page class=no-sidebar", "class='post comments-open'", "class='container right-sidebar'",
    "class='layout sidebar-left'", "id=adFree", "class=social-story"])
def test_layout_wrappers_keep_their_article(wrapper):
    inner = f"<h1>River</h1><p>{ARTICLE}</p><p>{ARTICLE}</p><div class='share-buttons'>Tell your friends</div><p>{ARTICLE}</p>"
    assert main_text(f"<div {wrapper}>{inner}</div>") == "\n".join(["River", ARTICLE, ARTICLE, ARTICLE])


@pytest.mark.parametrize("mark", ["class='box ad'", "id=reader-comments", "class=userComments", "id=cookie_notice", "role=navigation", "class=ad-300", "class=comments-area"])
def test_marked_elements_are_left_out_with_long_text(mark):
    assert main_text(f"<p>{ARTICLE}</p><div {mark}><p>{ARTICLE * 3}</p></div>") == ARTICLE


RUSSIAN = ("Вода в реке поднялась ночью выше всех прежних отметок, поэтому жители нижних улиц перенесли вещи на верхние этажи и "
           "ждали утра вместе с соседями. К полудню дождь прекратился, дорогу открыли, а школа снова приняла учеников.")
POLISH = "Woda w rzece podniosła się nocą, dlatego mieszkańcy przenieśli swoje rzeczy wyżej."
CHINESE = "河水在夜里上涨，居民把东西搬到楼上。" * 12


@pytest.mark.parametrize("paragraphs", [[RUSSIAN, "Да.", RUSSIAN], [POLISH, POLISH], [CHINESE], ["Krótko.", "Tak."]])
@pytest.mark.parametrize("element", ["article", "div"])
def test_main_text_in_a_language_without_stop_words(paragraphs, element):
    byline = "<p><a href=/a>Anna</a></p>"
    html = f"<{element}>{byline}{''.join(f'<p>{p}</p>' for p in paragraphs)}{byline}</{element}>"
    # an article's own lines stay, linked or not; elsewhere nothing tells a linked line from a menu
    assert main_text(html) == "\n".join(["Anna", *paragraphs, "Anna"] if element == "article" else paragraphs)


def test_only_the_article_is_text_where_the_page_names_it():
    outside = f"<div>Home News Sport</div><div>{ARTICLE * 2} We store your data.</div>"
    inner = f"<h2><a href=/r>The river</a></h2><p>{ARTICLE * 4}</p><ul><li>By boat<li><a href=/s>Source: the town</a></ul><p>{ARTICLE}</p>"
    text = "\n".join(["The river", ARTICLE * 4, "By boat", "Source: the town", ARTICLE])
    assert main_text(f"{outside}<article>{inner}</article><div>Copyright 2020 Example Ltd</div>") == text
    menu = "".join(f"<li><a href=/{i}>Story {i}</a>" for i in range(5))
    assert main_text(f"<article>{inner}<ul>{menu}</ul></article>") == text
    # teasers in article elements beside the text do not replace it
    assert main_text(f"<article>More</article><div><p>{ARTICLE * 4}</p></div>") == f"More\n{ARTICLE * 4}"


@pytest.mark.parametrize("depth", [1, 31, 32, 33, 500])
def test_hints_count_at_any_depth(depth):
    box = "<div class='share-this-story'>Tell a friend</div>"
    html = f"{'<div class=social-story>' * depth}<p>{ARTICLE * 3}</p>{box}{'</div>' * depth}"
    assert main_text(html) == ARTICLE * 3


def test_undecided_blocks_follow_the_nearest_decided_one():
    draw = random.Random(7)
    for _ in range(500):
        first = draw.choices([True, False, None], [1, 1, 4], k=draw.randint(0, 30))
        decided = [i for i, verdict in enumerate(first) if verdict is not None]
        expected = [first[min(decided, key=lambda j: (abs(i - j), not first[j]))] if True in first else verdict is None
                    for i, verdict in enumerate(first)]
        assert html_text.settle(first) == expected


def test_few_stop_words_speak_against_a_block_of_an_english_page():
    keywords = "river flood rain " * 15
    assert main_text(f"<div><p>{ARTICLE * 5}</p><p>{keywords}</p></div>") == ARTICLE * 5


def test_pages_of_any_kind(spark):
    pages = [(1, "u", None, 1), (2, None, "", 1), (None, "u", "<p>a < b</p>", 1), (4, "u", "<" * 50_000, 1), (5, "u", "<p title='" + "x" * 50_000, 1)]
    rows = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string, n_chars int")).collect()
    assert len(rows) == 5 and all(r.n_chars == len(r.text) for r in rows)
    assert [r.text for r in rows[:3]] == ["", "", "a < b"]


def test_scores_of_held_out_texts(spark):
    good = [prose(s, 60) for s in range(400)]
    bad = [" ".join(f"{w}**" for w in prose(s, 60).split()) for s in range(1000, 1100)]
    table = documents(spark, good + bad + ODD)
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(500)] + [(None, 1), (3, None)], "doc_id long, quality int")
    rows = score_quality(table, labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 500]
    assert len(rows) == 500 + len(ODD) and len(held) > 100
    assert sum(r.predicted == int(r.doc_id < 400) for r in held) > 0.97 * len(held)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
    without = score_quality(table, labels.where("quality = 1")).collect()
    assert {r.predicted for r in without} == {1}
    assert score_quality(table.where("false"), labels).count() == 0


def test_a_rare_label_is_learnt_among_many_texts_and_copies(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "FIT_TEXTS", 100)
    good = [prose(s, 40) for s in range(3000)] + [prose(1, 40)] * 2000
    bad = [" ".join(f"{w}**" for w in prose(s, 40).split()) for s in range(5000, 5030)]
    table = documents(spark, good + bad)
    labels = spark.range(5030).selectExpr("id as doc_id", "int(id < 5000) as quality")
    rows = score_quality(table, labels).where("held_out").collect()
    assert {r.predicted for r in rows if r.doc_id >= 5000} == {0}
    assert sum(r.predicted for r in rows if r.doc_id < 5000) > 0.99 * sum(r.doc_id < 5000 for r in rows)

    keyed = table.selectExpr("xxhash64(text) as key", "text", "int(doc_id < 5000) as label")
    sample = quality_classifier.fitting_sample(keyed, keyed.select("key", "text")).collect()
    assert len({(r.key, r.label) for r in sample}) == len(sample) <= 120
    assert {r.text for r in sample if r.label == 0} == set(bad)
    assert all(r.rows == good.count(r.text) for r in sample if r.label == 1)


def test_long_words_are_counted_but_not_remembered(spark):
    from mothcast.llm import token_counts

    counts = token_counts._Counts(Automaton([b" ab", b"cd"]))
    assert counts[b"ab"] == 1 and counts[b"ab" + b"cd" * 500] == 501 and set(counts) == {b"ab"}
    table = documents(spark, ["one"])
    assert count_tokens(table.where("false")).count() == extract_text(table.selectExpr("doc_id as page_id", "text as url", "text as html").where("false")).count() == 0
    assert scan_licenses(table.where("false")).count() == 0
