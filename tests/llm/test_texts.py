"""Packing, toxicity, pseudonyms and page texts."""

from __future__ import annotations

import os
import random
import time
import zlib

import numpy as np
import pytest

from salescast.llm import pseudonyms, toxicity, wrappers
from tests.llm.texts import SCHEMA, sentence

KEY = b"a key made up for the tests"


def test_toxic_words_are_learnt(spark):
    rng = random.Random(4)
    insults = ["blockhead", "nitwit"]  # stand-ins for real insults
    rows = []
    for i in range(600):
        words = sentence(rng, rng.randint(20, 80)).split()
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(insults)
        rows.append((i, " ".join(words), "n", "p", "s"))
    odd = [(None, "x", "", "", ""), (700, None, "", "", ""), (701, "", "", "", ""), rows[0]]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    labels = [(i, int(i % 4 == 0)) for i in range(450)] + [(None, 1), (3, None), (5_000, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    score = toxicity.scorer(spark, toxicity.train(spark, table, labels))
    got = {r.doc_id: r.s for r in table.select("doc_id", score("text").alias("s")).collect()}
    held = range(450, 600)
    assert sum((got[i] >= 0.5) == (i % 4 == 0) for i in held) >= 0.95 * len(held)
    assert got[700] == got[701] < 0.5
    nothing = toxicity.train(spark, table, labels.limit(0))
    assert nothing.score("blockhead") < 0.5


def test_pseudonyms_permute():
    for size in (1, 2, 10, 97, 1_000):
        places = [pseudonyms.permuted(i, size, KEY, "t") for i in range(size)]
        assert sorted(places) == list(range(size))
        assert [pseudonyms.permuted(i, size, KEY, "t", back=True) for i in places] == list(range(size))


def test_pseudonyms_keep_formats():
    # numbers and addresses made up for the test
    values = ["4111 1111 1111 1111", "4111111111111111", "2024-02-29", "31.12.1999", "12/25/2020", "123-45-6789"]
    values += ["10.0.0.1", "+1 (521) 555-6210", "212-555-1234", "jo.doe+1@mail.example.com"]
    text = "; ".join(values)
    new, counts = pseudonyms.pseudonymous(text, KEY)
    assert counts == {"card": 2, "date": 3, "ssn": 1, "ip": 1, "phone": 2, "email": 1}
    parts = new.split("; ")
    assert parts[0].replace(" ", "") == parts[1]
    assert pseudonyms.check_digit(parts[1][:-1]) == parts[1][-1]
    assert not set(parts) & set(values)
    assert pseudonyms.pseudonymous(new, KEY, back=True)[0] == text
    assert pseudonyms.pseudonymous(new, KEY)[1] == counts
    plain = "4111111111111112 2023-02-30 999.1.1.1 version 2.0. 000-12-3456 12345678901234567890"
    assert pseudonyms.pseudonymous(plain, KEY)[0] == plain


def test_pseudonyms_of_further_forms():
    # numbers made up for the test
    values = ["+1 (017) 555-7713", "(917) 155-7713", "017-555-7713", "+12125551234", "+49 30 1234567", "+44 (0)20 7946 0958"]
    values += ["+353 1 234 5678", "3782 822463 10005", "2021-03-04T12:00"]
    for value in values:
        text = f"at {value} 10.0.0.1, 2"
        new, counts = pseudonyms.pseudonymous(text, KEY)
        assert sum(counts.values()) == 2
        assert value[:10] not in new and "10.0.0.1" not in new
        assert pseudonyms.pseudonymous(new, KEY, back=True)[0] == text
    same = pseudonyms.pseudonymous("+12125551234 212-555-1234", KEY)[0].split()
    assert same[0][2:] == same[1].replace("-", "")


def test_pseudonyms_link_documents(spark):
    rows = [(1, "pay 4111111111111111", "", "", ""), (2, "4111111111111111$", "", "", ""), (None, None, "", "", "")]
    got = {r.doc_id: r for r in pseudonyms.with_pseudonyms(spark.createDataFrame(rows, SCHEMA), KEY).collect()}
    assert got[1].text.split()[1] == got[2].text[:-1] != "4111111111111111"
    assert (got[None].text, got[None].cards, got[1].cards) == (None, 0, 1)


PAGE = (
    "<html><head><title>t</title><script>var a='</p>'</script></head><body><div class='top menu'><a href=x>Home</a></div>"
    "<div class='{box}'><h2>{title}</h2><p>{text}<p>a &lt; b &amp;amp; c<br>d<b>e</b>f <form>Search</form></div>"
    "<div id=comments><p>{comment}</div><footer>About</footer></body></html>"
)


def test_page_texts(spark):
    rng = random.Random(9)
    rows, wanted = [], {}
    for i in range(12):
        title, text, comment = sentence(rng, 3), sentence(rng, 60), sentence(rng, 80)
        page = PAGE.format(box="story", title=title, text=text, comment=comment)
        rows.append((i, f"http://{'AB'[i % 2]}.example.com/{i}", page))
        wanted[i] = f"{title} {text} a < b &amp; c d" + "ef"
    rows += [(20, None, None), (21, "no address", ""), (22, "http://c.example.com", "<article>x<nav>y</nav> &nbsp; z")]
    got = {r.page_id: r for r in wrappers.main_texts(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: r.text for i, r in got.items()} == wanted | {20: "", 21: "", 22: "x z"}
    assert all(r.n_chars == len(r.text) for r in got.values())


@pytest.mark.parametrize(
    "page",
    [
        "<body class='has-sidebar'><div class=menu>m</div><article>{}</article></body>",
        "<div class='has-sidebar'><nav>m</nav><article>{}</article><div id=comments><article>c</article></div></div><p>end</p>",
        "<article class='post comment-open'>{}<div class=share>s</div></article><footer>f</footer>",
        "<form><div class='with-header'><div class=header>h</div><div class=story>{}</div></div></form>",
    ],
)
def test_labels_around_the_article_do_not_hide_it(page):
    rng = random.Random(2)
    texts = [sentence(rng, 30) for _ in range(3)]
    pages = [page.format(t) for t in texts]
    for sample in (pages, pages[:1]):
        element = wrappers.article_element(wrappers.infer(sample), len(sample))
        assert [wrappers.article_text(p, element) for p in pages] == texts


def test_wrapper_has_slots_options_and_groups():
    pages = ["<ul><li>a</li><li>b</li></ul><p>x</p>", "<ul><li>c</li></ul><h1>new</h1><p>x</p>"]
    items = {(i.token.kind, i.token.value): i for i in wrappers.infer(pages)}
    assert items["open", "li"].repeated
    assert items["open", "h1"].optional
    assert ("text", "") in items
    assert ("text", "x") in items


def test_wrappers_come_from_all_whole_pages(spark):
    """Most pages of the host are stubs, and the others' texts start late; all are made up for the test."""
    rng = random.Random(4)
    stub = "<body><div class=teaser><p>{}</p></div></body>"
    full = "<body><div class=teaser><p>{}</p></div>" + "<hr>" * 3_000 + "<div class=story><p>{}</p></div></body>"
    texts = {i: sentence(rng, 200) for i in range(0, 60, 20)}
    rows = [(i, f"http://a.example.com/{i}", full.format(sentence(rng, 4), texts[i]) if i in texts else stub.format(sentence(rng, 4))) for i in range(60)]
    got = wrappers.main_texts(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got if r.page_id in texts} == texts


def test_quotes_in_tags_take_no_text():
    """Markup made up for the test: stray, missing and unclosed quotes."""
    page = "<p title=Bob's>one two</p><p>three it's</p><p a='x>y' b=\"<i>\">four</p><p class='>five</p> <p x=\"six>seven</p>5 < 6 <br"
    assert wrappers.article_text(page, ("body", "")) == "one two three it's four five seven 5 < 6"


@pytest.mark.parametrize("piece", ["<a b='", '<a b="', "<p title=\"x' ", "<a ", "<!", "<", "='", "<b c=d'e>f"])
def test_long_pages_take_linear_time(piece):
    start = time.process_time()
    wrappers.article_text(piece * (1_000_000 // len(piece)), ("body", ""))
    assert time.process_time() - start < 20
