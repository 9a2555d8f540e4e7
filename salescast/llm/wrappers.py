"""Main text of web pages through wrappers inferred from all pages of one host.

A wrapper lists the places where a host's pages hold tags and texts; a place is the
chain of elements around it.  Pages are aligned place by place: texts that differ
become slots, places that some pages lack are optional, and places that a page fills
more than once are repeated.  The order of pages does not matter, so every whole page
takes part and wrappers of some pages merge into those of all.  Slots hold a host's
data.  The element that holds the article is the one named so, or else the one
with most slot text outside menus, forms and the like; every page of the host
is then read from that element.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators.joins import broadcast_if_small
from salescast.sources.storage import materialize

MAX_HOSTS = 100_000  # with one short row each, to broadcast

# A quote holds a value together only right behind "=".  What a repetition has taken it
# keeps, and a tag cut off by the page's end goes on to it, so the time is linear.
TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|textarea|title)\b[^>]*+>.*?(?:</\1\s*>|$)"
    r"|<[!?][^>]*+(?:>|$)|</?[a-zA-Z](?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+(?:>|$)|[^<]++|<",
    re.S | re.I,
)
NAME = re.compile(r"</?\s*([a-zA-Z][\w:-]*)")
LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# elements, and words in class, id or role, that mark what is not the article
ASIDE = frozenset("nav header footer aside form button select dialog iframe menu".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent footer"
    " header masthead menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar"
    " social sponsored subscribe toolbar widget complementary contentinfo search".split()
)
ARTICLE_WORDS = ("articlebody", "article", "main", "post", "entry", "content")


@dataclass(frozen=True)
class Token:
    """A tag with its label, or a text."""

    kind: str  # open, close or text
    value: str
    label: str = ""

    @property
    def aside(self) -> bool:
        """By name or label; see ``asides`` for elements around the article."""
        if self.value in ("html", "body"):
            return False
        return self.value in ASIDE or bool(ASIDE_WORDS & set(re.split(r"[^a-z]+", self.label)))


def tokens(page: str) -> Iterator[Token]:
    """Tags and texts of a page; comments, scripts, styles and the title are left out."""
    for match in TOKEN.finditer(page):
        piece = match[0]
        if piece[0] != "<" or piece == "<":
            yield Token("text", piece)
        elif piece[1] not in "!?" and not match[1]:
            name = NAME.match(piece)[1].lower()
            if piece[1] == "/":
                yield Token("close", name)
            else:
                label = " ".join(a or b or c for a, b, c in LABEL.findall(piece)).lower() if "=" in piece else ""
                yield Token("open", name, label)


@dataclass(frozen=True)
class Item:
    """A place in a wrapper; a text without a value is a slot."""

    token: Token
    path: tuple[tuple[str, str], ...]  # (name, label) of the elements around it, each once
    optional: bool = False
    repeated: bool = False
    length: int = 0  # of the longest text seen here


def _merged(a: Item, b: Item) -> Item:
    token = a.token if a.token == b.token else Token("text", "")
    return Item(token, a.path, a.optional or b.optional, a.repeated or b.repeated, max(a.length, b.length))


def places(page: str) -> dict[tuple, Item]:
    """The wrapper of one page, by place; texts of menus and the like are left out."""
    found = list(tokens(page))
    skipped = asides(found, [len(t.value.strip()) if t.kind == "text" else 0 for t in found])
    out: dict[tuple, Item] = {}
    path: list[tuple[str, tuple, bool]] = [("", (), False)]  # name, elements so far, in an aside
    opened: Counter[str] = Counter()
    for at, token in enumerate(found):
        name, around, aside = token.value, path[-1][1], path[-1][2]
        if token.kind == "close":
            while opened[name]:
                last = path.pop()[0]
                opened[last] -= 1
                if last == name:
                    break
            continue
        if token.kind == "text":
            if aside or not name.strip():
                continue
            item, place = Item(token, around, length=len(name)), ("text", around)
        else:
            element = (name, token.label)
            item, place = Item(token, around), (element, around)
            if name not in VOID:
                inner = around if element in around else (*around, element)
                path.append((name, inner, aside or at in skipped))
                opened[name] += 1
        out[place] = replace(_merged(out[place], item), repeated=True) if place in out else item
    return out


def infer(pages: list[str]) -> list[Item]:
    """The wrapper of some pages of one host."""
    wrapper: dict[tuple, Item] = {}
    held: Counter[tuple] = Counter()
    for page in pages:
        for place, item in places(page).items():
            held[place] += 1
            wrapper[place] = _merged(wrapper[place], item) if place in wrapper else item
    return [replace(item, optional=held[place] < len(pages)) for place, item in wrapper.items()]


def asides(found: list[Token], sizes: list[int], element: tuple[str, str] | None = None) -> set[int]:
    """Places of the tags that open menus, notices and the like.

    Labels such as has-sidebar or comment-open also stand on the article and on
    elements around it, and some pages are one form; these are no asides.  The
    article is ``element``, or else the element named so, or else the longest text
    (``sizes``), in each case where the fewest asides enclose it.
    """
    marked: set[int] = set()
    path: list[tuple[str, tuple[int, ...]]] = [("", ())]
    opened: Counter[str] = Counter()
    best = (4, 0, 0, ())
    for at, token in enumerate(found):
        name, around = token.value, path[-1][1]
        if token.kind == "close":
            while opened[name]:
                last = path.pop()[0]
                opened[last] -= 1
                if last == name:
                    break
            continue
        rank = 3 if sizes[at] else 4
        if token.kind == "open":
            if name in VOID:
                continue
            if token.aside:
                marked.add(at)
                around = (*around, at)
            path.append((name, around))
            opened[name] += 1
            if (name, token.label) == element:
                rank = 0
            elif name in ("article", "main"):
                rank = 1
            elif token.label and not set(ARTICLE_WORDS).isdisjoint(re.split(r"[^a-z]+", token.label)):
                rank = 2
        if (rank, len(around), -sizes[at]) < best[:3] and all(found[i].value == "form" or found[i].value not in ASIDE for i in around):
            best = (rank, len(around), -sizes[at], around)
    return marked.difference(best[3])


def article_element(wrapper: list[Item], pages: int) -> tuple[str, str]:
    """(name, label) of the element that holds the article."""
    held: Counter[tuple[str, str]] = Counter()
    depth: dict[tuple[str, str], int] = {}
    for item in wrapper:
        if item.token.kind == "text" and (pages == 1 or not item.token.value):
            for at, element in enumerate(item.path):
                held[element] += item.length
                depth[element] = max(at, depth.get(element, 0))
    if not held:
        return "body", ""
    for word in ARTICLE_WORDS:
        named = [k for k in held if k[0] == word or word in re.split(r"[^a-z]+", k[1])]
        if named:
            return max(named, key=lambda k: (held[k], -depth[k], k))
    # the innermost element with most of the text
    most = max(held.values())
    blocks = [k for k, n in held.items() if 2 * n > most and k[0] not in INLINE and k[0] not in ("p", "li", "html")]
    return max(blocks, key=lambda k: (depth[k], k)) if blocks else ("body", "")


def article_text(page: str | None, element: tuple[str, str]) -> str:
    """Text inside ``element`` of a page, all white space as single spaces.

    A page without the element is read whole.  Menus, forms and the like are
    left out wherever they stand.
    """
    found = list(tokens(page or ""))
    if not any(t.kind == "open" and (t.value, t.label) == element for t in found):
        named = [(t.value, t.label) for t in found if t.kind == "open" and t.value in ("article", "main")]
        element = named[0] if named else None
    out: list[str] = []
    inside, aside, left = 0 if element else 1, "", 0
    skipped = asides(found, [len(t.value.strip()) if t.kind == "text" else 0 for t in found], element)
    for at, token in enumerate(found):
        name = token.value
        if token.kind == "text":
            if inside and not left:
                out.append(name)
            continue
        if name not in INLINE:
            out.append(" ")
        if name in VOID:
            continue
        step = 1 if token.kind == "open" else -1
        if left:
            left += step * (name == aside)
        elif at in skipped and (name, token.label) != element:
            aside, left = name, 1
        if element and name == element[0] and (inside or (name, token.label) == element):
            inside = max(0, inside + step)
            left = left if inside else 0
    return " ".join(html.unescape("".join(out)).split())


def main_texts(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of ``pages`` (page_id, url, html).

    Wrappers come from all pages of a host.  Tasks infer them from the pages they
    hold, and places are merged over all tasks before a host's come together.
    Pages without a readable address count as one host.  A missing page has an
    empty text.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/?#]+)", 1))
    keyed = pages.select("page_id", "url", "html", host.alias("host"))

    def digest(text: str) -> str:
        return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).hexdigest() if text else ""

    def partly(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, sources in batch.groupby("host")["html"]:
                distinct = sources.unique().tolist()
                # the pages themselves, to tell a host of one page from others
                rows.append((name, None, digest(distinct[0]) if len(distinct) == 1 else "", 0))
                for item in infer(distinct):
                    if item.token.kind == "text":
                        rows.append((name, [f"{e} {label}" for e, label in item.path], digest(item.token.value), item.length))
            yield pd.DataFrame(rows, columns=["host", "path", "value", "length"])

    def wrap(group: pd.DataFrame) -> pd.DataFrame:
        whole = group["path"].isna()
        count = 1 if group["value"][whole].all() else 2
        texts = group[~whole]
        wrapper = [
            Item(Token("text", value), tuple(tuple(e.split(" ", 1)) for e in path), length=length)
            for path, value, length in zip(texts["path"], texts["value"], texts["length"], strict=True)
        ]
        name, label = article_element(wrapper, count)
        return pd.DataFrame({"host": [group["host"].iloc[0]], "element": [name], "label": [label]})

    parts = keyed.where("html is not null").select("host", "html").mapInPandas(partly, "host string, path array<string>, value string, length long")
    value = F.when(F.min("value") == F.max("value"), F.min("value")).otherwise("")
    merged = parts.groupBy("host", "path").agg(value.alias("value"), F.max("length").alias("length"))
    wrappers = materialize(merged.groupBy("host").applyInPandas(wrap, "host string, element string, label string"), spark, "wrappers")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [article_text(h, (e, a)) for h, e, a in zip(batch["html"], batch["element"], batch["label"], strict=True)]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    read_from = keyed.join(broadcast_if_small(wrappers, MAX_HOSTS), "host", "left")
    kind = pages.schema["page_id"].dataType.simpleString()
    return read_from.select("page_id", "url", "html", "element", "label").mapInPandas(
        read, f"page_id {kind}, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(spark, spark.read.parquet(f"{base_dir}/pages.parquet"))
