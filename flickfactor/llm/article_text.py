"""Extract the main text of web pages by scoring the element tree.

Every text block passes points for its length and commas to the elements that
hold it, less its share of link text and less with distance. The element with
most points is the article's container; siblings that score well are kept too.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
           "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "br", "img", "wbr"}
_LEAF = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "td", "th", "caption", "figcaption", "blockquote"}
_NEVER = {"script", "style", "noscript", "template", "head", "title", "nav", "aside", "button", "select", "textarea",
          "iframe", "svg", "canvas", "object", "dialog", "menu", "audio", "video"}
# Words in class, id or role names that mark parts beside the article.
_BESIDE = {"ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
           "consent", "cookie", "cookies", "disclaimer", "discussion", "footer", "login", "masthead", "menu", "modal", "nav",
           "navbar", "navigation", "newsletter", "notice", "notification", "pagination", "popup", "promo", "promotion", "related",
           "replies", "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
           "toolbar", "widget", "complementary", "contentinfo", "reactions", "responses"}
# Words that make a name speak of the layout around such parts, as in has-sidebar or widget-container.
_AROUND = {"body", "container", "content", "has", "inner", "layout", "main", "no", "page", "site", "with", "without", "wrap", "wrapper"}
# How surely an element stands beside the article.
_PART_OF_IT, _MAYBE, _LIKELY, _SURELY = range(4)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# An opening tag ends these open elements of the same kind, as browsers do.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}}
_SCOPE = {"ul", "ol", "dl", "table", "article", "section", "div", "main", "body", "blockquote", "td", "th", "aside", "nav", "form"}


class _Page(HTMLParser):
    """Elements in the order they open, and the text blocks between them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.beside = ["page"], [0], [_PART_OF_IT]
        self.open = [0]
        self.blocks: list[list] = [[0, [], 0]]  # element, texts, characters of links
        self.links = 0

    def _new_block(self) -> None:
        element = next(k for k in reversed(self.open) if self.tags[k] not in _INLINE)
        if self.blocks[-1][1]:
            self.blocks.append([element, [], 0])
        else:
            self.blocks[-1][0] = element

    def _close(self, at: int) -> None:
        self.links -= sum(self.tags[k] == "a" for k in self.open[at:])
        del self.open[at:]
        self._new_block()

    def _close_implied(self, tag: str) -> None:
        ends = _ENDS.get(tag, set()) | (set() if tag in _INLINE else {"p"})
        for at in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[at]]
            if name in ends:
                return self._close(at)
            if name in _SCOPE:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            if tag in ("br", "hr"):
                self.blocks[-1][1].append(" ")
            if tag == "hr":
                self._new_block()
            return
        self._close_implied(tag)
        parent = self.open[-1]
        names = [{w.lower() for w in _WORD.findall(name)} for key, value in attrs if key in ("class", "id", "role") and value for name in value.split()]
        in_article = any(self.tags[k] in ("article", "main") for k in self.open)
        beside = _PART_OF_IT
        if tag in _NEVER:
            beside = _SURELY
        elif tag == "footer" or (tag == "header" or any("header" in name for name in names) and tag not in _LEAF) and not in_article:
            beside = _LIKELY
        elif tag not in ("body", "html", "article", "main"):
            found = [name for name in names if name & _BESIDE]
            beside = _LIKELY if any(not name & _AROUND for name in found) else _MAYBE if found or tag == "form" else _PART_OF_IT
        self.tags.append(tag)
        self.parents.append(parent)
        self.beside.append(beside)
        self.open.append(len(self.tags) - 1)
        if tag == "a":
            self.links += 1
        if tag not in _INLINE:
            self._new_block()

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[at]] == tag:
                if tag in _INLINE:
                    self.links -= tag == "a"
                    self.open.pop(at)
                else:
                    self._close(at)
                return
            if tag in _INLINE and self.tags[self.open[at]] not in _INLINE:
                return

    def handle_data(self, data: str) -> None:
        block = self.blocks[-1]
        block[1].append(data)
        if self.links > 0:
            block[2] += len(data.strip())


def _beside(page: _Page) -> list[bool]:
    """Which elements stand beside the article, or in one that does.

    Names alone don't remove an element that holds an article element, and names
    of the layout around other parts none that holds most of the page's text.
    """
    tags, parents, sure = page.tags, page.parents, page.beside
    out = [level == _SURELY for level in sure]
    for k in range(1, len(tags)):
        out[k] = out[k] or out[parents[k]]
    size, article = [0] * len(tags), [tag in ("article", "main") and not out[k] for k, tag in enumerate(tags)]
    named = [level == _LIKELY for level in sure]
    for k in range(1, len(tags)):
        named[k] = named[k] or named[parents[k]] and not article[k]
    for k, texts, _ in page.blocks:
        size[k] += 0 if out[k] or named[k] else len("".join(texts).strip())
    for k in range(len(tags) - 1, 0, -1):  # an element opens after its parent
        size[parents[k]] += size[k]
        article[parents[k]] |= article[k]
    for k in range(1, len(tags)):
        gone = not article[k] and (sure[k] == _LIKELY or sure[k] == _MAYBE and 2 * size[k] <= size[0])
        out[k] = out[k] or out[parents[k]] or gone
    return out


def main_text(html: str) -> str:
    """The article of one page: its blocks in page order, joined by an empty line."""
    page = _Page()
    page.feed(html)
    page.close()
    tags, parents, beside = page.tags, page.parents, _beside(page)
    blocks = [(k, text, min(1.0, linked / len(text))) for k, texts, linked in page.blocks
              if not beside[k] and (text := " ".join("".join(texts).split()))]
    if not blocks:
        return ""
    score = [0.0] * len(tags)
    linked_size, size = [0.0] * len(tags), [0] * len(tags)
    for k, text, linked in blocks:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked)
        at, distance = (parents[k] if tags[k] in _LEAF else k), 1
        while True:
            score[at] += points / distance
            if not at:
                break
            at, distance = parents[at], distance + 1
        at = k
        while True:
            size[at] += len(text)
            linked_size[at] += linked * len(text)
            if not at:
                break
            at = parents[at]
    weight = lambda k: score[k] * (2 if tags[k] in ("article", "main") else 1)
    best = max(range(len(tags)), key=lambda k: (weight(k), -k))
    keep = [False] * len(tags)
    keep[best] = True
    for k in range(1, len(tags)):
        if best and k != best and parents[k] == parents[best] and not beside[k]:
            plain = size[k] and linked_size[k] / size[k] < 0.25
            keep[k] = bool(plain and (score[k] >= 0.2 * score[best] or tags[k] == "h1" or tags[k] in _LEAF and size[k] > 80
                                      or tags[k] == tags[best] == "section"))  # the sections of one text
        # Lists and boxes that are mostly links are menus, also inside the article.
        menu = tags[k] not in _INLINE | _LEAF and size[k] and linked_size[k] > 0.6 * size[k]
        keep[k] = (keep[k] or keep[parents[k]]) and not menu
    return "\n\n".join(text for k, text, _ in blocks if keep[k])


def extract_articles(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """The main text of every whole page: all other columns, text, n_chars (code points).

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out. White space within a block becomes
    one space. Null or empty pages, and pages without text, give an empty text.
    Columns already named text or n_chars are replaced.
    """
    kept = [c for c in pages.columns if c not in (html_column, "text", "n_chars")]
    rows = pages.select(*[pages[c] for c in kept], pages[html_column].alias("_html"))

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = [main_text(html.as_py() or "") for html in part.column(len(kept))]
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(k) for k in range(len(kept))], pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], [*kept, "text", "n_chars"])

    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return rows.mapInArrow(run, schema)
