"""The main text of web pages, found by rules over blocks of text.

A page is cut into blocks at its block-level tags. Parts that the markup itself names as
menus, forms, adverts and the like are left out, unless they hold the article or most of
the text, as a form or a ``has-sidebar`` element around the whole page does. A first pass
then judges every other block on its own: many links make it boilerplate, and enough length
with enough common words makes it text. The blocks between, mostly short ones, are
ambiguous; a second pass gives each the label of the nearest decided block.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from staffwise.llm.common_words import COMMON_WORDS
from staffwise.llm.rows import map_texts
from staffwise.sources.tables import read_table

SHORT_CHARS = 70
TEXT_COMMON_SHARE = 0.1
MOST_LINK_SHARE = 0.4

# What these hold is no markup, so they are cut out before tags are read.
UNREAD = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)", re.IGNORECASE | re.DOTALL)
TAG = re.compile(r"""<([/!?]?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+|[^>]*)>""")
NAMES = re.compile(r"""\b(class|id|role|style|aria-hidden)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|\b(hidden)\b""", re.IGNORECASE)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter q rp rt ruby s samp"
    " small source span strike strong sub sup time track tt u var wbr".split()
)
SPACES = frozenset(["br", "td", "th"])
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(["article", "main"])
NO_TEXT = frozenset(
    "title noscript template svg math iframe object select textarea button canvas audio video".split()
)
LEFT_OUT = frozenset("nav aside footer form menu dialog".split())
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " dialog disclaimer disqus footer gdpr login menu modal nav navbar navigation newsletter notice notification"
    " pager pagination popup promo promoted promotion related replies reply respond search share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar widget".split()
)
COMMENT_NAMES = frozenset("comment comments disqus replies reply respond".split())
# However much text these hold, it isn't the page's own.
NEVER_MAIN = frozenset(["nav", "aside", "footer", *COMMENT_NAMES])
# A list item ends the one before it, looked for in so many open elements.
ITEM_DEPTH = 50


@dataclass
class Block:
    """Text between two block-level tags, and how much of it lies in links."""

    parts: list[tuple[str, int, bool]] = field(default_factory=list)  # text, innermost doubtful element, in a link
    in_article: bool = False
    link_chars: int = 0
    text: str = ""


@dataclass
class Doubtful:
    """An element whose markup calls it no part of the text, and what turns out to be in it."""

    around: int  # the next doubtful element outside it; 0 is the page
    may_be_main: bool
    chars: int = 0
    has_article: bool = False
    left_out: bool = False


def _read_markup(tag: str, attributes: str, in_article: bool) -> tuple[bool, set[str]]:
    """Whether an element is never shown, and the words by which its markup calls it no part of the text."""
    if tag in NO_TEXT:
        return True, set()
    names: set[str] = set()
    if attributes and tag not in ("html", "body", "main"):
        for name, value, hidden in NAMES.findall(attributes):
            name, value = name.lower(), value.strip("\"'").lower()
            if hidden or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display:\s*none", value):
                return True, set()
            if name in ("class", "id", "role"):
                names.update(re.findall(r"[a-z]+", value))
    if tag == "article":
        return False, names & COMMENT_NAMES
    told = names & LEFT_OUT_NAMES | {tag} & LEFT_OUT
    return False, told if in_article else told | {"header"} & {tag, *names}


def _settle(doubtful: list[Doubtful]) -> None:
    """Leave out the doubtful elements that hold neither the article nor most of the page's unlinked text."""
    for element in reversed(doubtful[1:]):
        around = doubtful[element.around]
        around.chars += element.chars
        around.has_article |= element.has_article
    for element in doubtful[1:]:
        main = element.has_article or element.may_be_main and 2 * element.chars > doubtful[0].chars
        element.left_out = doubtful[element.around].left_out or not main


def blocks(page: str) -> list[Block]:
    """The blocks of ``page`` that hold text, in page order, without parts left out by their markup."""
    page = UNREAD.sub(" ", page)
    found, block, in_link, at = [], Block(), False, 0
    doubtful = [Doubtful(0, True)]
    opened: list[tuple[str, bool, bool, int]] = [("", False, False, 0)]  # tag, hidden, in an article, doubtful element
    times_open: Counter = Counter()

    def close_to(depth: int) -> None:
        times_open.subtract(tag for tag, *_ in opened[depth:])
        del opened[depth:]

    def read(text: str) -> None:
        _, hidden, in_article, doubt = opened[-1]
        if text and not hidden:
            block.parts.append((text, doubt, in_link))
            block.in_article |= in_article
            if not in_link:
                doubtful[doubt].chars += len(text)

    for match in TAG.finditer(page, 0, page.rfind(">") + 1):
        read(page[at : match.start()])
        at = match.end()
        closing, tag, attributes = match[1], match[2].lower(), match[3]
        if closing in ("!", "?"):
            continue
        if tag == "a":
            in_link = not closing
        if tag in SPACES:
            read(" ")
        elif tag not in INLINE:
            found.append(block)
            block, in_link = Block(), False
            if not closing and opened[-1][0] == "p":
                close_to(len(opened) - 1)  # a block-level tag ends a paragraph
        if closing:
            if times_open[tag] > 0:
                close_to(next(d for d in range(len(opened) - 1, 0, -1) if opened[d][0] == tag))
        elif tag not in EMPTY and not attributes.endswith("/") and (tag not in INLINE or attributes):
            if tag == "li" and times_open["li"] > 0:
                for depth in range(len(opened) - 1, max(0, len(opened) - ITEM_DEPTH), -1):
                    if opened[depth][0] in ("li", "ul", "ol", "menu"):
                        if opened[depth][0] == "li":
                            close_to(depth)
                        break
            _, hidden, in_article, doubt = opened[-1]
            if not hidden:
                hidden, names = _read_markup(tag, attributes, in_article)
                if names:
                    doubtful.append(Doubtful(doubt, not names & NEVER_MAIN))
                    doubt = len(doubtful) - 1
                if tag in ARTICLE and not hidden and not names:
                    in_article = doubtful[doubt].has_article = True
            opened.append((tag, hidden, in_article, doubt))
            times_open[tag] += 1
    read(page[at:])
    _settle(doubtful)
    for b in [*found, block]:
        shown = [(text, linked) for text, doubt, linked in b.parts if not doubtful[doubt].left_out]
        b.link_chars = sum(len(text) for text, linked in shown if linked)
        b.text = " ".join(html.unescape("".join(text for text, _ in shown)).split())
    return [b for b in [*found, block] if b.text]


def _is_long(block: Block) -> bool:
    return len(block.text) >= SHORT_CHARS and block.link_chars <= MOST_LINK_SHARE * len(block.text)


def _has_common_words(block: Block) -> bool:
    words = block.text.lower().split()
    return sum(word in COMMON_WORDS for word in words) >= TEXT_COMMON_SHARE * len(words)


def judge(found: list[Block]) -> list[bool | None]:
    """Whether each of the blocks of a page is text, as far as the block alone can tell.

    Common words are known for a few languages only. On a page where no long block has
    enough of them, length alone tells.
    """
    common = [_is_long(block) and _has_common_words(block) for block in found]
    labels: list[bool | None] = []
    for block, has_common in zip(found, common):
        if block.link_chars > MOST_LINK_SHARE * len(block.text):
            labels.append(False)
        elif len(block.text) < SHORT_CHARS:
            labels.append(False if "©" in block.text and not block.in_article else None)
        else:
            labels.append(True if has_common or not any(common) else None)
    return labels


def main_text(page: str) -> str:
    """The text blocks of ``page``, joined by empty lines.

    If the page marks an article, only blocks in it count. A block as near to text as to
    boilerplate is text, and so are all ambiguous blocks of a page with no decided one.
    """
    found = blocks(page)
    if any(b.in_article for b in found):
        found = [b for b in found if b.in_article]
    first = judge(found)
    near: list[list[float]] = []  # distances to text and to boilerplate, before and after each block
    for order in (range(len(first)), range(len(first) - 1, -1, -1)):
        last = {True: float("-inf"), False: float("-inf")}
        steps = [[0.0, 0.0] for _ in first]
        for step, i in enumerate(order):
            if first[i] is not None:
                last[first[i]] = step
            steps[i] = [step - last[True], step - last[False]]
        near.append(steps)
    kept = [
        b.text
        for i, (b, label) in enumerate(zip(found, first))
        if (label if label is not None else min(near[0][i][0], near[1][i][0]) <= min(near[0][i][1], near[1][i][1]))
    ]
    return "\n\n".join(kept)


def extract_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text (empty if there is none) and n_chars.

    A null html counts as an empty page.
    """

    def extract(texts: list[bytes]) -> dict[str, list]:
        made = [main_text(t.decode("utf-8", "replace")) for t in texts]
        return {"text": made, "n_chars": list(map(len, made))}

    rows = pages.select("page_id", "url", pages["html"].alias("text"))
    return map_texts(rows, extract, "text string, n_chars long", ("page_id", "url"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every one of the ``pages`` of ``folder``."""
    return extract_texts(read_table(spark, folder, "pages"))
