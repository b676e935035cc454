"""Main text of HTML pages by two passes of block rules.

A page is cut into blocks at block-level tags.  The first pass decides what it can: blocks in
menus, footers, forms, adverts and the like are boilerplate, as are blocks made of links; long
blocks with many stop words are text, and in a page whose language has none that are known, long
blocks of sentences.  In the second pass every short or doubtful block takes
the label of the nearest decided blocks around it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityframe.llm.tables import read_table
from cityframe.llm.text import text_slices

#: Frequent words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""a an and are as at be but by for from had has have he her his i in is it its not of on or that the
they this to was were which will with you
aber als auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nicht sich sie sind
so und von war wie wird zu zum
au aux avec ce ces cette dans de du elle en est et il la le les leur mais ne nous ont ou par pas pour plus qui que
sa se son sur un une vous
al como con del el ella era fue ha las lo los más no para pero por si sin su sus y ya
che di e gli della non o per più sono una
ao com da do em foi mas na os seu uma
dat een het maar met niet op te van voor zijn""".split())

#: Elements whose content is never shown as text.
_HIDDEN = "script|style|noscript|template|svg|iframe|object|textarea|select|head|canvas|video|audio|annotation-xml|annotation"
_TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|<({_HIDDEN})\b[^>]*+>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][a-z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-z][^>]*+>|<[!?/][^>]*+>""", re.I | re.S | re.X)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|style)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|\b(hidden)\b(?!\s*=)""", re.I)

BLOCK_TAGS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table
tbody td tfoot th thead tr ul""".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form button dialog menu fieldset".split())
ARTICLE_TAGS = frozenset(("article", "main"))
#: Words in a class, id or role that mark boilerplate.
BOILERPLATE_NAMES = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies copyright disqus footer gdpr login menu modal nav navbar navigation newsletter notice
notices pagination popup promo promotion related replies reply search share sharing sidebar signup social sponsor sponsored
subscribe toolbar widget widgets""".split())
#: First words of a name that says something about the layout around an element, like ``has-sidebar``.
LAYOUT_WORDS = frozenset("has no with without not hide show".split())
#: Names of elements that hold the text of a page, whatever else their other names say about its layout.
CONTENT_NAMES = frozenset("article body content entry main page post story text".split())

#: Words of a block that is long enough to be decided by its stop words.
LONG_WORDS = 15
STOP_SHARE = 0.15
LINK_SHARE = 0.5
#: Letters of scripts that set no spaces between words; two count as a word.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
#: Ends of sentences.  Thai and Lao have none, so their letters count.
_SENTENCE = re.compile("[.!?\u2026\u3002\uff01\uff1f\u0964\u061f\u06d4\u1362\u104b\u17d4\u0e00-\u0eff]")


class _Block:
    """A block of text; ``good`` is None while it is undecided.

    ``words`` and ``stops`` count the words and stop words of long blocks that are no boilerplate.
    """

    __slots__ = ("text", "article", "good", "words", "stops")

    def __init__(self, text: str, linked: int, article: int, boilerplate: bool, heading: bool):
        self.text, self.article, self.words, self.stops = text, article, 0, 0
        words = text.lower().split(" ")
        size = len(words) if text.isascii() else max(len(words), len(_UNSPACED.findall(text)) // 2)
        if boilerplate or linked > LINK_SHARE * len(text):
            self.good = False
        elif heading or size < LONG_WORDS:
            self.good = None
        else:
            stops = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words)
            self.words, self.stops = size, stops
            self.good = True if stops >= STOP_SHARE * size else None


def blocks(page: str) -> list[_Block]:
    """Blocks with text of a page, after the first pass."""
    found, texts, linked, in_link = [], [], 0, False
    stack = []  # open block elements: tag, in which article, whether in boilerplate
    articles, at = 0, 0

    def end_block():
        nonlocal texts, linked
        text = " ".join("".join(texts).split())
        if text:
            tag, article, boilerplate = stack[-1] if stack else ("", 0, False)
            found.append(_Block(text, linked, article, boilerplate, tag[:1] == "h" and tag[1:].isdigit()))
        texts, linked = [], 0

    for token in _TOKEN.finditer(page):
        text = page[at:token.start()]
        at = token.end()
        if text:
            texts.append(html.unescape(text) if "&" in text else text)
            linked += len(text) if in_link else 0
        tag = (token[3] or "").lower()
        if tag == "a":
            in_link = not token[2]
        elif tag == "br":
            texts.append(" ")
        if tag not in BLOCK_TAGS:
            continue
        end_block()
        if token[2]:
            if any(tag == s[0] for s in stack):
                while stack.pop()[0] != tag:
                    pass
                in_link = False
            continue
        if stack and (stack[-1][0] == "p" or tag == "li" == stack[-1][0]):
            stack.pop()  # these end where the next one begins
        if tag == "hr":
            continue
        _, article, boilerplate = stack[-1] if stack else ("", 0, False)
        if tag in ARTICLE_TAGS and not boilerplate:
            articles += 1
            article = articles
        stack.append((tag, article, boilerplate or _is_boilerplate(tag, token[4] or "", article)))
    texts.append(html.unescape(page[at:]))
    end_block()
    return found


def _is_boilerplate(tag: str, attributes: str, article: int) -> bool:
    if tag in BOILERPLATE_TAGS or tag == "header" and not article:
        return True
    for name, *values, hidden in _ATTRIBUTE.findall(attributes) if attributes.strip() else ():
        value = "".join(values).lower()
        if hidden or name.lower() == "style" and re.search(r"display\s*:\s*none", value):
            return True
        if name.lower() != "style" and tag not in ("body", "html") and _names_boilerplate(value.split(), article):
            return True
    return False


def _names_boilerplate(names: list[str], article: int) -> bool:
    """Whether the names of an element, like ``post sidebar-left``, mark it as boilerplate."""
    unwanted = BOILERPLATE_NAMES if article else BOILERPLATE_NAMES | {"header"}
    if not unwanted.isdisjoint(names):
        return True
    parts = [re.split("[^a-z]+", name) for name in names] if CONTENT_NAMES.isdisjoint(names) else ()
    return any(part[0] not in LAYOUT_WORDS and not unwanted.isdisjoint(part) for part in parts)


def _main_region(found: list[_Block]) -> list[_Block]:
    """The blocks inside articles or those outside, whichever have more words in long blocks; articles if neither has."""
    words = [sum(b.words for b in found if b.good is not False and bool(b.article) == inside) for inside in (True, False)]
    return [b for b in found if bool(b.article) == (words[0] >= words[1])]


def main_text(page: str) -> str:
    """The text blocks of a page's article, joined by line feeds."""
    found = blocks(page)
    if any(b.article for b in found):  # an article and what stands beside it don't belong together
        found = _main_region(found)
    in_article = any(b.article for b in found)
    if not in_article and sum(b.stops for b in found) < STOP_SHARE * sum(b.words for b in found):  # a language without known stop words
        for block in found:
            if block.words and _SENTENCE.search(block.text):
                block.good = True
    decided = [i for i, b in enumerate(found) if b.good is not None]
    before, nearest = None, iter([*decided, None])
    after, keep = next(nearest), []
    for i, block in enumerate(found):
        if i == after:
            before, after = i, next(nearest)
            good = block.good
        else:
            # Boilerplate inside an article says nothing about the blocks around it.
            near = [j for j in (before, after) if j is not None and (found[j].good or not block.article)]
            closest = min((abs(i - j) for j in near), default=0)
            good = any(found[j].good for j in near if abs(i - j) == closest) if near else bool(block.article)
        if good:
            keep.append(block.text)
    return "\n".join(keep)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "html"):
        texts = [main_text(page or "") for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         names=["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of ``pages`` (``page_id``, ``url``, ``html``); other columns are ignored.

    Returns one row per input row: ``page_id``, ``url``, ``text`` and ``n_chars``.  A null or empty
    page and a page without main text have an empty text.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_extract, "page_id long, url string, text string").withColumn(
        "n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the ``pages`` table."""
    return extract_text(read_table(spark, folder, "pages"))
