"""The main text of web pages by two passes of rules over their blocks.

The first pass labels each block by where it stands and by its density of stop words, its
length and the share of its text in links. Stop words do not count on pages in a language
whose stop words are not known. Short blocks say too little for that. The second
pass gives each of them the label of the nearest decided block in the same part of the page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.llm.common import batch_of

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they
this to was we were which will with you
au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour que
qui sa se ses son sur un une vous
als am auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im ist mit nach nicht
noch oder sich sie sind so über um und von vor war wie wird zu zum zur
al como con del el ella ellos era esta este fue ha las lo los más muy no para pero por sin su sus también una y ya
""".split())

# Elements that end a block of text where they begin and end.
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
tr ul
""".split())
# Elements whose content is never text of the page. Tags inside the raw ones are no tags; without
# an end tag they go on to the end of the page. The others then end where the next block begins or ends.
RAW = "script|style|title|textarea"
HIDDEN = "noscript|template|svg|math|select|button|iframe|object|canvas|audio|video"
# Elements that hold something beside the article.
ASIDE = frozenset("nav footer aside menu dialog fieldset".split())
# Words in class, id or role that mark such elements.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|overlay|newsletter"
    r"|subscri\w*|comments?|disqus|replies|sidebar|side|widget|related|recommend\w*|share|sharing|social|nav\w*|menu"
    r"|breadcrumbs?|pagination|footer|header|masthead|login|signup|search|complementary|contentinfo)(?:$|[\s_-])", re.I)

ATTRIBUTES = r"""(?![\w:-])(?:[^>"']|"[^"]*"|'[^']*')*"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    rf"|<(?P<raw>{RAW}){ATTRIBUTES}(?:(?<=/)>|>.*?(?:</(?P=raw)\s*>|\Z))"
    rf"|<(?P<hidden>{HIDDEN}){ATTRIBUTES}(?:(?<=/)>"
    r"|>[^<]*+(?:<(?!/?(?P=hidden)(?![\w:-]))[^<]*+)*+</(?P=hidden)\s*>"
    rf"|>[^<]*+(?:<(?!/?(?:{'|'.join(sorted(BLOCKS))})(?![\w:-])|(?P=hidden)(?![\w:-]))[^<]*+)*+)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.S | re.I)
# Names of wrappers that say how the page is laid out, such as has-sidebar or content-sidebar-wrap.
LAYOUT_NAMES = re.compile(
    r"(?<!\S)(?:(?:has|have|with|no|without)[_-]\S+"
    r"|(?:content|main|page)[_-](?:\S+[_-])?sidebar[_-](?:wrap\w*|layout|container)|content[_-]sidebar|sidebar[_-]content[_-]wrap\w*|comments?[_-](?:open|closed|enabled|disabled))(?!\S)", re.I)
# Elements and names whose <article> elements are comments or teasers, not the page's article.
TEASERS = frozenset("nav footer aside menu".split())
TEASER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|comments?|disqus|replies|sidebar|side|widget|related|recommend\w*"
    r"|nav\w*|menu|footer|complementary|contentinfo)(?:$|[\s_-])", re.I)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

SHORT = 70          # characters under which a block is decided by its neighbours
MOST_LINKS = 0.4    # share of characters in links from which a block is no text
FEW_STOPS = 0.08    # share of stop words under which a longer block is not running text


class Block(NamedTuple):
    text: str
    links: int        # characters inside links
    aside: bool       # inside an element that stands beside the article
    article: bool     # inside the element that holds the article
    form: int = 0     # number of the form around it, 0 without one


def blocks(page: str) -> list[Block]:
    """The page's blocks of text in page order, references decoded and white space collapsed.

    What stands in a form is beside the article, unless that form is wrapped around the whole page.
    """
    found: list[Block] = []
    parts: list[str] = []
    links: list[str] = []
    # Open elements: name, aside, article, form, and whether an <article> in it is a comment or teaser.
    stack: list[tuple[str, bool, bool, int, bool]] = []
    linked, forms = False, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            state = stack[-1] if stack else ("", False, False, 0, False)
            found.append(Block(text, len(" ".join(html.unescape(" ".join(links)).split())), *state[1:4]))
        parts.clear()
        links.clear()

    def text(piece: str) -> None:
        parts.append(piece)
        if linked:
            links.append(piece)

    at = 0
    for token in TOKEN.finditer(page):
        text(page[at:token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if name in ("a", "br", "img"):
            linked = not token["end"] if name == "a" else linked
            parts.append(" " if name != "a" else "")
        if name not in BLOCKS:
            continue
        close()
        if token["end"]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name != "hr":
            while stack and stack[-1][0] == "p" or name in ("li", "td", "tr") and stack and stack[-1][0] == name:
                stack.pop()  # elements that the next one ends
            _, aside, article, form, teasers = stack[-1] if stack else ("", False, False, 0, False)
            main = name in ("article", "main")
            if name == "main" or name == "article" and not teasers:
                aside, form, teasers = False, 0, False  # outer marks are about the layout
            marks = " ".join(filter(None, (v for m in MARKS.findall(token["attributes"]) for v in m)))
            marks = "" if main or name in ("html", "body") else LAYOUT_NAMES.sub("", marks)
            if name == "form":
                forms += 1
                form = form or forms
            stack.append((name, aside or bool(ASIDE_NAMES.search(marks)) or name in ASIDE or name == "header" and not article,
                          article or main, form, teasers or name in TEASERS or bool(TEASER_NAMES.search(marks))))
    text(page[at:])
    close()
    around = {b.form for b in found if not b.aside}
    return found if len(around) == 1 else [b._replace(aside=b.aside or b.form > 0) for b in found]


def main_text(page: str) -> str:
    """Blocks of the article joined by line breaks; empty if the page has none."""
    parts = blocks(page)
    if any(b.article and not b.aside for b in parts):
        parts = [b for b in parts if b.article]
    labels: list[bool | None] = []
    other: list[int] = []  # longer blocks with few stop words
    for i, b in enumerate(parts):
        words = b.text.lower().split()
        stops = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)
        if b.aside or b.links > MOST_LINKS * len(b.text):
            labels.append(False)
        elif len(b.text) < SHORT:
            labels.append(None)
        elif stops >= FEW_STOPS:
            labels.append(True)
        else:
            labels.append(None if b.article else False)
            other.append(i)
    # Where most of the longer text has few stop words, the page is in a language that they do not cover.
    if sum(len(parts[i].text) for i in other) > sum(len(b.text) for b, label in zip(parts, labels) if label):
        for i in other:
            labels[i] = True
    # What stands beside the article says nothing about short blocks inside it.
    decided = [x is not None and not (b.article and not x) for b, x in zip(parts, labels)]

    def nearest(order: range) -> dict[int, tuple[int, bool]]:
        """For each short block, the distance and label of the last decided block before it in ``order``."""
        found, last = {}, None
        for i in order:
            if decided[i]:
                last = i
            elif labels[i] is None and last is not None:
                found[i] = abs(i - last), bool(labels[last])
        return found

    before, after = nearest(range(len(parts))), nearest(range(len(parts) - 1, -1, -1))
    kept = []
    for i, (b, label) in enumerate(zip(parts, labels)):
        if label is None:
            near = [x[i] for x in (before, after) if i in x]
            label = any(text for distance, text in near if distance == min(near)[0]) if near else b.article
        if label:
            kept.append(b.text)
    return "\n".join(kept)


def extracted_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    html_col: str = "html") -> DataFrame:
    """``(id, url, text, n_chars)`` of every page.

    A null or empty page has an empty text, as has one without an article. Nothing is cut from
    long pages. Repeated rows all appear; other columns are not read.
    """
    schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p or "") for p in batch.column(2).to_pylist()]
            yield batch_of(schema, batch.column(0), batch.column(1), texts, map(len, texts))

    return (pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                         F.col(html_col).alias("html"))
            .mapInArrow(scan, "id long, url string, text string, n_chars long"))
