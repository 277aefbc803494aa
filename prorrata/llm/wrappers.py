"""Main text of web pages, by wrappers learned from the pages of a host.

Pages of one host share a template. A page's elements and texts are read as a nested
stream; streams are aligned one after the other, and where they differ, the element
becomes optional, a run of like elements becomes a repeated group, and a text becomes a
slot. What remains is a wrapper: a regular expression without alternatives that all pages
of the host match. It tells which slots hold the article.

A wrapper is written as a nested list of items `[label, repeated, optional, content]`.
The content is a list of items or, for the label `#`, a text that several pages share,
`[text, page]` for one seen on a single page so far, or None for a slot. Copies count as one page.
Texts of links that repeat are kept together, so that a menu is known by its entries.
The label `()` stands for a group of several neighbouring elements.
"""

from __future__ import annotations

import html as entities
import json
import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import reduce
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style template noscript textarea title iframe svg select".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub "
                   "sup time tt u var".split())
#: A start tag of one of the second closes an open one of the first.
CLOSED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
#: Elements, and words in a class or id, that hold anything but the article.
ASIDE_TAGS = frozenset("head nav header footer aside form button menu dialog".split())
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                        "disqus footer form header masthead menu nav navbar navigation newsletter notice notices popup promo "
                        "related replies respond share sharing sidebar social sponsor sponsored subscribe widget".split())
#: Of these words, those for elements that have article elements of their own, such as comments.
OWN_ARTICLES = frozenset("comment comments disqus promo related replies respond sponsored widget".split())
ARTICLE = ("article", "main")
#: Elements of running text, whose links are no menu.
PROSE = frozenset("p blockquote h1 h2 h3 h4 h5 h6 td th figcaption".split())
#: Neighbouring elements that may repeat together, at most.
LONGEST_GROUP = 4
#: Characters of a menu's entries that a wrapper keeps; longer ones are kept as a digest.
LONGEST_MENU = 200

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|([^<]+|<)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


def _label(tag: str, attributes: str) -> str:
    """The tag's name, with a mark if its class, id or role says that it stands beside the article,
    and two if article elements in it are not the page's."""
    if not attributes or tag in ("body", "html", *ARTICLE):
        return tag
    words = {w for name in _NAMES.findall(attributes) for w in re.findall("[a-z]+", name.lower())}
    return tag + "!" * (bool(words & ASIDE_WORDS) + bool(words & OWN_ARTICLES))


def read_page(page: str | None) -> Iterator[tuple[str, str | None]]:
    """The page as a stream of `(label, None)` where an element starts, `("/", None)` where it ends
    and `("#", text)` for text. Every element that starts also ends; raw elements are left out."""
    stack: list[str] = []
    skip = None
    for token in _TOKEN.finditer(page or ""):
        closing, name, attributes, text = token.groups()
        if skip:
            skip = None if closing and name.lower() == skip else skip
        elif text:
            yield "#", entities.unescape(text)
        elif name:
            tag = name.lower()
            if closing:
                if tag in stack:
                    while stack.pop() != tag:
                        yield "/", None
                    yield "/", None
            elif tag in RAW:
                skip = None if attributes.endswith("/") else tag
            elif tag in VOID:
                yield "#", " "
            else:
                for open_tag, closers in CLOSED_BY.items():
                    if open_tag in stack and (tag in closers if closers else tag not in INLINE):
                        while stack.pop() != open_tag:
                            yield "/", None
                        yield "/", None
                        break
                stack.append(tag)
                yield _label(tag, attributes), None
    for _ in stack:
        yield "/", None


def page_wrapper(page: str | None) -> list:
    """The wrapper that one page makes: its elements, with like neighbours folded into groups."""
    levels: list[list] = [[]]
    stream = [(label, " ".join(text.split()) if text else text) for label, text in read_page(page)]
    texts = "\n".join(text for _, text in stream if text)
    number = int.from_bytes(blake2b(texts.encode("utf-8", "replace"), digest_size=6).digest())
    for label, text in stream:
        if label == "/":
            content = fold(levels.pop())
            levels[-1][-1][3] = content
        elif label == "#":
            if text:
                levels[-1].append(["#", False, False, [text, number]])
        else:
            levels[-1].append([label, False, False, []])
            levels.append([])
    return fold(levels[0])


def _merge_text(a: str | list | None, b: str | list | None) -> str | list | None:
    if a == b:
        return a
    text, other = (x[0] if isinstance(x, list) else x for x in (a, b))
    return text if text == other else None


def _join_text(a: str | list | None, b: str | list | None) -> str | list | None:
    """The texts of two neighbouring links as one, if both are from the same page or from several."""
    if a is None or b is None or isinstance(a, str) != isinstance(b, str) or isinstance(a, list) and a[1] != b[1]:
        return None
    text = "\n".join(x if isinstance(x, str) else x[0] for x in (a, b))
    if len(text) > LONGEST_MENU:
        text = blake2b(text.encode("utf-8", "replace"), digest_size=12).hexdigest()
    return text if isinstance(a, str) else [text, a[1]]


def _merge_item(a: list, b: list, neighbours: bool = False, linked: bool = False) -> list:
    """The item that matches both, which stand side by side or at one place of two pages."""
    linked = linked or a[0] == "a"
    if a[0] != "#":
        content = align(a[3], b[3], neighbours, linked)
    else:
        content = (_join_text if neighbours and linked else _merge_text)(a[3], b[3])
    return [a[0], a[1] or b[1], a[2] or b[2], content]


def fold(items: list) -> list:
    """Fold runs of neighbours with the same labels into one repeated element or group."""
    items = list(items)
    for length in range(1, LONGEST_GROUP + 1):
        i = 0
        while i + 2 * length <= len(items):
            first, second = items[i:i + length], items[i + length:i + 2 * length]
            if [x[0] for x in first] == [x[0] for x in second]:
                merged = [_merge_item(x, y, True) for x, y in zip(first, second)]
                if length == 1:
                    merged[0][1] = True
                    items[i:i + 2] = merged
                else:
                    group = ["()", True, False, merged]
                    end = i + 2 * length
                    while [x[0] for x in items[end:end + length]] == [x[0] for x in merged]:
                        group[3] = merged = [_merge_item(x, y, True) for x, y in zip(merged, items[end:end + length])]
                        end += length
                    items[i:end] = [group]
            else:
                i += 1
    return items


def align(a: list, b: list, neighbours: bool = False, linked: bool = False) -> list:
    """The wrapper of all that either wrapper matches: what only one of them has becomes optional."""
    if a == b:
        return a
    labels, others = [x[0] for x in a], [x[0] for x in b]
    if labels == others:
        return fold([_merge_item(x, y, neighbours, linked) for x, y in zip(a, b)])
    merged: list = []
    matcher = SequenceMatcher(None, labels, others, autojunk=False)
    for kind, a1, a2, b1, b2 in matcher.get_opcodes():
        if kind == "equal":
            merged += [_merge_item(x, y, neighbours, linked) for x, y in zip(a[a1:a2], b[b1:b2])]
        else:
            merged += [[x[0], x[1], True, x[3]] for x in a[a1:a2] + b[b1:b2]]
    return fold(merged)


def _leaves(items: list, linked: bool = False, repeated: bool = False) -> Iterator[tuple[str | list | None, bool, bool]]:
    """The texts below, and whether each stands in a link and in a repeated group."""
    for label, more, _, content in items:
        if label == "#":
            yield content, linked, repeated or more
        else:
            yield from _leaves(content, linked or label == "a", repeated or more)


def _is_menu(content: list) -> bool:
    """Whether an element holds several links, the same on several pages, and no other words."""
    links = 0
    for text, linked, repeated in _leaves(content):
        if not isinstance(text, str) or not linked and any(map(str.isalnum, text)):
            return False
        links += linked * (1 + repeated)
    return links > 1


def _is_running_text(label: str, content: list) -> bool:
    """Whether an element holds running text that changes; then what does not change belongs to it as well."""
    return label in PROSE and any(not linked and not isinstance(text, str) for text, linked, _ in _leaves(content))


def _holds_article(label: str, content: list, wanted: Sequence[str] = ARTICLE) -> bool:
    """Whether the page's article is in an element that seems to stand beside it, as in a layout named for its sidebar."""
    if label.endswith("!!") or label in ASIDE_TAGS and label != "form":
        wanted = ("main",)
    return any(x[0] in wanted or x[0] != "#" and _holds_article(x[0], x[3], wanted) for x in content)


def text_slots(wrapper: list) -> tuple[list[str], list[str]]:
    """Paths of the elements whose text belongs to the article, and of those to fall back on.

    The first are below an article or main element, but for menus that the host's pages repeat there; the
    second are all others with text that changes from page to page or stands on one page only. Neither is below an
    element that stands beside the article; of one that holds the article, only the article counts.
    """
    article: set[str] = set()
    other: set[str] = set()

    def walk(items: list, path: str, inside: bool, beside: bool, running: bool = False) -> None:
        for label, _, _, content in items:
            if label == "#":
                if inside:
                    article.add(path)
                elif not beside and (running or not isinstance(content, str)):
                    other.add(path)
            elif label == "()":
                walk(content, path, inside, beside, running)
            elif label.endswith("!") or label in ASIDE_TAGS:
                if _holds_article(label, content):
                    walk(content, f"{path}>{label}", False, True)
            elif running or not inside or label in INLINE | PROSE or not _is_menu(content):
                walk(content, f"{path}>{label}", inside or label in ARTICLE, beside, running or _is_running_text(label, content))

    walk(wrapper, "", False, False)
    return sorted(article), sorted(other)


def main_text(page: str | None, article: set[str], other: set[str]) -> str:
    """The text in the given slots, one line for each block, white space made single blanks."""
    found: dict[bool, list[str]] = {True: [""], False: [""]}
    path = [""]
    for label, text in read_page(page):
        if label == "#":
            for wanted, slots in ((True, article), (False, other)):
                if path[-1] in slots:
                    found[wanted][-1] += text
            continue
        changed = path.pop().rpartition(">")[2] if label == "/" else label
        if label != "/":
            path.append(f"{path[-1]}>{label}")
        if changed.rstrip("!") not in INLINE:
            for blocks in found.values():
                blocks.append("")
    lines = ([" ".join(b.split()) for b in found[wanted]] for wanted in (True, False))
    first, second = ("\n".join(filter(None, x)) for x in lines)
    return first or second


def learn_wrappers(pages: DataFrame, fan_in: int = 64) -> DataFrame:
    """One wrapper per host, as JSON, from the columns `host` (null counts as empty) and `html` of all pages.

    Every task aligns the pages that it reads, host by host; equal results are merged, and
    the rest are aligned in as many rounds as it takes for one task to get about `fan_in` of them,
    however many pages a host has. An empty table gives no wrappers.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[str, list] = {}
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"]):
                wrapper = page_wrapper(page)
                wrappers[host] = align(wrappers[host], wrapper) if host in wrappers else wrapper
        yield pd.DataFrame({"host": list(wrappers), "wrapper": list(map(json.dumps, wrappers.values()))}, dtype=object)

    def join(group: pd.DataFrame) -> pd.DataFrame:
        merged = reduce(align, map(json.loads, sorted(group["wrapper"])))
        return pd.DataFrame({"host": group["host"].iloc[:1], "wrapper": [json.dumps(merged)]})

    schema = "host string, wrapper string"
    found = pages.select(F.coalesce("host", F.lit("")).alias("host"), "html").mapInPandas(read, schema).distinct()
    rounds = 1
    while fan_in ** rounds < pages.rdd.getNumPartitions():
        rounds += 1
    for left in range(rounds - 1, -1, -1):
        share = F.pmod(F.xxhash64("wrapper"), F.lit(fan_in ** left)).alias("share")
        found = found.groupBy("host", share).applyInPandas(join, schema)
    return found


def extract_main_text(pages: DataFrame, wrappers: DataFrame, keys: Sequence[str] = ("page_id",)) -> DataFrame:
    """The article of each page: the key columns and `text`.

    `pages` has the keys, `host` and `html`, `wrappers` the result of `learn_wrappers`. Menus,
    headers, footers, sidebars, notices, adverts, forms and comments are left out and
    character references decoded. A null or empty page, and one without text, gives an empty text.
    Repeated rows give repeated results, an empty table none.
    """
    @F.pandas_udf("article array<string>, other array<string>")
    def slots(found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_slots(json.loads(w)) for w in found], columns=["article", "other"])

    @F.pandas_udf("string")
    def extract(html: pd.Series, article: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([main_text(*row) for row in zip(html, map(set, article), map(set, other))], dtype=object)

    chosen = wrappers.select("host", slots("wrapper").alias("slots")).select("host", "slots.*")
    known = pages.select(*keys, F.coalesce("host", F.lit("")).alias("host"), "html")
    return known.join(chosen, "host").select(*keys, extract("html", "article", "other").alias("text"))
