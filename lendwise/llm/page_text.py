"""Main text of web pages by minimum cut.

A page is a row of text blocks.  A classifier's evidence on each block ties it
to "content" or to "boilerplate", and neighbours on the page and under one
parent element are tied to each other.  The cheapest cut between the two sides
labels all blocks together.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OPENING = re.compile(r"<!--|<(/?)([a-zA-Z][a-zA-Z0-9-]*)|<[!?/]")
#: The rest of a tag.  A quote opens a value only after an equals sign.
_TAG_REST = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>""")
_NAMED = re.compile(r"""(?<![\w-])(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
#: Elements whose content is never text of the page.  Without an end tag, the first four take all that follows.
UNREAD = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in "script style textarea title noscript template svg select iframe object".split()}
TO_THE_END = frozenset("script style textarea title".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a further one of their kind ends.
SELF_ENDING = frozenset("p li option".split())
#: Elements whose id is where a link points to, not a role.
TEXT_ELEMENTS = frozenset("p li h1 h2 h3 h4 h5 h6 blockquote pre figure td th dt dd a span".split())

NOT_CONTENT = -24.0
#: The most that elements around a block may say for it, which stays below what one says against it.
MOST_INHERITED = 14.0
#: Evidence for content (above zero) or boilerplate, by element.
ELEMENTS = {"article": 8.0, "main": 5.0} | dict.fromkeys("nav footer aside button dialog menu header head datalist option noscript template svg select iframe object".split(), NOT_CONTENT)
#: A form that holds one of these is wrapped around a whole page.
LANDMARKS = frozenset("article main nav header footer aside".split())
#: The same by words in an element's class, id or role.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer discussion footer header "
    "masthead menu nav navbar navigation newsletter notice notices pager pagination popup promo promotion related replies reply respond search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe tags toolbar widget".split()
)
#: Of these, words that also name subjects (related-work, social-science).  They count alone or among one another and COMPANIONS.
SUBJECTS = frozenset("banner comment consent cookie cookies copyright discussion menu navigation newsletter notice promotion related reply search share sharing social".split())
COMPANIONS = frozenset(
    "area articles bar block box buttons container content form icons inner items left links list main media news outer panel post posts primary "
    "reading right secondary section site stories story top wrap wrapper".split()
)
#: Of the boilerplate names, those of parts that may hold whole articles which are not the page's own.
OTHER_ARTICLES = frozenset("ad ads advert advertisement comment comments discussion promo promotion related replies reply respond sponsor sponsored".split())
#: A name says what its element is only before these words, and not if it ends in one of FEATURES.
QUALIFIERS = frozenset("category has hide no not show tag with without".split())
FEATURES = frozenset("closed disabled enabled layout open".split())
CONTENT_NAMES = {"article": 6.0, "articlebody": 6.0, "content": 3.0, "entry": 3.0, "main": 3.0, "post": 3.0, "story": 3.0}
NEXT_TO, SAME_PARENT = 1.0, 1.0
#: Characters from which a block without many links counts as running text.
RUNNING_TEXT = 100


@dataclass(slots=True)
class Block:
    evidence: float
    parent: int
    text: str
    linked: int  # characters inside links
    form: int = 0  # the form around it, if any


@dataclass(slots=True)
class _Element:
    name: str
    evidence: float
    holder: int  # number of the nearest element that is not inline, itself included
    wrapped: float = 0.0  # part of the evidence that an article or main inside it puts aside
    form: int = 0


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each whole page as ``text_col``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by one space.  A null or empty
    page, or one without content, gives the empty string.  An existing column
    of that name is replaced.
    """

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        return pa.array([main_text(source or "") for source in sources.to_pylist()], pa.string())

    return pages.withColumn(text_col, extract(F.col(html_col)))


def main_text(source: str) -> str:
    blocks = text_blocks(source)
    return " ".join(block.text for block, kept in zip(blocks, label_blocks(blocks), strict=True) if kept)


def text_blocks(source: str) -> list[Block]:
    """The page's blocks of text, each with what its elements say about it."""
    blocks: list[Block] = []
    stack = [_Element("", 0.0, 0)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    page_forms: set[int] = set()
    linked = count = 0

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append(Block(stack[-1].evidence, stack[-1].holder, text, linked, stack[-1].form))
            parts.clear()
        linked = 0

    for before, ending, name, attributes in _tags(source):
        if before:
            parts.append(before)
            linked += len(before) if opened["a"] else 0
        if not name:
            continue
        if name not in INLINE and name != "br":
            close()
        if name in VOID:
            parts.append(" " if name == "br" else "")
        elif ending:
            if opened[name]:
                while (last := stack.pop().name) != name:
                    opened[last] -= 1
                opened[name] -= 1
        else:
            if name in SELF_ENDING and stack[-1].name == name:
                opened[stack.pop().name] -= 1
            count += 1
            stack.append(_element(name, attributes, stack[-1], count))
            opened[name] += 1
            if name in LANDMARKS:
                page_forms.add(stack[-1].form)
    close()
    return _judge_forms(blocks, page_forms)


def _tags(source: str) -> Iterator[tuple[str, bool, str, str]]:
    """(text before it, is an end tag, name, attributes) of each tag, and at last
    the text that is left.  Comments, declarations and elements that hold no
    text of the page have no name.

    No part of a page is searched more than a few times, however malformed.
    """
    done = at = 0
    quoted = True  # a tag's end was found so far while heeding quotes
    endless: set[str] = set()
    while found := _OPENING.search(source, at):
        start, at = found.span()
        name, attributes = (found[2] or "").lower(), ""
        if found[0] == "<!--":
            end = source.find("-->", at)
            at = len(source) if end < 0 else end + 3
        else:
            rest = _TAG_REST.match(source, at) if name and quoted else None
            if rest:
                attributes, at = rest[1], rest.end()
            else:
                quoted = quoted and not name
                end = source.find(">", at)
                if end < 0:
                    break
                attributes, at = source[at:end], end + 1
        if name in UNREAD and not found[1] and name not in endless:
            closing = None if name == "svg" and attributes.endswith("/") else UNREAD[name].search(source, at)
            if closing:
                at = closing.start()
            elif name == "svg" and attributes.endswith("/"):
                name = ""
            elif name in TO_THE_END:
                at = len(source)
            else:
                endless.add(name)
        yield source[done:start], bool(found[1]), name, attributes
        done = at
    yield source[done:], False, "", ""


def _judge_forms(blocks: list[Block], page_forms: set[int]) -> list[Block]:
    """Forms are not content, unless one is wrapped around the page: it holds
    landmarks of a page, or several blocks of running text and most there are."""
    running = [block for block in blocks if len(block.text) >= RUNNING_TEXT and block.linked * 2 < len(block.text)]
    held = Counter(block.form for block in running)
    for block in blocks:
        around = block.form in page_forms or (held[block.form] > 1 and held[block.form] * 2 > len(running))
        if block.form and not around:
            block.evidence += NOT_CONTENT
    return blocks


def _element(name: str, attributes: str, parent: _Element, number: int) -> _Element:
    """The element with its own evidence and what it inherits.

    Names of the wrappers around an article or main element say little of it,
    so it starts anew there, and the blocks' own evidence decides.
    """
    own, wrapper = _evidence(name, attributes)
    inherited, wrapped = parent.evidence, parent.wrapped
    if wrapped and name in ("article", "main"):
        own, inherited, wrapped = min(own, 0.0), inherited - wrapped, 0.0
    form = parent.form or (number if name == "form" else 0)
    evidence = min(inherited + own, MOST_INHERITED)
    return _Element(name, evidence, parent.holder if name in INLINE else number, wrapped + (own if wrapper else 0.0), form)


def _evidence(name: str, attributes: str) -> tuple[float, bool]:
    """An element's own evidence, and whether it could still wrap the main text."""
    found = ELEMENTS.get(name, 0.0)
    if attributes and name not in ("html", "body", "form"):
        for kind, value in _NAMED.findall(attributes):
            if name in TEXT_ELEMENTS and kind.lower() == "id":
                continue
            words = _own_words(value)
            if not BOILERPLATE_NAMES.isdisjoint(words):
                return min(found, NOT_CONTENT), found >= 0 and OTHER_ARTICLES.isdisjoint(words)
            found += max((CONTENT_NAMES.get(word, 0.0) for word in words), default=0.0)
    return found, False


def _own_words(value: str) -> list[str]:
    """Words of the names that say what an element is, not what it has or is
    about: none of has-sidebar, share-enabled, social-science or what follows a
    double hyphen."""
    words: list[str] = []
    for name in value.lower().split():
        own = _WORD.findall(name.split("--")[0])
        if own and own[-1] not in FEATURES:
            own = list(takewhile(lambda word: word not in QUALIFIERS, own))
            subject = any(word not in BOILERPLATE_NAMES and word not in COMPANIONS for word in own)
            words += [word for word in own if not (subject and word in SUBJECTS)]
    return words


def label_blocks(blocks: list[Block]) -> list[bool]:
    """Which blocks are content, by minimum cut."""
    costs, ties, last = [], [], {}
    for i, block in enumerate(blocks):
        length = len(block.text)
        share = min(block.linked / length, 1.0)
        costs.append(block.evidence - 1.5 + min(length, 200) / 50 - 6 * share)
        if i:
            ties.append((i - 1, i, NEXT_TO))
        if (sibling := last.get(block.parent)) is not None:
            ties.append((sibling, i, SAME_PARENT))
        last[block.parent] = i
    return minimum_cut(costs, ties)


def minimum_cut(costs: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """The cheapest labelling: ``costs[i]`` is paid for labelling i false (or
    its negative for true), a tie's weight when its two ends differ.

    A node whose own cost outweighs its open ties is settled at once and
    passes its ties on as costs; augmenting paths solve what is left.
    """
    costs, near = list(costs), [{} for _ in costs]
    for a, b, weight in ties:
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + weight
    label: list[bool | None] = [None] * len(costs)
    queue = deque(range(len(costs)))
    while queue:
        i = queue.popleft()
        if label[i] is None and abs(costs[i]) >= sum(near[i].values()):
            label[i] = costs[i] > 0
            for j, weight in near[i].items():
                costs[j] += weight if label[i] else -weight
                del near[j][i]
                queue.append(j)
            near[i] = {}
    left = [i for i, own in enumerate(label) if own is None]
    if left:
        reached = _reached_after_flow(left, costs, near)
        for i in left:
            label[i] = i in reached
    return [bool(own) for own in label]


def _reached_after_flow(nodes: list[int], costs: list[float], near: list[dict[int, float]]) -> set[int]:
    """The source's side once no path from source to sink has room."""
    source, sink = -1, -2
    room: dict[int, dict[int, float]] = {i: dict(near[i]) for i in nodes} | {source: {}, sink: {}}
    for i in nodes:
        room[source][i], room[i][source] = max(costs[i], 0.0), 0.0
        room[i][sink], room[sink][i] = max(-costs[i], 0.0), 0.0
    while True:
        came = {source: source}
        queue = deque([source])
        while queue and sink not in came:
            at = queue.popleft()
            for to, free in room[at].items():
                if free > 1e-9 and to not in came:
                    came[to] = at
                    queue.append(to)
        if sink not in came:
            return set(came) - {source}
        path, at = [], sink
        while at != source:
            path.append((came[at], at))
            at = came[at]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow
