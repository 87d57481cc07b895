"""Web pages as trees of blocks, tolerant of broken markup."""

from __future__ import annotations

import html
import re
from collections.abc import Iterable
from dataclasses import dataclass, field

#: Elements that flow inside a line of text; they neither start nor end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
#: Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page.
SILENT = frozenset("script style template noscript svg iframe object textarea select title".split())
#: Opening one of these ends an open element of the same row.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}, {"thead", "tbody", "tfoot"}]

_START = re.compile("<(?:(!--)|[!?]|(/?)([a-zA-Z][^\\s/>]*)|/)")
_TAG_EVENT = re.compile("[\"'>]")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


@dataclass
class Node:
    """A block element, or a run of text (``tag`` is ``#text``) with what part of it is links."""

    tag: str
    parent: int
    names: tuple[str, ...] = ()
    text: str = ""
    linked: int = 0
    children: list[int] = field(default_factory=list)


class _TagEnds:
    """Finds where tags end. A ``>`` inside quotes does not end one, unless the quotes are never closed.

    Places from which the end of the page was reached in vain are kept, so a page
    full of stray quotes is still read in linear time.
    """

    def __init__(self, page: str):
        self.page, self.last, self._hopeless = page, page.rfind(">"), set()

    def after(self, at: int) -> int:
        """Place of the ``>`` that ends the tag around ``at``, or -1."""
        if at > self.last:
            return -1
        event, seen = _TAG_EVENT.search(self.page, at), []
        while event and event[0] != ">" and event.start() not in self._hopeless:
            seen.append(event.start())
            closed = self.page.find(event[0], event.end())
            event = _TAG_EVENT.search(self.page, closed + 1) if closed >= 0 else None
        if event and event[0] == ">":
            return event.start()
        self._hopeless.update(seen)
        return self.page.find(">", at)


class _Builder:
    def __init__(self) -> None:
        self.nodes = [Node("#page", -1)]
        self._open, self._parts, self._linked, self._links = [0], [], 0, 0
        self._places: dict[str, list[int]] = {}  # of the open elements, by tag

    def _add(self, node: Node) -> int:
        self.nodes.append(node)
        self.nodes[node.parent].children.append(len(self.nodes) - 1)
        return len(self.nodes) - 1

    def text(self, raw: str) -> None:
        if raw:
            self._parts.append(raw)
            if self._links:
                self._linked += len(raw)

    def flush(self) -> None:
        """End the current run of text; white space in it becomes single spaces."""
        if self._parts:
            text = _SPACE.sub(" ", html.unescape("".join(self._parts))).strip()
            if text:
                self._add(Node("#text", self._open[-1], text=text, linked=min(self._linked, len(text))))
            self._parts, self._linked = [], 0

    def _innermost(self, tags: Iterable[str]) -> int:
        return max((self._places[tag][-1] for tag in tags if self._places.get(tag)), default=0)

    def _close(self, tags: set[str], inside: frozenset[str]) -> None:
        """Close the innermost open element among ``tags``, unless one of ``inside`` was opened since."""
        place = self._innermost(tags)
        if place > self._innermost(inside):
            for node in self._open[place:]:
                self._places[self.nodes[node].tag].pop()
            del self._open[place:]

    def start(self, tag: str, attributes: str) -> None:
        if tag in INLINE:
            if tag == "br":
                self._parts.append(" ")
            self._links += tag == "a"
            return
        self.flush()
        self._links = 0
        self._close({"p"}, frozenset(["table", "td", "button"]))
        for row in SIBLINGS:
            if tag in row:
                self._close(row, frozenset(["ul", "ol", "dl", "table"]))
        names = _WORD.findall(" ".join("".join(m) for m in _NAMES.findall(attributes)).lower()) if attributes else ()
        node = self._add(Node(tag, self._open[-1], tuple(names)))
        if tag not in VOID:
            self._places.setdefault(tag, []).append(len(self._open))
            self._open.append(node)

    def end(self, tag: str) -> None:
        if tag in INLINE:
            self._links = max(0, self._links - (tag == "a"))
        else:
            self.flush()
            self._close({tag}, frozenset())


def parse(page: str) -> list[Node]:
    """Nodes of the page in document order; every parent stands before its children."""
    build, ends, at = _Builder(), _TagEnds(page), 0
    while found := _START.search(page, at):
        closing, tag = found[2], (found[3] or "").lower()
        end = page.find("-->", found.end()) + 2 if found[1] else ends.after(found.end())
        if end < 2:
            if not found[1]:
                break
            end = len(page)
        build.text(page[at : found.start()])
        at = end + 1
        attributes = page[found.end() : end]
        if closing:
            build.end(tag)
        elif tag in SILENT:
            # A self-closed svg is empty; the slash means nothing in the other silent elements.
            if tag != "svg" or not attributes.endswith("/"):
                close = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at = close.end() if close else len(page)
        elif tag:
            build.start(tag, attributes)
    rest = page[at:]
    # A page may be cut off inside a tag.
    build.text(rest[: rest.rfind("<")] if re.search(r"<[/!a-zA-Z][^>]*\Z", rest) else rest)
    build.flush()
    return build.nodes
