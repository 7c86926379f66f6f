"""Pages of ordinary markup, read without building a tree.

One regular expression cuts a page into tags and the texts between them, and one
pass over the tag names finds where each element ends. Pages made from one template
mostly share their sequence of tag names, so that pass is made once for each
sequence. Elements are views of that outline: attributes, texts and children are worked out only for those that are
asked for, and equal what the tree of :mod:`.markup` gives. A page with markup that
parsers could read in different ways is read into that tree as a whole."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from functools import lru_cache
from html import unescape

from .markup import (
    ASCII_SPACES,
    PRESERVE_WHITESPACE,
    SPECIAL_TEXT_CONTAINERS,
    TEXT_ELEMENTS,
    VOID_ELEMENTS,
    Element,
    Text,
    attribute_markup,
    escape,
    parse,
    plain_attributes,
)

_DOCTYPE = re.compile(r"[ \t\n\r\f]*<!doctype[^<>]*>", re.IGNORECASE)

# White space and a name, alone or with a value that no parser can end elsewhere.
_ATTRIBUTES = (r"""(?:[ \t\n\r\f]++[a-zA-Z][a-zA-Z0-9_:-]*+(?:="[^"]*+"|='[^']*+'|=[a-zA-Z0-9_.:%-]++(?!/)|(?!\s*=))"""
               r"""(?=[ \t\n\r\f/>]))*+[ \t\n\r\f]*+""")

# An ordinary tag or comment as its name and the rest. A script or style is one piece
# with its content, in which nothing may look like a comment or the end of either.
_TAG = re.compile(
    r"<(/[a-zA-Z][a-zA-Z0-9]*+(?=>)|[a-zA-Z][a-zA-Z0-9]*+|!--)("
    rf"(?<!<!--)(?<!(?i:<script))(?<!(?i:<style)){_ATTRIBUTES}/?"
    r"|(?<=<!--)(?!-?>)[^-]*+(?:-(?!-)[^-]*+)*+--"
    + "".join(rf"|(?<=<{name}){_ATTRIBUTES}>[^<]*+(?:<(?!!--|/\s*(?i:script|style))[^<]*+)*+</{name}" for name in ("script", "style"))
    + ")>")
_PLAIN = re.compile(r'(?:[ \t\n\r\f]+[a-zA-Z][a-zA-Z0-9_:-]*="[^"&]*")*[ \t\n\r\f]*/?')
# More digits than Python turns into a number.
_LONG_REFERENCE = re.compile("&#[0-9]{1000}")

# Elements whose text is read in ways of its own: only the tree does that.
_TREE_ELEMENTS = (TEXT_ELEMENTS | SPECIAL_TEXT_CONTAINERS | PRESERVE_WHITESPACE) - {"script", "style", "title"}
_LEAVES = VOID_ELEMENTS | {"script", "style", "!--"}

# Tags of the longest page whose shape is remembered, so that shapes never fill a worker.
_SHAPE_TAGS = 600


def _text(source: str) -> str:
    """What the text between two tags says."""
    if "&" in source:
        source = unescape(source)
    if source[:1] in ASCII_SPACES and source and not source.strip(ASCII_SPACES):
        return "\n" if "\n" in source else " "
    return source


def _attributes(name: str, source: str) -> dict:
    """The attributes of a tag from its source; not to be changed."""
    # The pages of a site share most of their tags, except those with links.
    return _read_attributes(name, source) if "/" in source else _known_attributes(name, source)


def _read_attributes(name: str, source: str) -> dict:
    return plain_attributes(name, source) if _PLAIN.fullmatch(source) else parse(f"<{name}{source}>").children[0].attrs


_known_attributes = lru_cache(maxsize=4096)(_read_attributes)


@lru_cache(maxsize=256)
def _first_word(wanted: str | bool) -> str:
    return "" if wanted is True or not wanted.strip() else wanted.split()[0]


class Shape:
    """How the tags of a page nest: their ``names`` (end tags with their slash) and the
    ``places`` of the start tags of each name. ``ends`` has the rank of the tag that
    closes an element, its own for one without content; for an end tag, the rank of the
    element that it is meant for, its own without one."""

    __slots__ = ("names", "places", "ends", "size", "ordinary", "_framed")

    def __init__(self, tags: str, closed: tuple[int, ...] = ()):
        self.names = names = tags.lower().split()
        self.size = size = len(names)
        self.ends = ends = list(range(size))
        self.places = places = {}
        opened, due, dues = [], None, [None]
        for at, name in enumerate(names):
            if name == due:
                ends[at] = start = opened.pop()
                ends[start] = at
                dues.pop()
                due = dues[-1]
            elif name[0] != "/":
                places.setdefault(name, []).append(at)
                if name not in _LEAVES and at not in closed:
                    opened.append(at)
                    due = "/" + name
                    dues.append(due)
            elif name in dues:
                while ends[at] == at:
                    start = opened.pop()
                    ends[start] = at
                    if dues.pop() == name:
                        ends[at] = start
                due = dues[-1]
        for start in opened:
            ends[start] = size
        self.ordinary = _TREE_ELEMENTS.isdisjoint(names)
        self._framed = {}
        # The document itself has rank -1.
        names.append("[document]")
        ends.append(size)

    def within(self, name: str, start: int, end: int) -> list[int]:
        """The ranks of the elements of a name between two tags."""
        places = self.places.get(name)
        if places is None or start < places[0] and places[-1] < end:
            return places or []
        return places[bisect_right(places, start):bisect_left(places, end)]

    def framed(self, name: str, inner: str, start: int, end: int) -> list[tuple[int, bool]]:
        """The ranks of those that contain an element named ``inner``, each with whether
        one such tag pair is all that it has besides text."""
        found = self._framed.get((name, inner, start))
        if found is None:
            names, ends = self.names, self.ends
            found = self._framed[name, inner, start] = [
                (at, ends[at] == at + 3 and names[at + 1] == inner and ends[at + 1] == at + 2)
                for at in self.within(name, start, end) if self.within(inner, at, ends[at])]
        return found


_known_shape = lru_cache(maxsize=1024)(Shape)


class Part:
    """An element of an outline, with the methods of the tree's elements that page
    fields are read with. Its content is the text after each tag ranked from ``pos``
    to before ``end``, and the elements among those tags."""

    __slots__ = ("outline", "pos", "end", "name", "_attrs")

    def __init__(self, outline: Outline, pos: int):
        self.outline = outline
        self.pos = pos
        self.end = outline.ends[pos]
        self.name = outline.names[pos]
        self._attrs = outline.rests[pos]

    def __eq__(self, other) -> bool:
        return isinstance(other, Part) and self.pos == other.pos and self.outline is other.outline

    get = Element.get
    matches = Element.matches

    @property
    def attrs(self) -> dict:
        if type(self._attrs) is str:
            self._attrs = _attributes(self.name, self._attrs) if self._attrs else {}
        return self._attrs

    def _matching(self, name: str, conditions: dict):
        """Descendants named ``name`` that match, in document order."""
        outline = self.outline
        rests = outline.rests
        # A wanted value stands in the tag's source, unless that has character references.
        word = _first_word(next(iter(conditions.values())))
        for at in outline.shape.within(name, self.pos, self.end):
            if word in rests[at] or "&" in rests[at]:
                part = Part(outline, at)
                if part.matches(conditions):
                    yield part

    def find_all(self, name: str, **conditions) -> list[Part]:
        if conditions:
            return list(self._matching(name, conditions))
        return [Part(self.outline, at) for at in self.outline.shape.within(name, self.pos, self.end)]

    def find(self, name: str, **conditions) -> Part | None:
        if conditions:
            return next(self._matching(name, conditions), None)
        found = self.outline.shape.within(name, self.pos, self.end)
        return Part(self.outline, found[0]) if found else None

    def find_framed(self, name: str, inner: str) -> list[Part | list[str]]:
        """Descendants named ``name`` that contain an element named ``inner``. One that has
        only text and a single such tag pair is given as its texts before, in and after the
        pair, white space as it stands, unless an outer text starts like a tag."""
        outline = self.outline
        texts = outline.texts
        found = []
        for at, framed in outline.shape.framed(name, inner, self.pos, self.end):
            if framed:
                around = texts[at + 1:at + 4]
                if "&" in around[0] or "&" in around[1] or "&" in around[2]:
                    around = [unescape(text) for text in around]
                if around[0][:1] != "<" != around[2][:1]:
                    found.append(around)
                    continue
            found.append(Part(outline, at))
        return found

    @property
    def children(self) -> list:
        return list(self.outline.nodes_after(self.pos)) if self.end > self.pos else []

    def next_sibling(self):
        ends = self.outline.ends
        if self.end == self.pos or self.end < self.outline.size and ends[self.end] == self.pos:
            return next(self.outline.nodes_after(self.end), None)
        return None

    def text(self) -> str:
        """Descendant text joined with no separator, without comments and scripts."""
        texts = self.outline.texts[self.pos + 1:self.end + 1]
        return _text(texts[0]) if len(texts) == 1 else "".join(map(_text, texts))

    def has_visible_text(self) -> bool:
        return bool(self.text().strip())

    def markup(self) -> str:
        """Re-serialized markup, as the tree writes it."""
        if self.end == self.pos + 1 and self.outline.texts[self.end]:
            return f"<{self.name}{attribute_markup(self.attrs)}>{escape(_text(self.outline.texts[self.end]))}</{self.name}>"
        if self.name in VOID_ELEMENTS:
            return f"<{self.name}{attribute_markup(self.attrs)}/>"
        return parse(self.outline.source(self.pos, self.end)).children[0].markup()


class Outline:
    """The tags of a page: its ``shape``, the ``rests`` of the tags' source and the
    ``texts`` before, between and after them."""

    __slots__ = ("shape", "names", "rests", "texts", "ends", "size")

    def __init__(self, pieces: list[str], has_closed: bool = True):
        self.texts = pieces[::3]
        self.rests = rests = pieces[2::3]
        closed = tuple([at for at, rest in enumerate(rests) if rest[-1:] == "/"]) if has_closed else ()
        self.shape = shape = (_known_shape if len(rests) <= _SHAPE_TAGS else Shape)(" ".join(pieces[1::3]), closed)
        self.names, self.ends, self.size = shape.names, shape.ends, shape.size
        rests.append("")

    def nodes_after(self, at: int):
        """The nodes that follow the tag ranked ``at`` within the same element."""
        names, ends = self.names, self.ends
        while True:
            at += 1
            if self.texts[at]:
                yield Text(_text(self.texts[at]), "text", None)
            if at == self.size:
                return
            if names[at][0] == "/":
                if ends[at] != at:
                    return
            elif names[at] == "!--":
                yield Text(self.rests[at][:-2], "comment", None)
            else:
                yield Part(self, at)
                start, at = at, ends[at]
                if at != start and (at == self.size or ends[at] != start):
                    return

    def source(self, start: int, end: int) -> str:
        inner = "".join([f"<{self.names[i]}{self.rests[i]}>{self.texts[i + 1]}" for i in range(start, end)])
        return f"{inner}</{self.names[start]}>" if inner else f"<{self.names[start]}{self.rests[start]}>"


def read_page(markup: str) -> Part | Element:
    """The document element of a page."""
    doctype = _DOCTYPE.match(markup)
    pieces = _TAG.split(markup[doctype.end():] if doctype else markup)
    if "<" in "".join(pieces[::3]) or "&#" in markup and _LONG_REFERENCE.search(markup):
        return parse(markup)
    outline = Outline(pieces, "/>" in markup)
    if not outline.shape.ordinary:
        return parse(markup)
    return Part(outline, -1)
