"""A tolerant HTML tree for reading captured pages inside Spark tasks.

The listing extractors need a tree with parents, siblings and re-serialization,
read the way a lenient parser reads real-world markup:

* no end tag is ever implied: an unclosed element stays open until an
  ancestor's end tag closes it, and a stray end tag is ignored;
* void elements (``br``, ``img`` ...) close at once;
* text that is only ASCII whitespace shrinks to one newline or one space;
* entities are decoded in text and attribute values;
* ``class`` and a few other attributes hold whitespace-separated tokens.

Ordinary tags, most of any page, are read with one regular expression each; all
other markup is left to the standard library's :mod:`html.parser`. Attributes are
taken apart when they are first asked for. Every walk is iterative, because
unclosed tags can nest thousands of levels deep.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from html import unescape
from html.parser import HTMLParser

# Elements that never have content and close as soon as they open.
VOID_ELEMENTS = frozenset([
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen",
    "link", "menuitem", "meta", "param", "source", "track", "wbr",
    "basefont", "bgsound", "command", "frame", "image", "isindex", "nextid",
    "spacer",
])

# Attributes whose value is a list of whitespace-separated tokens, per tag
# ("*" applies to every tag).
TOKEN_LIST_ATTRIBUTES = {
    "*": ("class", "accesskey", "dropzone"),
    "a": ("rel", "rev"),
    "link": ("rel", "rev"),
    "td": ("headers",),
    "th": ("headers",),
    "form": ("accept-charset",),
    "object": ("archive",),
    "area": ("rel",),
    "icon": ("sizes",),
    "iframe": ("sandbox",),
    "output": ("for",),
}

# Text inside these elements is script, style or template content and is
# not part of an element's visible text.
SPECIAL_TEXT_CONTAINERS = frozenset(["rt", "rp", "style", "script", "template"])

# Whitespace inside these elements is kept as written.
PRESERVE_WHITESPACE = frozenset(["pre", "textarea"])

ASCII_SPACES = " \n\t\x0c\r"

_NON_WHITESPACE = re.compile(r"\S+")

# Text, then an ordinary tag, the start of other markup or the end of the page.
# An ordinary tag has a plain name, and attributes in double quotes without
# character references; every HTML parser reads it alike.
_PIECE = re.compile(
    r'([^<]*)(?:<(?:/([a-zA-Z][a-zA-Z0-9]*)'
    r'|([a-zA-Z][a-zA-Z0-9]*)((?:[ \t\n\r\f]+[a-zA-Z][a-zA-Z0-9_:-]*="[^"&]*")*)[ \t\n\r\f]*(/?))>|<|\Z)')
_ATTRIBUTE = re.compile(r'([a-zA-Z][a-zA-Z0-9_:-]*)="([^"]*)"')

# Elements whose content some parsers read as text up to their own end tag.
TEXT_ELEMENTS = frozenset([
    "script", "style", "textarea", "title", "iframe", "noembed", "noframes", "noscript", "xmp", "plaintext",
])

# Markup wrapped around the non-text node kinds when they are serialized.
_NODE_WRAPPERS = {
    "comment": ("<!--", "-->"),
    "cdata": ("<![CDATA[", "]]>"),
    "declaration": ("<!", ">"),
    "instruction": ("<?", ">"),
}


class Text:
    """A string node. ``kind`` is 'text', a special container name, or one of
    'comment', 'cdata', 'declaration', 'instruction'."""

    __slots__ = ("data", "kind", "parent")

    def __init__(self, data: str, kind: str, parent: "Element"):
        self.data = data
        self.kind = kind
        self.parent = parent


class Element:
    """An element. ``pos`` is its rank in document order and ``end`` the rank
    of its last descendant, so descendants are the elements ranked in
    (pos, end]; ``index`` maps tag names to their elements in document order
    and is shared by the whole tree. ``attrs`` may be given as a tag's source."""

    __slots__ = ("name", "_attrs", "children", "parent", "pos", "end", "index")

    def __init__(self, name: str, attrs: dict | str, parent: "Element | None", pos: int = 0, index: dict | None = None):
        self.name = name
        self._attrs = attrs
        self.children: list = []
        self.parent = parent
        self.pos = pos
        self.end = pos
        self.index = index if index is not None else {}

    @property
    def attrs(self) -> dict:
        if type(self._attrs) is str:
            self._attrs = plain_attributes(self.name, self._attrs)
        return self._attrs

    # -- searching -----------------------------------------------------

    def iter_elements(self):
        """Descendant elements in document order."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                if node.children:
                    stack.extend(reversed(node.children))

    def iter_nodes(self):
        """Descendant nodes (elements and strings) in document order."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            yield node
            if isinstance(node, Element) and node.children:
                stack.extend(reversed(node.children))

    def _candidates(self, name: str):
        """Descendants named ``name``, in document order."""
        named = self.index.get(name)
        if not named:
            return
        i = bisect_right(named, self.pos, key=_rank)
        end = self.end
        while i < len(named) and named[i].pos <= end:
            yield named[i]
            i += 1

    def find_all(self, name: str, **conditions):
        return [el for el in self._candidates(name) if el.matches(conditions)]

    def find(self, name: str, **conditions):
        for el in self._candidates(name):
            if not conditions or el.matches(conditions):
                return el
        return None

    def matches(self, conditions: dict) -> bool:
        """``attr=True`` asks for presence; ``attr='v'`` for a value match.
        A token-list attribute matches when one token equals the value or the
        tokens joined by single spaces do."""
        if not self._attrs:
            return not conditions
        for attr, wanted in conditions.items():
            value = self.attrs.get(attr.rstrip("_"))
            if wanted is True:
                if value is None:
                    return False
            elif isinstance(value, list):
                if wanted not in value and " ".join(value) != wanted:
                    return False
            elif value != wanted:
                return False
        return True

    def get(self, attr: str):
        value = self.attrs.get(attr)
        if isinstance(value, list):
            return " ".join(value)
        return value

    def find_framed(self, name: str, inner: str) -> list:
        """Descendants named ``name`` that contain an element named ``inner``. Their texts
        are known at once only in pages read without a tree."""
        return [el for el in self.find_all(name) if el.find(inner) is not None]

    def next_sibling(self):
        siblings = self.parent.children
        for i, node in enumerate(siblings):
            if node is self:
                return siblings[i + 1] if i + 1 < len(siblings) else None
        return None

    # -- text and markup -------------------------------------------------

    def text(self) -> str:
        """Descendant text joined with no separator. Comments, doctypes and
        script, style or template content are skipped; CDATA is kept."""
        wanted = (self.name,) if self.name in SPECIAL_TEXT_CONTAINERS else ("text", "cdata")
        if len(self.children) == 1 and isinstance(self.children[0], Text):
            return self.children[0].data if self.children[0].kind in wanted else ""
        return "".join(n.data for n in self.iter_nodes() if isinstance(n, Text) and n.kind in wanted)

    def has_visible_text(self) -> bool:
        wanted = (self.name,) if self.name in SPECIAL_TEXT_CONTAINERS else ("text", "cdata")
        for node in self.children:
            if isinstance(node, Text) and node.kind in wanted and node.data.strip():
                return True
        return any(isinstance(n, Text) and n.kind in wanted and n.data.strip() for n in self.iter_nodes())

    def markup(self) -> str:
        """Re-serialized markup: attributes sorted by name, token lists joined
        with one space, ``&``, ``<`` and ``>`` escaped, void elements as
        ``<br/>``."""
        if len(self.children) == 1 and isinstance(self.children[0], Text):
            return "<" + self.name + attribute_markup(self.attrs) + ">" + node_markup(self.children[0]) + "</" + self.name + ">"
        out: list[str] = []
        stack: list = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif isinstance(node, Text):
                out.append(node_markup(node))
            elif not node.children and node.name in VOID_ELEMENTS:
                out.append("<" + node.name + attribute_markup(node.attrs) + "/>")
            else:
                out.append("<" + node.name + attribute_markup(node.attrs) + ">")
                stack.append("</" + node.name + ">")
                stack.extend(reversed(node.children))
        return "".join(out)


def _rank(el: Element) -> int:
    return el.pos


def node_string(node) -> str:
    """A child's string form: a string node's own text, an element's markup."""
    return node.data if isinstance(node, Text) else node.markup()


def node_markup(node: Text) -> str:
    if node.kind in _NODE_WRAPPERS:
        prefix, suffix = _NODE_WRAPPERS[node.kind]
        return prefix + node.data + suffix
    if node.parent is not None and node.parent.name in ("script", "style"):
        return node.data
    return escape(node.data)


def escape(value: str) -> str:
    return value.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


_EVERY_TAG = frozenset(TOKEN_LIST_ATTRIBUTES["*"])
_LISTED = {tag: _EVERY_TAG.union(names) for tag, names in TOKEN_LIST_ATTRIBUTES.items()}


def attribute_values(tag: str, attrs: list) -> dict:
    """The attributes of a tag by lower-cased name; token lists are split."""
    listed = _LISTED.get(tag, _EVERY_TAG)
    values = {name.lower(): value or "" for name, value in attrs}
    if not listed.isdisjoint(values):
        for name in listed.intersection(values):
            values[name] = _NON_WHITESPACE.findall(values[name])
    return values


def plain_attributes(tag: str, source: str) -> dict:
    """The attributes of an ordinary tag from its source."""
    return attribute_values(tag, _ATTRIBUTE.findall(source)) if source else {}


def attribute_markup(attrs: dict) -> str:
    if not attrs:
        return ""
    parts = []
    for key in sorted(attrs):
        value = attrs[key]
        if isinstance(value, list):
            value = " ".join(value)
        value = escape(value)
        quote = '"'
        if '"' in value:
            if "'" in value:
                value = value.replace('"', "&quot;")
            else:
                quote = "'"
        parts.append(key + "=" + quote + value + quote)
    return (" " + " ".join(parts)) if parts else ""


class _PageReader(HTMLParser):
    """Builds the tree. Only elements that can have content are ever open;
    void and self-closed ones are leaves, so their end tags match nothing.
    ``open`` holds each open element with the kind of its text and whether that
    text keeps its white space."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.count = 0
        self.root = Element("[document]", {}, None, 0, {})
        self.open = [(self.root, "text", False)]
        self.text: list[str] = []

    def updatepos(self, i, j):
        # Line and column positions are never asked for.
        return j

    def read(self, markup: str):
        """Read a whole page."""
        at = 0
        while at >= 0:
            at = self.read_ordinary(markup, at)
            if at >= 0:
                at = self.read_other(markup, at)

    def read_ordinary(self, markup: str, start: int) -> int:
        """Read text and ordinary tags from ``start`` on; returns where other markup
        begins, or -1 at the end of the page. This is where the time goes, so it
        does in one loop what ``add_text``, ``add_element`` and ``handle_endtag`` do."""
        opened, index, count = self.open, self.root.index, self.count
        element, kind, keeps_space = opened[-1]
        if self.text:
            # Text that belongs to the piece before: one node with what follows.
            more = markup.find("<", start)
            start, text = (len(markup), markup[start:]) if more < 0 else (more, markup[start:more])
            self.text.append(unescape(text))
        for piece in _PIECE.finditer(markup, start):
            text, end_tag, tag, attrs, slash = piece.groups()
            if end_tag is None and (tag is None or tag.lower() in TEXT_ELEMENTS):
                if text:
                    self.text.append(unescape(text))
                self.count = count
                return piece.end(1) if piece.end(1) < len(markup) else -1
            if self.text:
                self.add_text()
            if text:
                if "&" in text:
                    text = unescape(text)
                if not keeps_space and text[:1] in ASCII_SPACES and not text.strip(ASCII_SPACES):
                    text = "\n" if "\n" in text else " "
                element.children.append(Text(text, kind, element))
            if tag is not None:
                tag = tag.lower()
                count += 1
                new = Element(tag, attrs, element, count, index)
                element.children.append(new)
                if tag in index:
                    index[tag].append(new)
                else:
                    index[tag] = [new]
                if not slash and tag not in VOID_ELEMENTS:
                    element = new
                    if tag in SPECIAL_TEXT_CONTAINERS:
                        kind = tag
                    keeps_space = keeps_space or tag in PRESERVE_WHITESPACE
                    opened.append((element, kind, keeps_space))
            else:
                end_tag = end_tag.lower()
                if element.name == end_tag:
                    element.end = count
                    opened.pop()
                else:
                    self.count = count
                    self.handle_endtag(end_tag)
                element, kind, keeps_space = opened[-1]

    def read_other(self, markup: str, start: int) -> int:
        """Read the markup at ``start`` with the standard parser; returns where it
        ends, or -1 when the rest of the page had to be read with it."""
        self.rawdata = markup
        if markup[start + 1:start + 2].isalpha() and markup[start + 1].isascii():
            end = self.parse_starttag(start)
        elif markup.startswith("</", start):
            end = self.parse_endtag(start)
        elif markup.startswith("<!--", start):
            end = self.parse_comment(start)
        elif markup.startswith("<?", start):
            end = self.parse_pi(start)
        elif markup.startswith("<!", start):
            end = self.parse_html_declaration(start)
        elif start + 1 < len(markup):
            self.text.append("<")
            end = start + 1
        else:
            end = -1
        if end < 0:
            self.read_rest(markup[start:])
            return -1
        if self.cdata_elem is None:
            return end
        # Inside a script or the like: up to the end tag that closes it.
        closing = re.compile("</" + self.cdata_elem + "[^>]*>", re.IGNORECASE).search(markup, end)
        stop = closing.end() if closing is not None else len(markup)
        self.rawdata = ""
        self.feed(markup[end:stop])
        if self.cdata_elem is None and not self.rawdata:
            return stop
        self.read_rest(self.rawdata + markup[stop:])
        return -1

    def read_rest(self, markup: str):
        self.rawdata = ""
        self.feed(markup)
        self.close()

    def add_text(self):
        """Turn the text read since the last tag into one node."""
        if self.text:
            data = self.text[0] if len(self.text) == 1 else "".join(self.text)
            element, kind, keeps_space = self.open[-1]
            self.text = []
            if not keeps_space and not data.strip(ASCII_SPACES):
                data = "\n" if "\n" in data else " "
            element.children.append(Text(data, kind, element))

    def add_note(self, kind: str, data: str):
        self.add_text()
        parent = self.open[-1][0]
        parent.children.append(Text(data, kind, parent))

    def add_element(self, tag: str, attrs: dict | str, leaf: bool):
        if self.text:
            self.add_text()
        parent, kind, keeps_space = self.open[-1]
        self.count += 1
        index = self.root.index
        element = Element(tag, attrs, parent, self.count, index)
        parent.children.append(element)
        if tag in index:
            index[tag].append(element)
        else:
            index[tag] = [element]
        if not leaf:
            self.open.append((element, tag if tag in SPECIAL_TEXT_CONTAINERS else kind,
                              keeps_space or tag in PRESERVE_WHITESPACE))

    def close_down_to(self, depth: int):
        self.add_text()
        for element, _, _ in self.open[depth:]:
            element.end = self.count
        del self.open[depth:]

    def handle_data(self, data):
        self.text.append(data)

    def handle_starttag(self, tag, attrs):
        self.add_element(tag, attribute_values(tag, attrs), tag in VOID_ELEMENTS)

    def handle_startendtag(self, tag, attrs):
        self.add_element(tag, attribute_values(tag, attrs), True)

    def handle_endtag(self, tag):
        if self.text:
            self.add_text()
        opened = self.open
        if opened[-1][0].name == tag:
            opened.pop()[0].end = self.count
            return
        for depth in range(len(opened) - 2, 0, -1):
            if opened[depth][0].name == tag:
                self.close_down_to(depth)
                return

    def handle_comment(self, data):
        self.add_note("comment", data)

    def handle_decl(self, decl):
        self.add_note("declaration", decl)

    def unknown_decl(self, data):
        marked = data[:6].upper() == "CDATA["
        self.add_note("cdata" if marked else "declaration", data[6:] if marked else data)

    def handle_pi(self, data):
        self.add_note("instruction", data)


class MarkupError(ValueError):
    """The tokenizer rejected the markup."""


def parse(markup: str) -> Element:
    """Parse markup into a tree rooted at a '[document]' element."""
    reader = _PageReader()
    try:
        reader.read(markup)
    except (AssertionError, ValueError) as exc:
        raise MarkupError(str(exc)) from exc
    reader.close_down_to(0)
    return reader.root
