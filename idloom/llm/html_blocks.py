"""Parse an HTML page into leaf text blocks, each with metadata about its enclosing elements.

The parser tolerates unclosed, unmatched and truncated tags and still runs in linear time.
"""

import re
import zlib
from collections import Counter
from html import unescape
from typing import NamedTuple

PATH_BITS, TAG_BITS, CLASS_BITS = 64, 32, 32

# HTML tags, grouped by their effect on text extraction.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)
_RAW_TEXT_TAGS = "script", "style", "title", "textarea", "iframe", "noembed", "noframes"
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, "body": {"head"}}

# Markup hints: tags and class, ID or role keywords that indicate main content or boilerplate.
CONTENT_TAGS = frozenset({"article", "main"})
CONTENT_WORDS = frozenset("article content entry main post story".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies copyright footer header login masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply search share sidebar social sponsor sponsored subscribe "
    "widget".split()
)
# Classes with these words, such as "has-sidebar" or "tag-social", describe an element's state or topic, not its role.
_MODIFIER_WORDS = frozenset("category has no tag with".split())

_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | ({"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Truncate numeric references to avoid Python's int conversion limit. Eight digits is already an invalid code point.
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    """An open element and its inherited state. `path` and `classes` are hashed bitsets, one bit per member."""

    name: str = ""
    number: int = 0
    container: int = 0
    depth: int = 0
    tag: int = 0
    path: int = 0
    classes: int = 0
    content: bool = False
    furniture: bool = False
    unseen: bool = False
    link: bool = False


class Block(NamedTuple):
    """A text run between block-level tags. `climb` is the number of DOM levels ascended since the previous block."""

    text: str
    element: Element
    link_share: float
    climb: int


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parts = _MARKUP_PATTERN.split(html)
    blocks = _parse_page(parts, in_one_form=False)
    # Some frameworks wrap the whole page in a form, in which case the form does not indicate boilerplate.
    if all(block.element.furniture for block in blocks) and any(
        block.element.content for block in blocks
    ):
        return _parse_page(parts, in_one_form=True)
    return blocks


def _parse_page(parts: list[str], in_one_form: bool) -> list[Block]:
    parser = _PageParser(in_one_form)
    parser.add_text(parts[0])
    for closing_slash, name, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _PageParser:
    def __init__(self, in_one_form: bool) -> None:
        self.blocks: list[Block] = []
        self._in_one_form = in_one_form
        self._open = [Element()]
        # For each open element, the stack index of its nearest block-level ancestor, including itself.
        self._block_at = [0]
        self._n_open: Counter[str] = Counter()
        self._runs: list[tuple[str, Element]] = []
        self._n_elements = self._shallowest = 0

    def add_text(self, text: str) -> None:
        if not self._open[-1].unseen:
            self._runs.append(
                (
                    (
                        unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text))
                        if "&" in text
                        else text
                    ),
                    self._open[-1],
                )
            )

    def open(self, name: str, attributes: str) -> None:
        if name == "br":
            return self.add_text(" ")
        is_inline = name in _INLINE_TAGS
        if not is_inline:
            self.end_block()
            while (
                enclosing_tag := self._open[self._block_at[-1]].name
            ) == "p" or enclosing_tag in _IMPLIED_END_TAGS.get(name, ()):
                self._close_down_to(self._block_at[-1])
        if name in _VOID_TAGS or (name in _HIDDEN_TAGS and attributes.endswith("/")):
            return
        self._n_elements += 1
        self._n_open[name] += 1
        self._block_at.append(self._block_at[-1] if is_inline else len(self._open))
        parent = self._open[-1]
        element = _create_child_element(parent, name, attributes, self._n_elements)
        if (
            self._in_one_form
            and name == "form"
            and not (parent.content or self._n_open[name] > 1)
        ):
            element = element._replace(furniture=parent.furniture)
        self._open.append(element)

    def close(self, name: str) -> None:
        if name not in _INLINE_TAGS:
            self.end_block()
        elif self._open[-1].name not in _INLINE_TAGS:
            return
        if n_open := self._n_open[name]:
            min_stack_size = self._block_at[-1] + 1 if name in _INLINE_TAGS else 1
            while self._n_open[name] == n_open and len(self._open) > min_stack_size:
                self._close_down_to(len(self._open) - 1)

    def end_block(self) -> None:
        runs = self._runs
        if not runs:
            return
        self._runs = []
        raw_text = "".join([text for text, _ in runs])
        if text := " ".join(raw_text.split()):
            element = (
                runs[0][1]
                if len(runs) == 1
                else max(runs, key=lambda run: len(run[0].strip()))[1]
            )
            n_link_chars = sum(
                [len(text) for text, run_element in runs if run_element.link]
            )
            levels_up = (
                self.blocks[-1].element.depth - self._shallowest if self.blocks else 0
            )
            self.blocks.append(
                Block(text, element, n_link_chars / len(raw_text), levels_up)
            )
            self._shallowest = element.depth

    def _close_down_to(self, stack_size: int) -> None:
        while len(self._open) > stack_size:
            self._n_open[self._open.pop().name] -= 1
            self._block_at.pop()
        self._shallowest = min(self._shallowest, self._open[-1].depth)


def _create_child_element(
    parent: Element, name: str, attributes: str, element_id: int
) -> Element:
    (
        _,
        block_id,
        container_id,
        depth,
        tag,
        path,
        classes,
        is_content,
        is_boilerplate,
        is_hidden,
        is_link,
    ) = parent
    words, has_hidden_attr = (
        _parse_attributes(attributes)
        if attributes and name not in ("html", "body")
        else (set(), False)
    )
    if name not in _INLINE_TAGS:
        # Hash content and boilerplate tags as "div" so that hints masked in training do not leak through the path.
        tag_hash = zlib.crc32(
            b"div"
            if name in CONTENT_TAGS or name in BOILERPLATE_TAGS
            else name.encode()
        )
        block_id, container_id, depth = element_id, block_id, depth + 1
        tag = 1 << tag_hash % TAG_BITS
        path = path | 1 << tag_hash % PATH_BITS
    boilerplate_hints = words & BOILERPLATE_WORDS | BOILERPLATE_TAGS.intersection(
        (name,)
    )
    # A header inside an article holds its title, so it is not boilerplate.
    is_boilerplate = (is_boilerplate and name != "main") or bool(
        boilerplate_hints and not (is_content and boilerplate_hints == {"header"})
    )
    is_content = (
        is_content or name in CONTENT_TAGS or not words.isdisjoint(CONTENT_WORDS)
    )
    for word in words - BOILERPLATE_WORDS - CONTENT_WORDS:
        classes |= 1 << zlib.crc32(word.encode()) % CLASS_BITS
    is_hidden = is_hidden or has_hidden_attr or name in _HIDDEN_TAGS
    is_link = is_link or name == "a"
    return Element(
        name,
        block_id,
        container_id,
        depth,
        tag,
        path,
        classes,
        is_content,
        is_boilerplate,
        is_hidden,
        is_link,
    )


def _parse_attributes(attributes: str) -> tuple[set[str], bool]:
    """Return the words in an element's class, ID and role attributes, and whether the element is hidden."""
    words, is_hidden = set(), False
    for key, value in _ATTRIBUTE_PATTERN.findall(attributes):
        key = key.lower()
        if key in ("class", "id", "role"):
            for token in value.split():
                token_words = set(map(str.lower, _NAME_WORD_PATTERN.findall(token)))
                words |= (
                    token_words
                    if token_words.isdisjoint(_MODIFIER_WORDS)
                    else token_words - BOILERPLATE_WORDS
                )
        elif key == "hidden" or (
            key == "style" and _HIDDEN_STYLE_PATTERN.search(value.lower())
        ):
            is_hidden = True
    return words, is_hidden
