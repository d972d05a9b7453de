"""Parse possibly malformed HTML into an outline: a tree of container elements and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# HTML tags grouped by their role in a page.
CONTAINER_TAGS = frozenset(
    "article aside dialog div figure footer form header main menu nav ol section table td ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = frozenset(
    "address blockquote caption center dd details dl dt fieldset figcaption hgroup hr li p pre summary tbody tfoot "
    "th thead tr".split()
).union(CONTAINER_TAGS, HEADING_TAGS)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button datalist dialog fieldset footer form label menu nav object select svg video".split()
)

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, BLOCK_TAGS),
}

# Words in a class, id or role that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply search share sharing sidebar "
    "signup social sponsor sponsored subscribe widget".split()
)

# Words in a class, id or role that only describe an element's position or structure.
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container form global item left links list main page panel post "
    "posts reader right section side site slot stories thread top unit user wrap wrapper".split()
)

# As in browsers, elements nested deeper than this are treated as siblings. No text is lost.
MAX_DEPTH = 512

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+", re.IGNORECASE)
_PLAIN_WORD = re.compile("[a-z]+")
_CAMEL_CASE_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False)
class Node:
    """A container, named block or boilerplate element. ``label`` identifies it among its siblings across a site."""

    index: int
    parent: int
    tag: str
    label: str
    is_furniture: bool = False
    has_headline: bool = False
    children: dict[str, int] = field(default_factory=dict)


class Outline:
    """A parsed page with ``nodes`` (parents first) and ``blocks`` (node index, text, link text length) in page order.

    Scripts, styles, comments and the title are skipped. Character references are decoded and whitespace is collapsed.
    Headlines often link to their own page, so they are not counted as link text.
    """

    def __init__(self, html: str):
        self.nodes = [Node(0, -1, "body", "")]
        self.blocks: list[tuple[int, str, int]] = []
        self._stack = [("", self.nodes[0])]
        self._open = Counter()
        self._pending, self._linked = [], 0

        parts = [
            *_MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}")),
            None,
            None,
            None,
            None,
        ]
        for text, closing_slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5], strict=True
        ):
            if text:
                self._pending.append(unescape(text))
                self._linked += (
                    len(text.strip())
                    if self._open.get("a") and not self._open.get("h1")
                    else 0
                )
            if closing_slash:
                self._close(tag.lower())
            elif tag:
                self._enter(tag.lower(), attributes)
        self._end_block()

    def _enter(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._close("p")
        if tag in IMPLIED_END_TAGS:
            tags_to_close, scope_tags = IMPLIED_END_TAGS[tag]
            nearest_tag = next(
                (
                    name
                    for name, _ in reversed(self._stack)
                    if name in tags_to_close or name in scope_tags
                ),
                None,
            )
            if nearest_tag in tags_to_close:
                self._close(nearest_tag)
        if tag == "br":
            self._pending.append(" ")
        is_self_closing = (
            tag in VOID_TAGS
            or tag not in BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        )
        if (
            is_self_closing
            or tag in ("html", "head", "body")
            or len(self._stack) > MAX_DEPTH
        ):
            return

        # Ignore attributes on headings (ids derive from their text) and inside code (syntax highlighting classes).
        should_classify = (
            attributes
            and tag not in HEADING_TAGS
            and not (self._open.get("pre") or self._open.get("code"))
        )
        names, is_boilerplate = (
            _classify_element(tag, attributes) if should_classify else ("", False)
        )
        is_header = tag == "header" or names in ("header", "site header")
        if (
            tag in BOILERPLATE_TAGS
            or is_header
            and not (self._open["article"] or self._open["main"])
        ):
            is_boilerplate = True
        node = self._stack[-1][1]
        if is_boilerplate or tag in CONTAINER_TAGS or names and tag in BLOCK_TAGS:
            self._end_block()
            signature = f"{tag} {names}"
            node.children[signature] = node.children.get(signature, 0) + 1
            node = Node(
                len(self.nodes),
                node.index,
                tag,
                f"{signature} {node.children[signature]}",
                is_boilerplate,
            )
            self.nodes.append(node)
        node.has_headline |= tag == "h1"
        self._stack.append((tag, node))
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants.

        Inline tags cannot close a block element, except for links and boilerplate tags.
        """
        if tag in BLOCK_TAGS:
            self._end_block()
        if not self._open.get(tag):
            return
        while (
            tag in BLOCK_TAGS
            or self._stack[-1][0] not in BLOCK_TAGS
            or tag in BOILERPLATE_TAGS
            or tag == "a"
        ):
            if self._stack[-1][1] is not self._stack[-2][1]:
                self._end_block()
            closed_tag, _ = self._stack.pop()
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append(
                    (self._stack[-1][1].index, text, min(self._linked, len(text)))
                )
            self._pending, self._linked = [], 0


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return the words in an element's class, id and role, and whether it is hidden or named as boilerplate."""
    attribute_values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    if attribute_values.keys().isdisjoint(
        ("class", "id", "role", "hidden", "aria-hidden", "style")
    ):
        return "", False
    is_boilerplate = (
        "hidden" in attribute_values
        or attribute_values.get("aria-hidden", "").lower() == "true"
    )
    is_boilerplate |= bool(_HIDDEN_STYLE.search(attribute_values.get("style", "")))
    words = []
    for attribute in ("class", "id", "role"):
        is_anchor = (tag, attribute) == ("section", "id")
        for name in _MODIFIER_CLASS.sub(
            "", attribute_values.get(attribute, "")
        ).split():
            words += (name_words := _PLAIN_WORD.findall(name.lower()))
            is_boilerplate |= not (
                is_anchor or BOILERPLATE_WORDS.isdisjoint(name_words)
            ) or _is_boilerplate_name(name)
    return " ".join(words), is_boilerplate


def _is_boilerplate_name(name: str) -> bool:
    """Return whether ``name`` has non-layout words and all of them are boilerplate words.

    Section ids may derive from headings and camelCase names may be generated, so one matching word is not enough.
    """
    significant_words = (
        set(map(str.lower, _CAMEL_CASE_WORD.findall(name))) - LAYOUT_WORDS
    )
    return bool(significant_words) and significant_words <= BOILERPLATE_WORDS
