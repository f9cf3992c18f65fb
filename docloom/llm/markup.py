"""Extract lines of text from HTML in a single pass that runs in linear time, even on malformed markup."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from docloom.functions.text import WHITE_SPACE

# HTML elements, grouped by how they affect text extraction.
_LAYOUT_TAGS = set("article aside div footer header main nav section".split())
_BLOCK_TAGS = _LAYOUT_TAGS | set(
    """address blockquote body br caption center dd details dialog dl dt fieldset figcaption figure form h1 h2 h3 h4 h5
    h6 hgroup hr html legend li menu ol p pre summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li option td th tr".split())

# Tags, ARIA roles, and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav noscript object select svg template video".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr masthead menu menubar modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sidebar social sponsor
    sponsored subscribe toolbar topbar""".split()
)
# Keywords showing that a name describes nearby content ("has-sidebar"), or that a header belongs to the article.
_MODIFIER_WORDS = set("category has no tag with without".split())
_ARTICLE_WORDS = set("article entry post story".split())

_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?/][^>]*+>?
    | (?P<text>(?:[^<]++|<(?![a-z!?/]))++)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SPACES = re.compile(f"[{WHITE_SPACE}]{{2,}}|[{WHITE_SPACE.replace(' ', '')}]")
# Used to truncate numeric character references: eight digits already exceed the Unicode range, and Python raises an
# error when parsing integers with thousands of digits.
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Box:
    """A layout container. Siblings of the same ``kind``, such as article sections, count as continuous content."""

    parent: "Box | None" = None
    kind: str = ""
    article: "Box | None" = None
    holds_blocks: bool = False


@dataclass(frozen=True)
class Line:
    """The text of one block, with its non-link character count and innermost enclosing box."""

    text: str
    own_characters: int
    box: Box
    is_headline: bool


@dataclass(frozen=True)
class _Element:
    tag: str
    box: Box
    hidden_by: str = ""


def extract_text_lines(page: str) -> Iterator[Line]:
    """Yield a line for each non-empty text block, skipping scripts, styles and elements marked as boilerplate."""
    stack = [_Element("", Box())]
    open_tags = Counter()
    fragments, link_chars = [], 0

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    for token in _TOKEN.finditer(page):
        if token["text"] and not stack[-1].hidden_by:
            fragments.append(_decode_entities(token["text"]))
            link_chars += len(fragments[-1]) if open_tags["a"] else 0
            box = stack[-1].box
            is_headline = open_tags["h1"] > 0
        if not (tag := (token["tag"] or "").lower()):
            continue
        if tag in _BLOCK_TAGS and fragments:
            yield from _build_line(fragments, link_chars, box, is_headline)
            fragments, link_chars = [], 0
        if token["end"]:
            close_tag(tag)
        elif tag not in _VOID_TAGS and not (
            token["attributes"].endswith("/") and tag not in _BLOCK_TAGS | {"a"}
        ):
            if tag in _BLOCK_TAGS:
                close_tag("p")
                stack[-1].box.holds_blocks = True
            if tag in _IMPLICITLY_CLOSED_TAGS and (stack[-1].tag == tag or tag == "a"):
                close_tag(tag)
            stack.append(
                _open_element(
                    stack[-1],
                    tag,
                    token["attributes"],
                    open_tags["article"] + open_tags["main"] > 0,
                )
            )
            open_tags[tag] += 1
    if fragments:
        yield from _build_line(fragments, link_chars, box, is_headline)


def _decode_entities(text: str) -> str:
    return html.unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text


def _build_line(
    fragments: list[str], link_chars: int, box: Box, is_headline: bool
) -> Iterator[Line]:
    if text := _SPACES.sub(" ", "".join(fragments)).strip(" "):
        yield Line(text, max(len(text) - link_chars, 0), box, is_headline)


def _open_element(
    parent: _Element, tag: str, raw_attributes: str, in_content: bool
) -> _Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    box = parent.box
    if tag in _LAYOUT_TAGS:
        box = Box(box, attributes.get("class") or tag, box.article)
        box.article = box if tag == "article" else box.article
    # Some sites wrap the whole page in a form, or in a container named after its sidebar.
    is_content = tag == "main" or (tag == "article" and parent.hidden_by == "form")
    inherited_hidden_by = "" if is_content else parent.hidden_by
    return _Element(
        tag,
        box,
        inherited_hidden_by
        or (tag if _is_boilerplate(tag, attributes, in_content) else ""),
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], in_content: bool) -> bool:
    if tag in _BOILERPLATE_TAGS or "hidden" in attributes:
        return True
    if tag in ("html", "body", "main") or not (attributes or tag == "header"):
        return False
    if "display:none" in attributes.get("style", "").lower().replace(" ", ""):
        return True
    # Ignore heading ids, which are usually slugs of the heading text.
    attribute_keys = (
        ("class", "role") if re.fullmatch("h[1-6]", tag) else ("class", "role", "id")
    )
    names = " ".join(
        [tag, *(attributes.get(key, "") for key in attribute_keys)]
    ).split()
    word_sets = ({word.lower() for word in _NAME_WORD.findall(name)} for name in names)
    words = set().union(
        *(word_set for word_set in word_sets if not word_set & _MODIFIER_WORDS)
    )
    is_page_header = "header" in words and not in_content and not words & _ARTICLE_WORDS
    return is_page_header or bool(words & _BOILERPLATE_WORDS)
