"""Parse possibly malformed HTML into an element tree, inferring the end tags that HTML allows authors to omit."""

import html
import re
from collections.abc import Container, Iterator
from dataclasses import dataclass, field


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("tbody tfoot thead")
BLOCKS = (
    _tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li listing main nav p pre search section summary table xmp"
    )
    | HEADINGS
    | LISTS
)
TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("caption tr")
_FORMATTING = _tag_set("a b big code em font i nobr s small span strike strong tt u")
_VOID = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT = _tag_set("iframe noembed noframes noscript script style textarea title xmp")

# Scope boundaries: explicit and implied end tags cannot close elements outside these.
_SCOPE = CELLS | _tag_set("caption object table template")
_TABLE_SCOPE = _tag_set("table template")
_INLINE_SCOPE = _SCOPE | BLOCKS

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "a": (_tag_set("a"), _INLINE_SCOPE),
    "li": (_tag_set("li"), _SCOPE | LISTS),
    "option": (_tag_set("option"), _INLINE_SCOPE),
    "tr": (CELLS | _tag_set("caption colgroup tr"), _TABLE_SCOPE),
    **dict.fromkeys(["dd", "dt"], (_tag_set("dd dt"), _SCOPE | {"dl"})),
    **dict.fromkeys(["rp", "rt"], (_tag_set("rp rt"), _INLINE_SCOPE)),
    **dict.fromkeys(HEADINGS, (HEADINGS, _INLINE_SCOPE)),
    **dict.fromkeys(CELLS, (CELLS | _tag_set("caption colgroup"), _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS, (TABLE_PARTS | {"colgroup"}, _TABLE_SCOPE)),
}

# As in browsers, elements nested deeper than this become siblings. No text is lost.
_MAX_DEPTH = 128

_MARKUP = re.compile(
    r"""<(?:
        (?P<closing>/?) (?P<tag>[A-Za-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
        | !-- (?:-?>|.*?(?:--!?>|\Z))
        | [!?/] [^>]*+ >?
    )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_LONG_NUMBER_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def parse_html(markup: str) -> Element:
    """Parse a page and return its root element. Accepts any string and runs in linear time."""
    stack = [Element("")]
    for token in _tokens(
        markup.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("\ufeff")
    ):
        if isinstance(token, str):
            stack[-1].children.append(token)
        elif isinstance(token, Element):
            _open(stack, token)
        else:
            _close_element(stack, *token)
    return stack[0]


def _tokens(markup: str) -> Iterator[str | Element | tuple[str]]:
    """Yield text as strings, start tags as empty elements, and end tags as ``(name,)`` tuples."""
    position = 0
    while match := _MARKUP.search(markup, position):
        if match.start() > position:
            yield _unescape(markup[position : match.start()])
        closing, tag, attributes = match.groups("")
        tag, position = tag.lower(), match.end()
        if closing:
            yield (tag,)
        elif tag:
            pairs = reversed(_ATTRIBUTE.findall(attributes))
            yield Element(
                tag, {name.lower(): _unescape("".join(value)) for name, *value in pairs}
            )
            if tag in _RAW_TEXT:
                end = _RAW_TEXT_END[tag].search(markup, position).start()
                yield (
                    _unescape(markup[position:end])
                    if tag in ("textarea", "title")
                    else markup[position:end]
                )
                position = end
            elif tag in ("math", "svg") and attributes.endswith("/"):
                yield (tag,)
    yield _unescape(markup[position:])


def _unescape(text: str) -> str:
    # Truncate numeric references: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
    return (
        html.unescape(_LONG_NUMBER_REFERENCE.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _open(stack: list[Element], element: Element) -> None:
    tag = element.tag
    # <head> can be skipped: its valid children are never rendered, and any other content would close it.
    if (
        tag == "head"
        or tag in TABLE_PARTS
        and not _find_open_element(stack, ("table",), ())
    ):
        return
    if tag in BLOCKS and (depth := _find_open_element(stack, ("p",), _SCOPE)):
        del stack[depth:]
    while tag in _IMPLIED_END_TAGS and (
        depth := _find_open_element(stack, *_IMPLIED_END_TAGS[tag])
    ):
        del stack[depth:]
    if tag in CELLS and not _find_open_element(stack, ("tr",), _TABLE_SCOPE):
        _open(stack, Element("tr"))
    del stack[_MAX_DEPTH:]
    stack[-1].children.append(element)
    if tag not in _VOID:
        stack.append(element)


def _close_element(stack: list[Element], tag: str) -> None:
    if tag in ("body", "html"):
        return
    depth = _find_open_element(
        stack, (tag,), _TABLE_SCOPE if tag == "table" or tag in TABLE_PARTS else _SCOPE
    )
    if (
        depth
        and tag in _FORMATTING
        and any(element.tag in BLOCKS for element in stack[depth:])
    ):
        # For misnested tags such as <b><p></b>, close the formatting element but leave the inner block open.
        del stack[depth]
    elif depth:
        del stack[depth:]
    elif tag in ("br", "p"):
        stack[-1].children.append(Element(tag))


def _find_open_element(
    stack: list[Element], tags: Container[str], boundary_tags: Container[str]
) -> int:
    """Return the depth of the innermost open element matching ``tags``, or 0 if none is in scope."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags:
            return depth
        if stack[depth].tag in boundary_tags:
            break
    return 0
