"""Resolve an element's CSS declarations from its ``style`` attribute and the page's embedded style sheets."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

from hedgerow.llm.html_tree import Element

#: Values that hide text, keyed by CSS property.
HIDDEN_CSS_VALUES = {"display": ("none",), "visibility": ("collapse", "hidden")}

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_PLAIN_SELECTOR = re.compile(r"([A-Za-z][\w-]*+)?([.#][\w-]++)?")
_SELECTOR_PART = re.compile(r"(?:^|[.#])[\w-]++")
_COMBINATOR = re.compile(r"[\s>+~]")

_INLINE_SPECIFICITY = 1000


class StyleSheet:
    """The CSS cascade for the selectors ``tag``, ``.class``, ``#id``, ``tag.class`` and ``tag#id``.

    All other rules depend on context, such as ancestors, hover state or viewport width. To avoid dropping visible text,
    they never hide an element, and any element they might show is treated as visible.
    """

    def __init__(self, sheets: Iterable[str]):
        self._ranked: dict[str, dict[str, tuple]] = defaultdict(dict)
        self._revealed: set[tuple[str, str]] = set()
        rules = (rule for sheet in sheets for rule in _iter_rules(sheet))
        for order, (selectors, body, is_conditional) in enumerate(rules):
            if declarations := _parse_declarations(body):
                for selector in selectors.split(","):
                    self._add(selector.strip(), declarations, order, is_conditional)

    def declarations(self, element: Element) -> dict[str, str]:
        """Return each property's cascaded value, resolved by importance, then specificity, then source order."""
        inline = (
            _parse_declarations(element.attributes["style"])
            if "style" in element.attributes
            else {}
        )
        candidates = [
            ((important, _INLINE_SPECIFICITY, 0, value), name)
            for name, (important, value) in inline.items()
        ]
        # Skip style sheet rules for html and body: a fully hidden page only stays hidden until a script runs.
        if self._ranked and element.tag not in ("body", "html"):
            candidates += self._matching(element)
        return {name: rank[-1] for rank, name in sorted(candidates)}

    def _add(
        self,
        selector: str,
        declarations: dict[str, tuple[bool, str]],
        order: int,
        is_conditional: bool,
    ) -> None:
        plain_match = None if is_conditional else _PLAIN_SELECTOR.fullmatch(selector)
        for name, (important, value) in declarations.items():
            if plain_match:
                tag, qualifier = plain_match.groups("")
                specificity = (
                    100 * qualifier.startswith("#")
                    + 10 * qualifier.startswith(".")
                    + bool(tag)
                )
                # CSS separates inline menu items with padding, which plain text lacks, so keep them on separate lines.
                rank = (
                    important,
                    specificity,
                    order,
                    "revert" if value.startswith("inline") else value,
                )
                property_ranks = self._ranked[tag.lower() + qualifier]
                property_ranks[name] = max(property_ranks.get(name, rank), rank)
            elif name in HIDDEN_CSS_VALUES and value not in HIDDEN_CSS_VALUES[name]:
                self._revealed.update(
                    (part, name)
                    for part in _SELECTOR_PART.findall(_COMBINATOR.split(selector)[-1])
                )

    def _matching(self, element: Element) -> Iterator[tuple[tuple, str]]:
        classes = (f".{name}" for name in element.attributes.get("class", "").split())
        qualifiers = [*classes, f"#{element.attributes.get('id', '')}"]
        selectors = [
            element.tag,
            *qualifiers,
            *(element.tag + qualifier for qualifier in qualifiers),
        ]
        revealed = {
            name
            for name in HIDDEN_CSS_VALUES
            for selector in selectors
            if (selector, name) in self._revealed
        }
        for selector in selectors:
            for name, rank in self._ranked.get(selector, {}).items():
                if not (name in revealed and rank[-1] in HIDDEN_CSS_VALUES[name]):
                    yield rank, name


def _iter_rules(sheet: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, its body, and whether it is nested in another rule such as ``@media``."""
    selector_stack = []
    for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", sheet)):
        if brace == "{":
            selector_stack.append(text.rpartition(";")[2])
        elif selector_stack:
            selectors = selector_stack.pop()
            yield selectors, text, bool(selector_stack)


def _parse_declarations(body: str) -> dict[str, tuple[bool, str]]:
    """Map each property that affects text extraction to its ``!important`` flag and value."""
    declarations = {}
    for name, _, value in (
        declaration.partition(":") for declaration in body.lower().split(";")
    ):
        name, (value, important, _) = name.strip(), value.partition("!")
        if (
            name in (*HIDDEN_CSS_VALUES, "white-space")
            and bool(important) >= declarations.get(name, (False,))[0]
        ):
            declarations[name] = bool(important), value.strip()
    return declarations
