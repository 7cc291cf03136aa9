"""Column expressions to find, summarize and redact text spans. Offsets are in code points, end exclusive.

Taking a substring scans the string from the start, so these expressions avoid slicing the full text once per span.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    concat_ws,
    floor,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from hedgerow.llm.expressions import bind, prefix_scan

REDACTION_MARK = "[REDACTED]"

# Maximum number of context characters captured on each side of a match.
_CONTEXT_CHARS = 32

_PAGE_CHARS = 1024


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a pattern as structs of ``start, end, value, before, after``.

    ``before`` and ``after`` hold the surrounding context, which never extends into another match. The pattern must not
    match the empty string.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
            )

        offset_deltas = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(prefix_scan(offset_deltas, lambda a, b: a + b), build_match)

    def locate_matches_or_empty(values: Column) -> Column:
        matches = bind(split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return when(size(values) > 0, matches).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), locate_matches_or_empty)


def span(kind: Column, match: Column, by_rule: Column) -> Column:
    """Build a span struct of ``kind, start, end, by_rule``. ``by_rule`` is true for rule matches, false for model ones."""
    start = match["start"].alias("start")
    end = match["end"].alias("end")
    return struct(kind.alias("kind"), start, end, by_rule.alias("by_rule"))


def sort_spans(spans: Column, key: Callable[[Column], Sequence[Column]]) -> Column:
    keyed = transform(
        spans, lambda s: struct(array(*key(s)).alias("key"), s.alias("span"))
    )
    return transform(sort_array(keyed), lambda pair: pair["span"])


def summarize_spans(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return report columns: ``n_<kind>`` and ``base_sha256`` for rule-based spans, and all ``spans`` as one string."""

    def serialize(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter(spans, lambda s: s["by_rule"])
    return [
        *map(count_kind, kinds),
        sha2(serialize(rule_spans), 256).alias("base_sha256"),
        serialize(spans).alias("spans"),
    ]


def redact(text: Column, spans: Column, marker: str = REDACTION_MARK) -> Column:
    """Replace each span in the text with ``marker``, merging adjacent or overlapping spans."""

    def slice_pages(pages: Column, start: Column, end: Column) -> Column:
        first_page = floor(start / _PAGE_CHARS)
        last_page = floor(end / _PAGE_CHARS)
        page_text = array_join(
            F.slice(
                pages,
                (first_page + 1).cast("int"),
                (last_page - first_page + 1).cast("int"),
            ),
            "",
        )
        return substring(page_text, start % _PAGE_CHARS + 1, end - start)

    def join_gaps(pages: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def get_gap_before(s: Column, i: Column) -> Column:
            start = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                (i == 0) | (s["start"] > start), slice_pages(pages, start, s["start"])
            )

        tail = substr(text, array_max(max_ends) + 1)
        return concat_ws(marker, transform(sorted_spans, get_gap_before), tail)

    def replace_spans(sorted_spans: Column) -> Column:
        pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
        ends = prefix_scan(transform(sorted_spans, lambda s: s["end"]), greatest)
        return bind(
            struct(pages.alias("pages"), ends.alias("ends")),
            lambda v: join_gaps(v.pages, sorted_spans, v.ends),
        )

    spans_by_start = sort_spans(spans, lambda s: [s["start"]])
    return bind(
        spans_by_start,
        lambda sorted_spans: when(
            size(sorted_spans) > 0, replace_spans(sorted_spans)
        ).otherwise(text),
    )
