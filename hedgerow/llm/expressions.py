"""Column expressions shared by the operators that run entirely in the JVM."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    lower,
    lpad,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    split,
    transform,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"


def quoted(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def normalize_text(column: str = "text") -> Column:
    """Normalize an operator's input text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def extract_words(text: Column) -> Column:
    """Extract the words delimited by ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima over an array of non-negative numbers.

    The stride doubles on each pass. Appending to an accumulator would copy it per element and take quadratic time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        last_step = log2(greatest(size(array), lit(1)) + 0.5).cast("int")
        return aggregate(sequence(lit(0), last_step), array, scan_step)

    return bind(values, scan)


def uniform(*keys: Column) -> Column:
    """Hash the keys to a uniform value in the open interval (0, 1) that is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def to_hex64(value: Column) -> Column:
    """Format a 64-bit integer as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(value), 16, "0"))


def array_literal(numbers: Iterable[float], element_type: str) -> Column:
    """Build a non-empty constant array from a single literal. One expression per element would bloat the query plan."""
    return split(lit(",".join(map(str, numbers))), ",").cast(f"array<{element_type}>")
