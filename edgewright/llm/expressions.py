"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    transform,
    try_divide,
    when,
)

# Word delimiters: the space and U+0009 to U+000D. Equivalent to `\s` in Spark regexes.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def null_to_empty(column: Column | str) -> Column:
    """Replace nulls with the empty string."""
    return coalesce(column, lit(""))


def split_words(text: Column) -> Column:
    """Split text into whitespace-delimited words."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it per element in any higher-order function that uses it.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def indexes(length: Column) -> Column:
    """Return the integers from 0 to `length - 1`, or an empty array if `length` is not positive."""
    return when(length > 0, sequence(lit(0), length - 1)).otherwise(array())


def sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Check by binary search whether an ascending array contains `value`. False for null arrays."""

    def binary_search(target: Column) -> Column:
        def advance(index: Column, bit: Column) -> Column:
            next_index = index + call_function("shiftleft", lit(1), bit)
            return when(get(sorted_array, next_index) <= target, next_index).otherwise(
                index
            )

        bits = sequence(log2(array_size(sorted_array)).cast("int") + 1, lit(0))
        return get(sorted_array, aggregate(bits, lit(0), advance)) == target

    return coalesce(let(value, binary_search), lit(False))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
