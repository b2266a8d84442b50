"""Column expressions for interpreting source relations and their evidence."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    equal_null,
    expr,
    get,
    lit,
    split,
    translate,
    upper,
    when,
)

from edgewright.functions.text import (
    PLACEHOLDER,
    clean_text,
    coerce_integer,
    fold,
    sanitize_rel_type,
)
from edgewright.schemas import KEY_LISTS

POSITIVE = "positive"
NEGATIVE = "negative"


def array_endpoint(keys: Column | str, position: int = 1) -> Column:
    """Return the element at a 1-based position, or null if the array is null or too short."""
    return get(keys, position - 1)


def split_endpoint_pair(text: Column | str) -> tuple[Column, Column]:
    """Parse the first two ids of a key list like `[10, 20]`; each is null if missing or invalid."""
    parts = split(translate(text, "[]", ""), ",", 3)
    return coerce_integer(array_endpoint(parts, 1)), coerce_integer(
        array_endpoint(parts, 2)
    )


def is_directed() -> Column:
    """Check whether the relation has both a start node and an end node."""
    return expr("get(inkey, 0) IS NOT NULL AND get(outkey, 0) IS NOT NULL")


def is_undirected() -> Column:
    """Check whether the relation has no start or end node, so `inoutkey` holds its endpoints."""
    return expr("get(inkey, 0) IS NULL AND get(outkey, 0) IS NULL")


def is_attribute() -> Column:
    """Check whether the relation is an ontology relation, such as is-a. Never null."""
    return equal_null("attributes", "id")


def endpoints() -> tuple[Column, Column]:
    """Return the two endpoints of a directed or undirected relation, in stored order."""
    undirected = is_undirected()
    return (
        when(undirected, array_endpoint("inoutkey", 1)).otherwise(
            array_endpoint("inkey")
        ),
        when(undirected, array_endpoint("inoutkey", 2)).otherwise(
            array_endpoint("outkey")
        ),
    )


def participants() -> Column:
    """Return the distinct node ids in the relation's three key lists; may include one null."""
    return array_distinct(concat(*[coalesce(name, array()) for name in KEY_LISTS]))


def relation_type() -> Column:
    """Return the normalized relation type used in the output graph."""
    return upper(coalesce(clean_text("controltype"), lit(PLACEHOLDER)))


def attribute_type(text: Column | str = "relationship") -> Column:
    """Return the cleaned type of an attribute relation, preserving case; null if missing."""
    return sanitize_rel_type(clean_text(text))


def effect_sign() -> Column:
    """Normalize `effect` to `positive` or `negative`, ignoring case and padding; otherwise null."""
    effect = fold("effect")
    return when(effect.isin(POSITIVE, NEGATIVE), effect)
