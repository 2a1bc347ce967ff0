"""Strict JSON parsing.

On its own ``from_json`` is too permissive: it accepts single quotes, ignores trailing content, and
returns partial results for truncated documents. To detect malformed input, the text is parsed as the
first element of a two-element array. The second is a sentinel containing a random marker, which the parser
finds at that position only if the text is exactly one JSON value.
"""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    size,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_END_MARKER = f"end{uuid.uuid4().hex}"


class _Sentinel(NamedTuple):
    """A sentinel's JSON text, a type that fits it and the document, and functions to detect and strip the marker."""

    text: str
    data_type: DataType
    is_found: Callable[[Column], Column]
    unmarked: Callable[[Column], Column] = lambda value: value


def _build_sentinel(data_type: DataType) -> _Sentinel:
    if isinstance(data_type, StructType):
        extended_type = StructType(
            [*data_type.fields, StructField(_END_MARKER, StringType())]
        )
        return _Sentinel(
            f'{{"{_END_MARKER}":""}}',
            extended_type,
            lambda row: row[_END_MARKER] == "",
            lambda row: row.dropFields(_END_MARKER),
        )
    if isinstance(data_type, ArrayType):
        element_sentinel = _build_sentinel(data_type.elementType)
        return _Sentinel(
            f"[{element_sentinel.text}]",
            ArrayType(element_sentinel.data_type),
            lambda items: element_sentinel.is_found(get(items, 0)),
            lambda items: transform(items, element_sentinel.unmarked),
        )
    if isinstance(data_type, MapType):
        return _Sentinel(
            f'{{"{_END_MARKER}":null}}',
            data_type,
            lambda map_col: map_contains_key(map_col, _END_MARKER),
        )
    return _Sentinel(f'"{_END_MARKER}"', data_type, lambda text: text == _END_MARKER)


def _parse(
    text: Column | str,
    data_type: DataType,
    callback: Callable[[Column, Column, Column], Column],
) -> Column:
    """Parse the text once and return ``callback(document, is_complete, is_corrupt)``."""
    sentinel = _build_sentinel(data_type)
    wrapped_json = concat(
        lit(f'{{"{_END_MARKER}":['), text, lit(f",{sentinel.text}]}}")
    )
    schema = (
        StructType()
        .add(_END_MARKER, ArrayType(sentinel.data_type))
        .add("corrupt", StringType())
    )

    def unwrap(envelope: Column) -> Column:
        is_complete = (size(envelope[_END_MARKER]) == 2) & sentinel.is_found(
            get(envelope[_END_MARKER], 1)
        )
        return callback(
            sentinel.unmarked(get(envelope[_END_MARKER], 0)),
            is_complete,
            envelope["corrupt"].isNotNull(),
        )

    return transform(
        array(from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)), unwrap
    )[0]


def is_well_formed(text: Column | str) -> Column:
    """Check whether the text is exactly one complete JSON value. Returns false for null."""
    return _parse(
        text,
        StringType(),
        lambda _, is_complete, is_corrupt: (is_complete & ~is_corrupt).eqNullSafe(True),
    )


def parse_payload(
    text: Column | str, data_type: str, exact_types: bool = False
) -> Column:
    """Parse JSON as ``data_type``, returning null if it is malformed or has a different top-level type.

    Unknown fields are ignored and missing fields are null. A field with a type mismatch is also null,
    or makes the whole document null if ``exact_types`` is set.
    """

    def validate(document: Column, is_complete: Column, is_corrupt: Column) -> Column:
        # Type mismatches and syntax errors both mark a record corrupt, so reparse only those to tell them apart.
        return when(
            is_complete
            & (~is_corrupt if exact_types else ~is_corrupt | is_well_formed(text)),
            document,
        )

    return _parse(text, DataType.fromDDL(data_type), validate)
