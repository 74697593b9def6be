"""JSON parsing that rejects malformed syntax but tolerates schema mismatches.

``from_json`` returns partial results for truncated documents and ignores trailing content. To detect both,
each payload is wrapped in an envelope, ``{"body":[sentinel,...,sentinel]}``. The sentinels hold a checksum
of the payload, so the payload can't spoof them. The parser finds both sentinels with exactly one element
between them only if the payload is a single, complete JSON value.

``from_json`` also drops an entire array if one element has the wrong type. A valid payload that doesn't match the
schema is therefore reparsed, reading array elements as strings and parsing each separately. Because this makes a
string indistinguishable from the number or object it contains, scalars are first *tagged* with their type:
``"7"`` becomes ``":7"`` and ``7`` becomes ``"7:"``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Options that preserve microsecond timestamp precision in ``to_json`` and ``from_json``.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
_OBJECT_START_PATTERN = r"\A\s*+\{"
_STRING_CONTENT_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NUMBER_PATTERN = "-?[0-9][0-9.eE+-]*+"


def is_json(payload: Column) -> Column:
    """Return whether the entire payload is a single valid JSON value. Never null."""
    return _eval_once(
        _parse_with_envelope(payload, "string"),
        lambda envelope: _is_fully_parsed(
            envelope, envelope["body"], _checksum_sentinel(payload)
        ),
    )


def is_json_object(payload: Column) -> Column:
    """Return whether the entire payload is a single valid JSON object, regardless of its keys. Never null."""
    return payload.rlike(_OBJECT_START_PATTERN).eqNullSafe(True) & is_json(payload)


def parse_object(payload: Column, schema: str) -> Column:
    """Parse the payload into an array of one ``schema`` struct, or an empty array if it isn't a JSON object.

    Exploding the result parses and filters in one step. The schema may nest structs, arrays of structs and maps of
    scalars. A type mismatch nulls only the affected value, so an array keeps its length and its other elements.
    Duplicate struct fields resolve to the last value, and duplicate map keys to the first.
    """
    struct_type = DataType.fromDDL(schema)
    schema_with_checksum = schema.replace("struct<", "struct<frame_seal: bigint, ", 1)

    def extract_document(envelope: Column) -> Column:
        parsed = F.get(envelope["body"], 1)
        matches_schema = (
            _is_fully_parsed(
                envelope, envelope["body"]["frame_seal"], F.xxhash64(payload)
            )
            & parsed.isNotNull()
        )
        fallback = _parse_tagged_object(tag_scalars(payload), struct_type)
        return F.when(matches_schema, parsed.dropFields("frame_seal")).when(
            is_json_object(payload), fallback
        )

    return F.array_compact(
        F.transform(
            F.array(_parse_with_envelope(payload, schema_with_checksum)),
            extract_document,
        )
    )


def _eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _checksum_sentinel(payload: Column) -> Column:
    return F.concat(
        F.lit('{"frame_seal":'), F.xxhash64(payload).cast("string"), F.lit("}")
    )


def _parse_with_envelope(payload: Column, schema: str) -> Column:
    body = F.concat_ws(
        ",", _checksum_sentinel(payload), payload, _checksum_sentinel(payload)
    )
    return F.from_json(
        F.concat(F.lit('{"body":['), body, F.lit("]}")),
        f"body array<{schema}>, flaw string",
        _STRICT_JSON_OPTIONS,
    )


def _is_fully_parsed(envelope: Column, sentinels: Column, expected: Column) -> Column:
    sentinels_match = (
        (F.size(sentinels) == 3)
        & (F.get(sentinels, 0) == expected)
        & (F.get(sentinels, 2) == expected)
    )
    return (envelope["flaw"].isNull() & sentinels_match).eqNullSafe(True)


def tag_scalars(json: Column) -> Column:
    """Tag scalars in valid JSON: prefix strings and keys with a colon, and quote numbers with a trailing colon."""
    return F.regexp_replace(
        json, f'"({_STRING_CONTENT_PATTERN})"|({_NUMBER_PATTERN})', '"$2:$1"'
    )


def _untag_json(value: Column) -> Column:
    """Restore the JSON text of a tagged non-string value."""
    return F.regexp_replace(
        value, rf'("):({_STRING_CONTENT_PATTERN}")|"({_NUMBER_PATTERN}):"|:\z', "$1$2$3"
    )


def _parse_tagged_object(tagged_json: Column, schema: StructType) -> Column:
    raw_struct = F.from_json(
        F.when(tagged_json.rlike(_OBJECT_START_PATTERN), tagged_json),
        _to_string_schema(schema),
    )
    return _eval_once(raw_struct, lambda parsed: _cast_parsed_value(parsed, schema))


def _to_string_schema(data_type: DataType) -> DataType:
    """Return the schema with tagged field names and with all leaves and array elements typed as strings."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f":{field.name}", _to_string_schema(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, MapType):
        return MapType(StringType(), StringType())
    return ArrayType(StringType()) if isinstance(data_type, ArrayType) else StringType()


def _cast_parsed_value(value: Column, data_type: DataType) -> Column:
    """Cast a value parsed with a schema from :func:`_to_string_schema` to its target type."""
    if isinstance(data_type, StructType):
        fields = [
            _cast_parsed_value(value[f":{field.name}"], field.dataType).alias(
                field.name
            )
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _parse_tagged_object(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        keys = F.array_distinct(F.map_keys(value))
        entries = F.transform(
            keys,
            lambda key: F.struct(
                F.substr(key, F.lit(2)),
                _cast_parsed_value(value[key], data_type.valueType),
            ),
        )
        return F.map_from_entries(entries)
    is_string = value.startswith(":")
    content = F.substr(value, F.lit(2))
    if isinstance(data_type, StringType):
        return F.when(is_string, content).otherwise(_untag_json(value))
    return (
        F.when(is_string, content.cast("variant"))
        .otherwise(F.try_parse_json(_untag_json(value)))
        .try_cast(data_type)
    )
