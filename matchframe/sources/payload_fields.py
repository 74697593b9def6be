"""Detect schema drift by checking every value in the landed payloads against its expected type.

Regular flattening is lenient: missing or unparseable measures become 0, and such IDs become null. Its output therefore
cannot show that the API has renamed a field or changed its type. This module instead expands payloads level by level,
to the depth of their declared schemas. This takes one pass without a shuffle and also finds undeclared keys.
"""

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from matchframe.columns import GOALIE_MEASURES, SKATER_MEASURES
from matchframe.functions.dates import parse_day
from matchframe.functions.documents import is_json_object, tag_scalars
from matchframe.functions.numbers import is_decimal_text, parse_whole
from matchframe.sources.payloads import (
    PAYLOAD_SCHEMAS,
    RESPONSE_COLUMNS,
    API_FIELD_NAMES,
)

PARSE_OUTCOMES = ["read", "coerced", "missing", "unreadable"]
_EXPECTED_BY_NAME = {
    "id": "id",
    "gamePk": "id",
    "date": "day",
    "firstYearOfPlay": "year",
}
_EXPECTED_BY_TYPE = {
    StructType: "object",
    MapType: "object",
    ArrayType: "list",
    StringType: "text",
    VariantType: "measure",
}
_PLAYER_STAT_FIELDS = [
    API_FIELD_NAMES.get(name, name)
    for name in ("games", *SKATER_MEASURES, *GOALIE_MEASURES)
]
_SOURCE_COLUMNS = [*RESPONSE_COLUMNS, "endpoint"]


def flatten_payload_values(responses_df: DataFrame) -> DataFrame:
    """Return one row per value in each JSON object payload, plus one per declared field missing from an object.

    ``path`` has the form ``schedule.dates[].games[].gamePk``. ``expected`` is ``object``, ``list``, ``id``,
    ``measure``, ``day``, ``year`` or ``text``. ``outcome`` is one of:

    * ``read``: the value has the expected type;
    * ``coerced``: the value is a quoted measure, or a non-string where text is expected;
    * ``missing``: the value is absent or null;
    * ``unreadable``: anything else.

    ``expected`` and ``outcome`` are null for undeclared keys. Undeclared and unreadable values are not expanded, so
    each error is reported once, at the level where it occurs. All array elements and duplicate keys are included.
    """
    schemas = {
        endpoint: DataType.fromDDL(ddl) for endpoint, ddl in PAYLOAD_SCHEMAS.items()
    }
    fields_by_path = {
        path: fields
        for endpoint, schema in schemas.items()
        for path, fields in _iter_schema_objects(endpoint, schema)
    }
    schema_lookup = F.from_json(
        F.lit(json.dumps(fields_by_path)), "map<string, map<string, string>>"
    )
    valid_df = responses_df.filter(
        F.col("endpoint").isin(list(PAYLOAD_SCHEMAS)) & is_json_object(F.col("payload"))
    )
    tagged_payload = tag_scalars(F.ltrim("payload", F.lit(" \t\r\n")))
    nodes_df = valid_df.select(
        *_SOURCE_COLUMNS,
        F.inline(
            F.array(_build_node(F.col("endpoint"), F.lit("object"), tagged_payload))
        ),
    )
    for _ in range(
        1 + max(path.count(".") + path.count("[]") for path in fields_by_path)
    ):
        nodes_df = _expand_nodes(nodes_df, schema_lookup)
    return nodes_df.select(
        *_SOURCE_COLUMNS,
        "path",
        "expected",
        _classify_parse_outcome(F.col("expected"), F.col("value")).alias("outcome"),
    )


def _iter_schema_objects(
    path: str, data_type: DataType
) -> Iterator[tuple[str, dict[str, str]]]:
    """Yield the path of each object in a schema and the expected types of its fields."""
    if isinstance(data_type, ArrayType):
        yield from _iter_schema_objects(f"{path}[]", data_type.elementType)
    elif isinstance(data_type, MapType):
        yield path, dict.fromkeys(_PLAYER_STAT_FIELDS, "measure")
    elif isinstance(data_type, StructType):
        default_types = {
            field.name: _EXPECTED_BY_TYPE[type(field.dataType)] for field in data_type
        }
        yield path, {
            name: _EXPECTED_BY_NAME.get(name, default_type)
            for name, default_type in default_types.items()
        }
        for field in data_type:
            yield from _iter_schema_objects(f"{path}.{field.name}", field.dataType)


def _build_node(
    path: Column, expected_type: Column, value: Column, is_new: bool = True
) -> Column:
    return F.struct(
        path.alias("path"),
        expected_type.alias("expected"),
        value.alias("value"),
        F.lit(is_new).alias("is_new"),
    )


def _expand_nodes(nodes_df: DataFrame, schema_lookup: Column) -> DataFrame:
    """Return all nodes plus the children of new nodes. Expanded values are truncated to their opening bracket."""
    path = F.col("path")
    expected_type = F.col("expected")
    value = F.col("value")
    is_object = F.col("is_new") & (expected_type == "object") & value.startswith("{")
    is_list = F.col("is_new") & (expected_type == "list") & value.startswith("[")
    parsed_df = nodes_df.withColumns(
        {
            "fields": F.when(is_object, schema_lookup[path]),
            "members": F.when(is_object, F.from_json(value, "map<string, string>")),
            "entries": F.when(is_list, F.from_json(value, "array<string>")),
        }
    ).withColumn(
        "names", F.transform(F.map_keys("members"), lambda key: F.substr(key, F.lit(2)))
    )

    def build_field_node(name: Column, field_value: Column) -> Column:
        return _build_node(
            F.concat(path, F.lit("."), name), F.col("fields")[name], field_value
        )

    # Append missing field names last, so that ``zip_with`` pads their values with nulls.
    field_names = F.concat("names", F.array_except(F.map_keys("fields"), "names"))
    field_nodes = F.zip_with(field_names, F.map_values("members"), build_field_node)
    element_nodes = F.transform(
        "entries",
        lambda element: _build_node(
            F.concat(path, F.lit("[]")), F.lit("object"), element
        ),
    )
    current_node = _build_node(
        path,
        expected_type,
        F.when(is_object | is_list, F.left(value, F.lit(1))).otherwise(value),
        is_new=False,
    )
    expanded_nodes = F.concat(
        F.array(current_node), F.coalesce(field_nodes, element_nodes, F.array())
    )
    return parsed_df.select(*_SOURCE_COLUMNS, F.inline(expanded_nodes))


def _classify_parse_outcome(expected_type: Column, value: Column) -> Column:
    """Return the outcome of parsing a tagged value as ``expected_type``."""
    string_value = F.when(value.startswith(":"), F.substr(value, F.lit(2)))
    numeric_text = F.when(
        string_value.isNull() & value.endswith(":"), F.substring_index(value, ":", 1)
    )
    type_checks = {
        "object": value.startswith("{"),
        "list": value.startswith("["),
        "id": numeric_text.try_cast("bigint").isNotNull(),
        "measure": F.abs(numeric_text.try_cast("double")) < 2.0**63,
        "day": parse_day(string_value).isNotNull(),
        "year": parse_whole(F.coalesce(string_value, numeric_text), "int").isNotNull(),
        "text": string_value.isNotNull(),
    }
    outcome = F.when(expected_type.isNull(), None).when(value.isNull(), "missing")
    for type_name, is_valid in type_checks.items():
        outcome = outcome.when((expected_type == type_name) & is_valid, "read")
    is_coerced = (expected_type == "text") | (
        (expected_type == "measure") & is_decimal_text(string_value)
    )
    return outcome.when(is_coerced, "coerced").otherwise("unreadable")
