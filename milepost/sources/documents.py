"""Strict JSON parsing.

Spark's JSON functions are lenient: they accept single quotes, ignore trailing content and coerce
numbers to strings. Device payloads need exact validation, so here a document is valid only if the
entire string is JSON, and a field with the wrong JSON type is read as null.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    create_map,
    expr,
    format_string,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substring_index,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from milepost.functions.nulls import is_true
from milepost.scale.evaluation import computed_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps Spark variant types to JSON types. All unlisted types are numbers.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}
# Variant types accepted for each boolean or numeric schema type.
_COMPATIBLE_VARIANT_TYPES = {
    "boolean": "BOOLEAN",
    "bigint": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE",
}


def with_document(df: DataFrame, json_col: str) -> DataFrame:
    """Parse ``json_col`` into a variant column ``doc``, null unless it is exactly one JSON value.

    Use this when the keys are not known in advance; :func:`with_fields` is faster.
    """
    _allow_duplicate_keys(df)
    parsed_df = computed_once(df, "doc", _parse_with_sentinel(json_col))
    return computed_once(parsed_df, "doc", _unwrap_with_sentinel(col("doc"), json_col))


def with_fields(df: DataFrame, json_col: str, schema: str) -> DataFrame:
    """Parse ``json_col`` with ``schema``, adding the columns ``fields`` and ``well_formed``.

    The input is well formed if it is exactly one JSON object or ``null``; ``fields`` is null unless
    it is an object. Numeric, boolean and struct fields are null on a type mismatch. To type-check
    strings too, pass the schema through :func:`strings_to_variants` and read them with
    :func:`variant_as_string`. For duplicate keys the last value is used, even if only an earlier
    one has the right type.
    """
    _allow_duplicate_keys(df)
    # Wrap the input in an array between two sentinels holding its own hash, which it cannot
    # contain. Both sentinels end up at the expected indexes only if the input is a single value.
    json_hash = xxhash64(json_col)
    sentinel = concat(lit('{"_seal":'), json_hash.cast("string"), lit("}"))
    wrapped_json = concat(
        lit('{"items":['), sentinel, lit(","), json_col, lit(","), sentinel, lit("]}")
    )
    item_schema = f"struct<{schema}, _seal bigint>"
    wrapper_schema = f"items array<{item_schema}>, _doubt string"
    parsed = from_json(
        wrapped_json,
        wrapper_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_doubt"},
    )

    # from_json flags both type mismatches and malformed JSON as corrupt records. Only those few
    # rows are parsed a second time to distinguish the two cases.
    items = col("_parsed.items")
    sentinel_checks = [get(items, index)["_seal"] == json_hash for index in (0, 2)]
    is_single_value = (size(items) == 3) & sentinel_checks[0] & sentinel_checks[1]
    fast_result = struct(
        is_true(is_single_value).alias("ok"),
        when(is_single_value, get(items, 1)).alias("fields"),
    )
    # Spark skips codegen for lambda bodies, so this rare fallback does not slow the fast path.
    fields_sql = _type_checked_sql(
        "get(_parsed.items, 1)", "_sure", StructType.fromDDL(item_schema)
    )
    result_sql = (
        f"named_struct('ok', {_is_object_sql('_sure')}, 'fields', {fields_sql})"
    )
    fallback_result = expr(f"transform(array(_variant), _sure -> {result_sql})[0]")
    is_corrupt = col("_parsed._doubt").isNotNull()
    return (
        df.withColumn("_parsed", parsed)
        .withColumn(
            "_variant",
            when(
                is_corrupt,
                _unwrap_with_sentinel(_parse_with_sentinel(json_col), json_col),
            ),
        )
        .transform(
            computed_once,
            "_read",
            when(is_corrupt, fallback_result).otherwise(fast_result),
        )
        .withColumns({"well_formed": col("_read.ok"), "fields": col("_read.fields")})
        .drop("_parsed", "_variant", "_read")
    )


def strings_to_variants(schema: str) -> str:
    """Replace string types in ``schema`` with variant so that their JSON type can be checked."""
    return re.sub(r"\bstring\b", "variant", schema)


def variant_as_string(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def get_variant(doc: Column, path: str) -> Column:
    """Return the variant at ``path``, or null if it is missing."""
    return try_variant_get(doc, path, "variant")


def members(doc: Column, path: str = "$") -> Column:
    """Return the object at ``path`` as a map of variants, or null if it is not an object."""
    return try_variant_get(doc, path, "map<string, variant>")


def is_object(doc: Column, path: str = "$") -> Column:
    """Return whether the value at ``path`` is a JSON object."""
    return try_variant_get(doc, path, "struct<>").isNotNull()


def blank_json_values(json_col: Column | str) -> Column:
    """Replace numeric field values with 0 and strings that have no escapes with empty strings.

    Keys, types and validity are preserved: a quote that follows a letter or digit always closes
    a string, so the patterns can only match directly after a key.
    """
    key_end_pattern = r'":(?<=\w":) ?'
    number = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?=[,}\s])"
    plain_string = r'"[^"\\\x00-\x1f]*"'
    zeroed = regexp_replace(json_col, key_end_pattern + number, '":0')
    return regexp_replace(zeroed, key_end_pattern + plain_string, '":""')


def json_type(value: Column) -> Column:
    """Return the variant's JSON type: object, array, string, boolean, null or number."""
    type_map = create_map(*(lit(name) for pair in _JSON_TYPES.items() for name in pair))
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(try_element_at(type_map, variant_type), lit("number"))


def to_json_literal(text: Column) -> Column:
    """Encode a string as a JSON literal. SQL null becomes ``null``."""
    return btrim(to_json(array(text)), lit("[]"))


def two_decimals(number: Column) -> Column:
    """Format a double to two decimal places, rounding half away from zero with no negative zero."""
    overflow_fallback = when(number.isNotNull(), format_string("%.2f", number))
    return coalesce(number.try_cast("decimal(38, 2)").cast("string"), overflow_fallback)


def _parse_with_sentinel(json_col: str) -> Column:
    """Parse ``[input, sentinel]``. The sentinel is the input's hash, which it cannot contain."""
    sentinel = xxhash64(json_col).cast("string")
    return try_parse_json(concat(lit("["), json_col, lit(","), sentinel, lit("]")))


def _unwrap_with_sentinel(wrapped: Column, json_col: str) -> Column:
    """Return the parsed value if the sentinel is at index 1, which rules out trailing content."""
    sentinel_matches = try_variant_get(wrapped, "$[1]", "bigint") == xxhash64(json_col)
    return when(sentinel_matches, get_variant(wrapped, "$[0]"))


def _type_checked_sql(value: str, doc: str, data_type: DataType) -> str:
    """Build SQL that nulls the parts of ``value`` with a different JSON type in variant ``doc``.

    On a type mismatch, from_json skips the field and keeps an earlier value with the same key.
    """
    if isinstance(data_type, StructType):
        struct_args = []
        for field in data_type:
            child_exprs = (
                f"{value}.`{field.name}`",
                f"try_variant_get({doc}, '$[\"{field.name}\"]')",
            )
            struct_args += [
                f"'{field.name}'",
                _type_checked_sql(*child_exprs, field.dataType),
            ]
        is_valid = f"{value} is not null and {_is_object_sql(doc)}"
        return f"if({is_valid}, named_struct({', '.join(struct_args)}), null)"
    if isinstance(data_type, ArrayType):
        element = f"_element{len(doc)}"
        index = f"_place{len(doc)}"
        child_exprs = element, f"try_variant_get({doc}, concat('$[', {index}, ']'))"
        lambda_sql = f"({element}, {index}) -> {_type_checked_sql(*child_exprs, data_type.elementType)}"
        is_array = f"try_variant_get({doc}, '$', 'array<variant>') is not null"
        return f"if({is_array}, transform({value}, {lambda_sql}), null)"
    if compatible_types := _COMPATIBLE_VARIANT_TYPES.get(data_type.simpleString()):
        return (
            f"if(schema_of_variant({doc}) rlike '^({compatible_types})', {value}, null)"
        )
    return value


def _is_object_sql(doc: str) -> str:
    return f"try_variant_get({doc}, '$', 'struct<>') is not null"


def _allow_duplicate_keys(df: DataFrame) -> None:
    """Configure the session to accept duplicate keys, which JSON allows but Spark rejects."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
