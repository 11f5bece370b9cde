"""Parse possibly malformed JSON with strict syntax validation and lenient per-field casting.

Each record is parsed once into a variant. Fields are then extracted as strings and cast
independently, so an invalid date or non-numeric price becomes null without affecting other fields.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    greatest,
    lit,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    sort_array,
    struct,
    transform,
    transform_values,
    translate,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'

# Spark session config that allows duplicate JSON keys, keeping the last value.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_NUMBER_PATTERN = r"-?\d+(\.\d+)?([eE][+-]?\d+)?"

# Accepted literal formats, quoted or unquoted, for each non-string type.
_LITERAL_PATTERNS = {
    BooleanType: r"true|false",
    IntegerType: r"-?\d+",
    LongType: r"-?\d+",
    DecimalType: _NUMBER_PATTERN,
    DoubleType: _NUMBER_PATTERN,
    TimestampNTZType: r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?",
}


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a single well-formed JSON object into uncast fields; return null for other input.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array before a sentinel that is only reached if nothing trails it.
    Objects with duplicate keys are only accepted if ``ALLOW_DUPLICATE_KEYS_CONF`` is enabled.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))

    def unwrap(parsed: Column) -> Column:
        is_complete = try_variant_get(parsed, "$[1]", "string") == sentinel
        return when(
            is_complete,
            try_variant_get(parsed, "$[0]", _to_raw_type(schema).simpleString()),
        )

    return _evaluate_once(wrapped, unwrap)


def parse_array(text: Column) -> Column:
    """Parse a single well-formed JSON array into string elements; return null for other input."""
    sentinel = xxhash64(text).cast("string")
    wrapped = from_json(
        concat(lit('{"elements":'), text, lit(',"marker":"'), sentinel, lit('"}')),
        "elements array<string>, marker string",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    return _evaluate_once(
        wrapped, lambda parsed: when(parsed["marker"] == sentinel, parsed["elements"])
    )


def split_array_elements(body: Column) -> Column:
    """Split the text between a JSON array's brackets into string elements, even if malformed."""
    parsed = parse_array(concat(lit("["), body, lit("]")))
    tokens = regexp_extract_all(
        body, lit(rf'(?s){JSON_STRING_PATTERN}|[^"\[\]{{}},]++|.'), 0
    )
    return coalesce(parsed, _evaluate_once(tokens, _split_top_level_commas))


def count_unclosed_brackets(text: Column) -> Column:
    """Count opening minus closing brackets and braces, ignoring those in string literals."""
    brackets = regexp_replace(text, rf'{JSON_STRING_PATTERN}|[^"\[\]{{}}]++|"', "")
    return _evaluate_once(
        brackets, lambda col: 2 * F.length(translate(col, "]}", "")) - F.length(col)
    )


def try_cast_field(value: Column, dtype: DataType) -> Column:
    """Recursively cast a field from ``parse_object`` to ``dtype``; invalid values become null."""
    if isinstance(dtype, StructType):
        fields = [
            try_cast_field(value[field.name], field.dataType).alias(field.name)
            for field in dtype
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(dtype, ArrayType):
        return transform(
            value, lambda element: try_cast_field(element, dtype.elementType)
        )
    if isinstance(dtype, MapType):
        entries = _as_map(value, _to_raw_type(dtype.valueType))
        return transform_values(
            entries, lambda _, entry: try_cast_field(entry, dtype.valueType)
        )
    if isinstance(dtype, StringType):
        return _scalar_text(value)
    return when(
        value.rlike(rf"\A({_LITERAL_PATTERNS[type(dtype)]})\z"), value.try_cast(dtype)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive value, evaluating it once however often it is referenced."""
    return transform(array(value), func)[0]


def _scalar_text(value: Column) -> Column:
    """Cast a scalar variant to a string; return null for objects and arrays."""
    text = value.try_cast("string")
    looks_nested = text.startswith("{") | text.startswith("[")
    return when(~looks_nested | (schema_of_variant(value) == "STRING"), text)


def _split_top_level_commas(tokens: Column) -> Column:
    def make_state(depth: Column, token_count: Column, commas: Column) -> Column:
        return struct(
            depth.alias("depth"), token_count.alias("seen"), commas.alias("commas")
        )

    def update_state(state: Column, token: Column) -> Column:
        depth_delta = token.isin("[", "{").cast("int") - token.isin("]", "}").cast(
            "int"
        )
        is_top_level_comma = (token == ",") & (state.depth == 0)
        commas = when(is_top_level_comma, array_append(state.commas, state.seen + 1))
        depth = greatest(state.depth + depth_delta, lit(0))
        return make_state(depth, state.seen + 1, commas.otherwise(state.commas))

    def extract_elements(state: Column) -> Column:
        def slice_element(offset: Column, index: Column) -> Column:
            length = coalesce(get(state.commas, index + 1) - 1, state.seen) - offset
            return btrim(
                array_join(F.slice(tokens, offset + 1, length), ""), lit(" \t\r\n")
            )

        return transform(state.commas, slice_element)

    return aggregate(
        tokens,
        make_state(lit(0), lit(0), array(lit(0))),
        update_state,
        extract_elements,
    )


def _to_raw_type(dtype: DataType) -> DataType:
    """Replace leaf types with strings, keeping maps and strings as variants for inspection."""
    if isinstance(dtype, StructType):
        return StructType(
            [StructField(field.name, _to_raw_type(field.dataType)) for field in dtype]
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(_to_raw_type(dtype.elementType))
    return VariantType() if isinstance(dtype, (MapType, StringType)) else StringType()


def _as_map(value: Column, value_type: DataType) -> Column:
    """Convert a JSON object or ``[key, value]`` pairs to a map, keeping the last value per key."""
    object_map = value.try_cast(MapType(StringType(), value_type))
    pairs = transform(
        value.try_cast("array<variant>"),
        lambda pair, index: struct(
            try_variant_get(pair, "$[0]", "string").alias("key"),
            index.alias("place"),
            try_variant_get(pair, "$[1]", value_type.simpleString()).alias("value"),
        ),
    )
    sorted_pairs = sort_array(F.filter(pairs, lambda pair: pair["key"].isNotNull()))
    return coalesce(object_map, _evaluate_once(sorted_pairs, _to_deduplicated_map))


def _to_deduplicated_map(pairs: Column) -> Column:
    """Build a map from the last entry per key. ``pairs`` must be sorted by key and position."""
    last = F.filter(
        pairs, lambda pair, i: ~pair["key"].eqNullSafe(get(pairs, i + 1)["key"])
    )
    return map_from_entries(
        transform(last, lambda pair: struct(pair["key"], pair["value"]))
    )
