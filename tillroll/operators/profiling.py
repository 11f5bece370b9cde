"""Data quality profiling for every field of a table, including nested fields."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from tillroll.plans.totals import union_by_name

# HyperLogLog sketches with 2^14 buckets have about 1% error and are exact at low cardinality.
_SKETCH_BITS = 14


def profile(df: DataFrame, map_key: str) -> DataFrame:
    """Return statistics for each scalar ``field``, named by its dotted path, even for empty input.

    ``observed`` counts rows, or elements for fields inside an array or map. Map keys are reported
    as a subfield named by ``map_key``. All counts are exact except ``distinct_values``. Each array
    or map is scanned separately, so no column is read twice, and only counts and sketches are
    shuffled.
    """
    return union_by_name(
        _profile_fields(
            df, [(f.name, df[f.name], f.dataType) for f in df.schema], map_key
        )
    )


_Field = tuple[str, Column, DataType]


def _flatten_fields(fields: list[_Field]) -> Iterator[_Field]:
    for path, column, data_type in fields:
        if isinstance(data_type, StructType):
            yield from _flatten_fields(
                [(f"{path}.{f.name}", column[f.name], f.dataType) for f in data_type]
            )
        else:
            yield path, column, data_type


def _profile_fields(
    df: DataFrame, fields: list[_Field], map_key: str
) -> Iterator[DataFrame]:
    field_stats = []
    for path, column, data_type in _flatten_fields(fields):
        if isinstance(data_type, ArrayType):
            nested_fields = [(path, col("col"), data_type.elementType)]
        elif isinstance(data_type, MapType):
            key_field = (f"{path}.{map_key}", col("key"), data_type.keyType)
            nested_fields = [key_field, (path, col("value"), data_type.valueType)]
        else:
            field_stats.append(_field_statistics(path, column, data_type))
            continue
        yield from _profile_fields(df.select(explode(column)), nested_fields, map_key)
    if field_stats:
        yield df.agg(array(*field_stats).alias("fields")).select(inline("fields"))


def _field_statistics(path: str, column: Column, data_type: DataType) -> Column:
    text = column if isinstance(data_type, StringType) else lit(None).cast("string")
    sketch = hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), _SKETCH_BITS)
    return struct(
        lit(path).alias("field"),
        count("*").alias("observed"),
        count_if(column.isNull()).alias("null_values"),
        count_if(text == "").alias("empty_values"),
        count_if(text != btrim(text, lit(" \t"))).alias("padded_values"),
        hll_sketch_estimate(sketch).alias("distinct_values"),
    )
