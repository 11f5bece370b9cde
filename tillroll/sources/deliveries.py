"""Ingest unvalidated JSON deliveries, accounting for every record, including malformed ones.

A delivery is a directory of files named after their entity, such as ``users_3.json``. Each file is
JSON Lines or a single JSON array. A large file may also be a directory of JSON Lines part files,
as written by Spark, which are ordered by name. A past delivery may instead be stored as an
archive: a single ``.parquet`` table with the ``RAW_RECORDS`` schema.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    regexp_replace,
    struct,
    substr,
    substring_index,
    when,
)

from tillroll.functions.json_values import (
    ALLOW_DUPLICATE_KEYS_CONF,
    parse_object,
    try_cast_field,
)
from tillroll.functions.text import first_match
from tillroll.plans.ordered import RunningTotal, scan_in_order
from tillroll.schemas import RAW_RECORDS, Entity
from tillroll.sources import files, json_files
from tillroll.sources.scratch import materialize

OK = "ok"
NO_KEY = "no_key"
MALFORMED = "malformed"

# Prefix of the directories Spark writes for a table partitioned by ``file_name``.
_PARTITION_PREFIX = "file_name="


def list_delivery_files(
    spark: SparkSession, folder: str, entity: Entity
) -> list[files.FileEntry]:
    """The entity's files. Strays such as ``users_0.json.tmp`` are not among them."""
    return [
        *files.glob_entries(spark, folder, entity.file_pattern),
        *files.glob_entries(spark, folder, _PARTITION_PREFIX + entity.file_pattern),
    ]


def read_records(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Read raw records as ``file_name``, ``body`` and a ``position`` that sorts in file order."""
    jsonl_paths, array_df = json_files.split_by_json_format(
        spark, list_delivery_files(spark, folder, entity)
    )
    records_df = json_files.read_text(spark, jsonl_paths)
    if array_df is not None:
        records_df = records_df.unionByName(array_df)
    part_name = substring_index("path", "/", -1)
    return records_df.select(
        _extract_file_name(col("path"), entity).alias("file_name"),
        struct(part_name.alias("part"), "offset", "index").alias("position"),
        "body",
    )


def read_delivery(spark: SparkSession, delivery_path: str, entity: Entity) -> DataFrame:
    """Read an entity's raw records from a delivery directory or an archive."""
    if not delivery_path.rstrip("/").endswith(".parquet"):
        return read_records(spark, delivery_path, entity)
    archive_df = spark.read.schema(RAW_RECORDS).parquet(delivery_path)
    return filter_archived_records(archive_df, entity).withColumn(
        "position", col("record_no")
    )


def read_numbered_records(
    spark: SparkSession, delivery_path: str, entity: Entity
) -> DataFrame:
    """Read an entity's ``RAW_RECORDS``, computing ``record_no`` unless an archive provides it."""
    records_df = read_delivery(spark, delivery_path, entity)
    if "record_no" not in records_df.columns:
        records_df = scan_in_order(
            records_df.withColumn("one", lit(1)),
            keys=["file_name"],
            order=["position"],
            scans={"record_no": RunningTotal("one")},
        )
    return records_df.select(RAW_RECORDS.names)


def filter_archived_records(archive_df: DataFrame, *entities: Entity) -> DataFrame:
    """Filter a ``RAW_RECORDS`` archive to the records of the given entities."""
    file_name = col("file_name")
    patterns = (entity.file_pattern.split("*") for entity in entities)
    predicates = (
        file_name.startswith(prefix) & file_name.endswith(suffix)
        for prefix, suffix in patterns
    )
    return archive_df.filter(reduce(or_, predicates))


def unpack_archive(archive_df: DataFrame, folder: str) -> None:
    """Write a ``RAW_RECORDS`` archive as a delivery directory, preserving record order."""
    # JSON allows a tab exactly where it allows a line break, and tabs keep the record on one line.
    single_line_body = regexp_replace("body", r"[\r\n]", "\t")
    sorted_df = archive_df.orderBy("file_name", "record_no").select(
        "file_name", single_line_body
    )
    sorted_df.write.partitionBy("file_name").text(folder)


def parse_records(
    records_df: DataFrame, entity: Entity, required: Sequence[str] = ()
) -> DataFrame:
    """Parse raw records, adding the entity's typed fields and a validation ``outcome``.

    The outcome is ``malformed`` unless the body is a single JSON object, ``no_key`` if the key or a
    ``required`` field is null or cannot be cast, and otherwise ``ok``. Only rejected records keep
    their ``body``. For duplicate JSON keys, the last value is used. Spark only supports this
    through a session-level config, which remains enabled after the call.
    """
    records_df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    parsed_df = records_df.withColumn(
        "_record", parse_object(col("body"), entity.fields)
    )
    typed_df = parsed_df.withColumns(
        {
            field.name: try_cast_field(col("_record")[field.name], field.dataType)
            for field in entity.fields
        }
    )
    null_checks = [(NO_KEY, col(name).isNull()) for name in (entity.key, *required)]
    outcome = first_match(
        [(MALFORMED, col("_record").isNull()), *null_checks], otherwise=OK
    )
    validated_df = typed_df.withColumn("outcome", outcome).drop("_record")
    return validated_df.withColumn("body", when(col("outcome") != OK, col("body")))


def ingest_delivery(
    spark: SparkSession,
    delivery_path: str,
    entity: Entity,
    required: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Parse an entity's files once, and return the accepted and the rejected records."""
    parsed_df = parse_records(
        read_delivery(spark, delivery_path, entity), entity, required
    )
    parsed_df = materialize(parsed_df, f"delivered-{entity.name}")
    accepted_df = parsed_df.filter(col("outcome") == OK).drop("outcome", "body")
    rejected_df = parsed_df.filter(col("outcome") != OK)
    return accepted_df, rejected_df.select("file_name", "position", "outcome", "body")


def latest_delivery_order() -> list[Column]:
    """Return the sort order for deduplication, with the latest delivered record first."""
    return [desc("file_name"), desc("position")]


def _extract_file_name(path: Column, entity: Entity) -> Column:
    """Extract the delivery file name: the path's basename, or a part file's parent directory."""
    path_tail = substring_index(path, "/", -2)
    parent = substring_index(path_tail, "/", 1)
    basename = substring_index(path_tail, "/", -1)
    name = when(basename.startswith(entity.name), basename).otherwise(parent)
    partition_value = json_files.percent_decode(
        substr(name, lit(len(_PARTITION_PREFIX) + 1))
    )
    return when(name.startswith(_PARTITION_PREFIX), partition_value).otherwise(name)
