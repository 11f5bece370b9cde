"""Read and write entities as nested JSON that round-trips losslessly."""

import re
from typing import Literal
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    from_json,
    inline,
    regexp_replace,
    shiftleft,
)

from tillroll.schemas import Entity
from tillroll.sources import files, json_files

Compression = Literal["gzip", "none"]

# Gzip files are not splittable, so a single task has to read each one in full.
RECORDS_PER_COMPRESSED_FILE = 100_000

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}

# A generated ``load_seq`` packs the file number above the position bits, for files of up to 1 TB.
_POSITION_BITS = 40
_URI_SCHEME_PATTERN = r"\A\w+:/+"


def write_entity_json(
    df: DataFrame,
    folder: str,
    entity: Entity,
    records_per_file: int | None = None,
    compression: Compression = "none",
) -> None:
    """Write JSON Lines part files with explicit nulls under ``<entity>_all.json``.

    Field names repeat in every record, so gzip reduces the output to about a tenth of its size.
    """
    if records_per_file is None:
        records_per_file = 0 if compression == "none" else RECORDS_PER_COMPRESSED_FILE
    writer = df.write.options(**_JSON_OPTIONS, maxRecordsPerFile=records_per_file)
    writer.json(files.join(folder, f"{entity.name}_all.json"), compression=compression)


def read_entity_json(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Read all of an entity's files with its declared schema, failing on malformed records.

    Each file is JSON Lines or a single JSON array, optionally pretty-printed. For files that may
    contain malformed records, use ``tillroll.sources.deliveries``. For versioned entities, a
    missing ``load_seq`` is generated from file name order, then record order.
    """
    entries = files.glob_entries(spark, folder, entity.file_pattern)
    if not entries:
        raise FileNotFoundError(f"no {entity.file_pattern} in {folder}")
    jsonl_paths, array_df = json_files.split_by_json_format(spark, entries)
    df = spark.read.json(
        jsonl_paths, entity.schema, mode="FAILFAST", recursiveFileLookup=True
    )
    df = df.select(*json_files.source_position_columns(), "*")
    paths = df.inputFiles()
    if array_df is not None:
        record = from_json("body", entity.schema, {"mode": "FAILFAST"})
        df = df.unionByName(
            array_df.select("path", "offset", "index", inline(array(record)))
        )
        paths += spark.read.text(
            list({e.path for e in entries} - set(jsonl_paths))
        ).inputFiles()
    return (_fill_missing_load_seq(df, paths) if entity.versioned else df).select(
        entity.schema.names
    )


def _fill_missing_load_seq(df: DataFrame, urls: list[str]) -> DataFrame:
    """Fill null ``load_seq`` values. The file list is broadcast, as the planner already holds it.

    A full input split has its own task and fewer rows than bytes, so ``offset + index`` never
    decreases within a file.
    """
    paths = sorted(re.sub(_URI_SCHEME_PATTERN, "", unquote(url)) for url in urls)
    file_numbers = pa.table(
        {"path": pa.array(paths, pa.string()), "file_no": np.arange(len(paths))}
    )
    file_numbers = broadcast(df.sparkSession.createDataFrame(file_numbers))
    generated_seq = shiftleft("file_no", _POSITION_BITS) + col("offset") + col("index")
    normalized_df = df.withColumn(
        "path", regexp_replace("path", _URI_SCHEME_PATTERN, "")
    )
    return normalized_df.join(file_numbers, "path", "left").withColumn(
        "load_seq", coalesce("load_seq", generated_seq)
    )
