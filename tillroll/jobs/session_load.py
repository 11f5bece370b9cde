"""Upsert delivered session files into the keyed session store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillroll.operators.session_rows import (
    get_latest_rows,
    flatten_sessions,
    verify_load,
)
from tillroll.plans.ranking import first_per_key
from tillroll.schemas import SESSIONS_TO_STORE
from tillroll.sources import deliveries, store
from tillroll.sources.outputs import publish


def create_store(sessions: DataFrame, store_folder: str) -> DataFrame:
    """Create or overwrite the store from nested sessions with a ``load_seq``; return its rows."""
    table = store.session_table(sessions.sparkSession, store_folder)
    table.replace(
        get_latest_rows(sessions).withColumn("source_file", lit(None).cast("string"))
    )
    return table.read()


def run(spark: SparkSession, delivery_folder: str, store_folder: str) -> DataFrame:
    """Upsert the delivered sessions into the existing store and return all stored rows.

    Records are ordered by file name, then position; a later record replaces the entire row. The
    merge is atomic, and reloading the same files is idempotent. Records without a session ID,
    user ID or valid start time are quarantined.
    """
    table = store.session_table(spark, store_folder)
    if not table.exists():
        raise FileNotFoundError(f"there is no session store in {store_folder}")
    accepted, rejected = deliveries.ingest_delivery(
        spark, delivery_folder, SESSIONS_TO_STORE, required=("user_id", "start_time")
    )
    with publish(spark, store.load_log_path(store_folder, "sessions")) as output:
        accepted_count = accepted.count()
        if accepted_count:
            table.merge(_prepare_upsert_rows(accepted, table.read()))
        stored_rows = table.read()
        written = output.write_all(
            quarantine=rejected, verification=verify_load(stored_rows)
        )
        output.report(
            records_put=accepted_count, records_rejected=written["quarantine"].count()
        )
    return stored_rows


def _prepare_upsert_rows(sessions: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Return each key's latest record with the max stored ``load_seq``; later merges win ties."""
    max_load_seq = stored_rows.agg(F.max("load_seq")).scalar()
    rows = flatten_sessions(
        sessions, max_load_seq.alias("load_seq"), "file_name", "position"
    )
    latest_rows = first_per_key(rows, ["row_key"], deliveries.latest_delivery_order())
    return latest_rows.withColumnRenamed("file_name", "source_file").drop("position")
