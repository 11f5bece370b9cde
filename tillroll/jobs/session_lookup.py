"""The session store's lookups in one go, as support staff would run them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.jobs.headlines import build_report_summary
from tillroll.operators import funnel, session_rows
from tillroll.sources import store
from tillroll.sources.outputs import publish


def run(
    spark: SparkSession,
    store_folder: str,
    output_folder: str,
    user_id: str | None = None,
    row_key: str | None = None,
    limit: int = 5,
) -> DataFrame:
    """Publish the first users and conversions, user history, session details and device share.

    ``user_id`` selects the history and ``row_key`` selects the session; each defaults to its
    minimum value in the store. Returns a summary of each lookup.
    """
    sessions = store.session_table(spark, store_folder).read()
    if user_id is None or row_key is None:
        min_user_id, min_row_key = sessions.agg(
            F.min("user_id"), F.min("row_key")
        ).first()
        user_id = min_user_id if user_id is None else user_id
        row_key = min_row_key if row_key is None else row_key

    with publish(spark, output_folder) as output:
        results = output.write_all(
            users=session_rows.get_first_users(sessions, limit),
            history=session_rows.user_sessions(
                session_rows.get_user_rows(sessions, user_id), limit
            ),
            converted=session_rows.converted_sessions(sessions, limit),
            detail=session_rows.session_details(sessions, row_key),
            device=funnel.device_share(funnel.aggregate_traffic(sessions)),
        )
    page_views = results["detail"].filter(col("cell") == "page_views_count")
    return build_report_summary(
        "report string, label string, n bigint",
        users=results["users"],
        history=results["history"].select("row_key", "duration"),
        converted=results["converted"].select("row_key", "duration"),
        detail=page_views.select("row_key", "value"),
        device=results["device"].select("device_type", "sessions"),
    )
