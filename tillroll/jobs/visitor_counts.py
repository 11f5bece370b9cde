"""Estimate distinct visitors over any period from sketches stored per day and referrer."""

from pyspark.sql import DataFrame

from tillroll.operators.estimates import approx_unique_visitors, daily_visitor_sketches
from tillroll.sources.tables import MergedTable


def run(sessions: DataFrame, summary_folder: str) -> DataFrame:
    """Upsert daily sketches for these sessions and estimate unique visitors from all stored days.

    Pass complete days: a new sketch replaces the stored one for its day and referrer, so a day can
    be reprocessed to include late-arriving sessions. Sessions from earlier runs are never reread.
    """
    merge_keys = ["day", "referrer"]
    sketch_table = MergedTable(sessions.sparkSession, summary_folder, merge_keys)
    sketch_table.merge(daily_visitor_sketches(sessions))
    return approx_unique_visitors(sketch_table.read())
