"""Combine the key metrics from a job's reports into a single summary table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillroll.plans.totals import union_by_name


def build_report_summary(schema: str, **reports: DataFrame) -> DataFrame:
    """Union the reports into ``schema``: the report name first, then its columns by position."""
    fields = StructType.fromDDL(schema).fields

    def conform_to_schema(name: str, report: DataFrame) -> DataFrame:
        column_fields = zip(
            [lit(name), *(report[i] for i in range(len(report.columns)))], fields
        )
        return report.select(
            [col.cast(field.dataType).alias(field.name) for col, field in column_fields]
        )

    return union_by_name(
        conform_to_schema(name, report) for name, report in reports.items()
    )
