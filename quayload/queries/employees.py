"""Table definition and helpers for the employees feed, used by many of the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayload.definitions import TableColumn, TableDefinition
from quayload.functions.literals import format_timestamp

EMPLOYEES = TableDefinition(
    name="employees",
    feed="employees",
    columns=(
        TableColumn("employee_id", "bigint"),
        TableColumn("name", "string"),
        TableColumn("department", "string"),
        TableColumn("salary", "bigint"),
        TableColumn("eff_date", "date"),
    ),
    keys=("employee_id",),
    order_by=("eff_date",),
)
EMPLOYEE_COLUMNS = EMPLOYEES.column_names
EMPLOYEE_HISTORY_SPEC = EMPLOYEES.history_spec

# Default load time for batches without their own timestamp.
LOAD_TIME = "2024-03-01 00:00:00"


def cast_valid_to_as_string(history_df: DataFrame) -> DataFrame:
    """Format ``valid_to`` as a string so that open versions, with their far-future end date, can be converted to pandas."""
    return history_df.withColumn("valid_to", format_timestamp(col("valid_to")))
