"""Explicit schemas of the operational tables and a schema-checked Parquet reader.

Reading with a declared schema keeps loads independent of file footers
(no schema inference pass) and makes a drifted file fail loudly instead of
silently changing column types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
REMOTE_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SALARY_IMAGE = _schema(
    ("staff_id", T.LongType()),
    ("base_pay", MONEY),
    ("allowances", MONEY),
    ("deductions", MONEY),
)

SCHEMAS: dict[str, T.StructType] = {
    "departments": _schema(
        ("dept_id", T.LongType()),
        ("dept_name", T.StringType()),
        ("place", T.StringType()),
        ("head", T.StringType()),
    ),
    "business_limits": _schema(
        ("rule_key", T.StringType()),
        ("threshold", T.IntegerType()),
        ("active", T.StringType()),
    ),
    "staff": _schema(
        ("staff_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("role", T.StringType()),
        ("email", T.StringType()),
        ("hire_date", T.DateType()),
        ("dept_id", T.LongType()),
        ("active", T.BooleanType()),
        ("home_lon", T.DoubleType()),
        ("home_lat", T.DoubleType()),
    ),
    "reporting_lines": _schema(
        ("employee_id", T.LongType()),
        ("supervisor_id", T.LongType()),
        ("since", T.DateType()),
    ),
    "salaries": _schema(
        ("salary_id", T.LongType()),
        ("staff_id", T.LongType()),
        ("base_pay", MONEY),
        ("allowances", MONEY),
        ("deductions", MONEY),
        ("effective_from", T.DateType()),
    ),
    "salary_replica": _schema(
        ("salary_id", T.LongType()),
        ("staff_id", T.LongType()),
        ("base_pay", REMOTE_MONEY),
        ("allowances", REMOTE_MONEY),
        ("deductions", REMOTE_MONEY),
    ),
    "salary_changes": _schema(
        ("change_seq", T.LongType()),
        ("batch_id", T.LongType()),
        ("writer", T.StringType()),
        ("op", T.StringType()),
        ("salary_id", T.LongType()),
        ("before", SALARY_IMAGE),
        ("after", SALARY_IMAGE),
        ("changed_at", T.TimestampType()),
    ),
    "payslips": _schema(
        ("payroll_id", T.LongType()),
        ("salary_id", T.LongType()),
        ("period_start", T.DateType()),
        ("period_end", T.DateType()),
        ("net_pay", MONEY),
        ("issued_at", T.TimestampType()),
    ),
    "attendance": _schema(
        ("attendance_id", T.LongType()),
        ("staff_id", T.LongType()),
        ("work_date", T.DateType()),
        ("status", T.StringType()),
        ("hours_worked", T.IntegerType()),
        ("recorded_at", T.TimestampType()),
    ),
    "leave_records": _schema(
        ("leave_id", T.LongType()),
        ("staff_id", T.LongType()),
        ("start_date", T.DateType()),
        ("end_date", T.DateType()),
        ("reason", T.StringType()),
        ("status", T.StringType()),
        ("requested_at", T.TimestampType()),
    ),
    "hospitals": _schema(
        ("hospital_id", T.LongType()),
        ("name", T.StringType()),
        ("address", T.StringType()),
        ("lon", T.DoubleType()),
        ("lat", T.DoubleType()),
        ("beds", T.IntegerType()),
    ),
    "bill_events": _schema(
        ("event_seq", T.LongType()),
        ("batch_id", T.LongType()),
        ("op", T.StringType()),
        ("item_id", T.LongType()),
        ("bill_id", T.LongType()),
        ("amount", T.DecimalType(12, 2)),
        ("recorded_at", T.TimestampType()),
    ),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table under its declared schema (any other table is read as stored)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))
