"""Raw input tables, each stored at `<data_dir>/<name>.parquet` as a single file or a directory."""

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_BUSINESS_SCHEMA = (
    "business string, year_founded int, category_code string, country_code string"
)

SCHEMAS = {
    "retail_customers": (
        "customer_id bigint, first_name string, last_name string, email string, phone string, "
        "address string, city string, state string, zip string, created_at timestamp_ntz"
    ),
    "retail_orders": (
        "order_id bigint, customer_id bigint, order_date timestamp_ntz, status string, "
        "order_total double, currency string, shipping_address string, shipping_city string, "
        "shipping_state string, shipping_zip string"
    ),
    "retail_order_items": (
        "order_item_id bigint, order_id bigint, product_id bigint, sku string, quantity string, "
        "unit_price string, line_total string"
    ),
    "retail_products": (
        "product_id bigint, sku string, product_name string, category string, price string, "
        "cost string, is_active boolean, created_at timestamp_ntz"
    ),
    "businesses": _BUSINESS_SCHEMA,
    "new_businesses": _BUSINESS_SCHEMA,
    "countries": "country_code string, country string, continent string",
    "categories": "category_code string, category string",
    "covid_patients": (
        "patient_id bigint, age int, gender string, region string, preexisting_condition string, "
        "date_of_infection date, covid_strain string, symptoms string, severity string, "
        "hospitalized string, hospital_admission_date date, hospital_discharge_date date, "
        "icu_admission string, ventilator_support string, recovered string, date_of_recovery date, "
        "reinfection string, date_of_reinfection date, vaccination_status string, "
        "vaccine_type string, doses_received int, date_of_last_dose date, "
        "long_covid_symptoms string, occupation string, smoking_status string, bmi double"
    ),
    "series_catalog": (
        "series_id string, subject string, table_name string, value_column string, value_type string"
    ),
    "series_stored": "series_id string, obs_date date, obs_value double",
    "series_payloads": (
        "fetch_id bigint, series_id string, fetched_at timestamp_ntz, http_status int, body string"
    ),
}

# Retail numeric columns arrive as strings from some source systems and as numeric types from others.
_NUMERIC_COLUMNS = {
    "order_total",
    "quantity",
    "unit_price",
    "line_total",
    "price",
    "cost",
}
# Retail timestamps arrive with or without a time zone.
_TIME_COLUMNS = {"created_at", "order_date"}
_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_NUMERIC_COMPATIBLE_TYPES = _INTEGER_TYPES | {"float", "double", "decimal", "string"}


class SchemaError(ValueError):
    """Raised when an input table is missing a column or has an incompatible column type."""


def get_declared_types(name: str) -> dict[str, str]:
    """Return a mapping of column name to declared type, in schema order."""
    return dict(field.split() for field in SCHEMAS[name].split(","))


def validate_schema(df: DataFrame, name: str) -> DataFrame:
    """Return `df` if it is compatible with the declared schema, else raise `SchemaError`. Extra columns are allowed."""
    actual_types = {
        column.lower(): data_type.partition("(")[0] for column, data_type in df.dtypes
    }
    errors = []
    for column, declared_type in get_declared_types(name).items():
        if column not in actual_types:
            errors.append(f"column {column} is missing")
        elif actual_types[column] not in _get_accepted_types(column, declared_type):
            errors.append(
                f"column {column} is {actual_types[column]}, not {declared_type}"
            )
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return df


def _get_accepted_types(column: str, declared_type: str) -> set[str]:
    if column in _NUMERIC_COLUMNS:
        return _NUMERIC_COMPATIBLE_TYPES
    if column in _TIME_COLUMNS:
        return {"timestamp", "timestamp_ntz"}
    return _INTEGER_TYPES if declared_type in _INTEGER_TYPES else {declared_type}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read and validate a table. The schema is inferred because an explicit one would hide missing columns."""
    return validate_schema(spark.read.parquet(table_path(data_dir, name)), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's files regardless of age, using the declared schema but keeping source timestamp types."""
    column_types = get_declared_types(name)
    # A missing column would be read as nulls, so validate any files that already exist.
    with suppress(AnalysisException):
        source_dtypes = read_table(spark, data_dir, name).select(*column_types).dtypes
        column_types |= {
            column: data_type
            for column, data_type in source_dtypes
            if column in _TIME_COLUMNS
        }
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in column_types.items()
    )
    # By default, Spark silently skips files over a week older than the newest one, such as backfills and copies.
    reader = spark.readStream.schema(schema).option("maxFileAge", "365000d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob pattern that matches it.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
