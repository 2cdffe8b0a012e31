"""Column names, constants and schema validation for the demand data."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DateType, IntegralType, NumericType, StringType

HORIZON = 28
LAGS = (1, 3, 5)
SEED = 13

TRAIN = "train"
VALIDATION = "validation"

# Categorical columns in feature matrix order: five series attributes, then eight calendar attributes.
SERIES_LABELS = ("item_id", "dept_id", "cat_id", "store_id", "state_id")
DAY_LABELS = (
    "wm_yr_wk",
    "weekday",
    "month",
    "event_name_1",
    "event_name_2",
    "snap_ca",
    "snap_tx",
    "snap_wi",
)
CATEGORICALS = SERIES_LABELS + DAY_LABELS

SERIES_COLUMNS = ("id", *SERIES_LABELS)
CELL_KEY = ("id", "variable")
# Composite key that identifies an item in a store.
STORE_ITEM_KEY = ("store_id", "item_id")
PRICE_KEY = (*STORE_ITEM_KEY, "wm_yr_wk")

CALENDAR_TYPES = {
    "d": "string",
    "date": "date",
    "wm_yr_wk": "bigint",
    "weekday": "string",
    "month": "bigint",
    "event_name_1": "string",
    "event_name_2": "string",
    "snap_ca": "bigint",
    "snap_tx": "bigint",
    "snap_wi": "bigint",
}
PRICE_TYPES = {
    "store_id": "string",
    "item_id": "string",
    "wm_yr_wk": "bigint",
    "sell_price": "double",
}
ARRIVALS_SCHEMA = """
    arrival_id bigint, received_at timestamp, id string, item_id string, dept_id string, cat_id string,
    store_id string, state_id string, variable string, value bigint
"""

_ACCEPTED_TYPES: dict[str, type[DataType]] = {
    "string": StringType,
    "bigint": IntegralType,
    "double": NumericType,
    "date": DateType,
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def day_names(first_day: int, last_day: int) -> list[str]:
    """Return the day column names from ``first_day`` to ``last_day``, inclusive."""
    return [f"d_{day}" for day in range(first_day, last_day + 1)]


def code_names(columns: Iterable[str] = CATEGORICALS) -> list[str]:
    """Return the encoded column name for each categorical column."""
    return [f"{column}_encoded" for column in columns]


def lag_names(offsets: Iterable[int] = LAGS) -> list[str]:
    """Return the lag column name for each offset."""
    return [f"lag_{offset}" for offset in offsets]


def sales_types(last_day: int) -> dict[str, str]:
    """Return the column names and types of a wide sales table whose history ends on ``last_day``."""
    return dict.fromkeys(SERIES_COLUMNS, "string") | dict.fromkeys(
        day_names(1, last_day), "bigint"
    )


def feature_names(lags: Iterable[int] = LAGS) -> tuple[str, ...]:
    """Return the feature names in model input order: category codes, price, and the given lags."""
    return (*code_names(), "sell_price", *lag_names(lags))


FEATURES = feature_names()


def require_columns(
    df: DataFrame, table_name: str, expected_types: Mapping[str, str]
) -> None:
    """Raise :class:`SchemaError` unless ``df`` has each expected column (case-insensitive) with a compatible type."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for column, expected_type in expected_types.items():
        if column not in actual_types:
            errors.append(f"{column} is missing")
        elif not isinstance(actual_types[column], _ACCEPTED_TYPES[expected_type]):
            errors.append(
                f"{column} is {actual_types[column].simpleString()}, not {expected_type}"
            )
    if errors:
        suffix = f"; and {len(errors) - 10} more" if len(errors) > 10 else ""
        raise SchemaError(
            f"Table {table_name} cannot be used: {'; '.join(errors[:10])}{suffix}"
        )
