"""Table specifications: a name, a primary key and typed columns."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tableferry.errors import SchemaError

# Metadata columns that the library adds to destination tables.
DELETED = "_deleted"
SYNCED_AT = "_synced_at"
ROW_ID = "_row_id"

# Supported column types, in addition to DECIMAL(precision,scale).
_SPARK_TYPES = {
    "BOOLEAN": BooleanType(),
    "SHORT": ShortType(),
    "INT": IntegerType(),
    "LONG": LongType(),
    "FLOAT": FloatType(),
    "DOUBLE": DoubleType(),
    "NAIVE_DATE": DateType(),
    "NAIVE_DATETIME": TimestampNTZType(),
    "UTC_DATETIME": TimestampType(),
    "BINARY": BinaryType(),
    "XML": StringType(),
    "STRING": StringType(),
    "JSON": StringType(),
}
MAX_DECIMAL_DIGITS = 38


def spark_type(declared_type: str) -> DataType:
    """Return the Spark type that stores a declared type such as `LONG` or `DECIMAL(15,2)`."""
    if declared_type in _SPARK_TYPES:
        return _SPARK_TYPES[declared_type]
    if decimal_match := re.fullmatch(r"DECIMAL\((\d+), ?(\d+)\)", declared_type):
        precision, scale = map(int, decimal_match.groups())
        if 1 <= precision <= MAX_DECIMAL_DIGITS and scale <= precision:
            return DecimalType(precision, scale)
    raise SchemaError(f"unknown column type {declared_type!r}")


def text_columns(*names: str) -> dict[str, str]:
    """Declare several STRING columns at once."""
    return dict.fromkeys(names, "STRING")


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and other special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(names: Iterable[str], candidate: str) -> str:
    """Append underscores to `candidate` until it does not collide with any of the case-folded `names`."""
    existing_names = {name.casefold() for name in names}
    while candidate in existing_names:
        candidate += "_"
    return candidate


@dataclass(frozen=True)
class TableSpec:
    """The definition of a destination table.

    Attributes:
        name: The table's name in its destination.
        key: The primary key. Without one, a row is identified by all of its values.
        columns: The declared type of each column, in order.
        keeps_undeclared: Whether undeclared columns are also loaded. They always are if `columns` is empty.
    """

    name: str
    key: tuple[str, ...] = ()
    columns: Mapping[str, str] = field(default_factory=dict)
    keeps_undeclared: bool = False

    def __post_init__(self) -> None:
        for declared_type in self.columns.values():
            spark_type(declared_type)
        undeclared_key_cols = [name for name in self.key if name not in self.columns]
        if undeclared_key_cols and not self.is_open:
            raise SchemaError(
                f"table {self.name!r} does not declare its key columns {undeclared_key_cols}"
            )

    @property
    def is_open(self) -> bool:
        """Whether the table accepts undeclared columns."""
        return self.keeps_undeclared or not self.columns

    @property
    def value_columns(self) -> list[str]:
        """The declared non-key columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def schema(self) -> StructType:
        """The declared columns as a Spark schema."""
        return StructType(
            [
                StructField(name, spark_type(dtype))
                for name, dtype in self.columns.items()
            ]
        )
