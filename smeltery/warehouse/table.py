"""Table definitions and schema enforcement."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
INT = IntegerType()
TIMESTAMP_NTZ = TimestampNTZType()
TEXT = StringType()


class SchemaMismatchError(TypeError):
    """Raised when a DataFrame's columns or types do not match the declared table schema."""


def to_struct_type(columns: Mapping[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table of the warehouse.

    Attributes:
        columns: what the table is about. A writer must supply all of them.
        tracking: bookkeeping columns, such as the load time. A writer may leave them out.
        defaults: SQL for tracking columns that are left out; the others become null.
        folders: SQL, by folder name, for the values that split the files into subfolders.
        clustered_by: columns whose equal values are gathered into few files before a write. Spark
            still splits a value that is too large for one task.
    """

    layer: str
    name: str
    columns: Mapping[str, DataType]
    tracking: Mapping[str, DataType] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    folders: Mapping[str, str] = field(default_factory=dict)
    clustered_by: Sequence[str] = ()

    @classmethod
    def like(cls, layer: str, name: str, df: DataFrame) -> "Table":
        """Create a table definition from the schema of `df`."""
        return cls(layer, name, {column.name: column.dataType for column in df.schema})

    @property
    def full_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def schema(self) -> StructType:
        return to_struct_type({**self.columns, **self.tracking})

    def conform(self, df: DataFrame) -> DataFrame:
        """Project `df` onto the declared schema, filling in defaults for omitted audit columns.

        A type mismatch raises `SchemaMismatchError` instead of being cast implicitly.
        """
        actual_types = {
            column.name: column.dataType.simpleString() for column in df.schema
        }
        select_exprs = []
        for column in self.schema:
            name = column.name
            expected_type = column.dataType.simpleString()
            if actual_types.get(name) == expected_type:
                select_exprs.append(f"`{name}`")
            elif name in self.tracking and name not in actual_types:
                default = self.defaults.get(name, "NULL")
                select_exprs.append(f"CAST({default} AS {expected_type}) AS `{name}`")
            else:
                raise SchemaMismatchError(
                    f"{self.full_name}.{name} is declared {expected_type}, "
                    f"but is {actual_types.get(name, 'missing')}"
                )
        return df.selectExpr(*select_exprs)
