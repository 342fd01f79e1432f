"""Tables with additive schema evolution: new input fields become new columns."""

import hashlib
import re
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    inline,
    lit,
    map_from_entries,
    struct,
    when,
)

from tapeline.catalog import Columns
from tapeline.functions.json_values import OTHER_FIELDS
from tapeline.sinks.connector import Table
from tapeline.sinks.journal import Journal
from tapeline.sinks.parquet import AppendTable
from tapeline.workspace import Folder, cached

# Candidate types for a new column, narrowest first, mapped to the JSON value types they accept.
_COMPATIBLE_TYPES = {
    "boolean": {"boolean"},
    "bigint": {"bigint"},
    "double": {"bigint", "double"},
    "string": {"boolean", "bigint", "double", "string"},
}

# Column names that are valid in any SQL database.
_COLUMN_NAME_PATTERN = re.compile(r"[A-Za-z]\w{0,62}", re.ASCII)


class AddedColumn(NamedTuple):
    name: str
    type: str
    field: str


class WideningTable:
    """A table that adds a column for each field in ``other_fields``. New columns are null for existing rows.

    A column gets the narrowest type that fits the field's initial values, or string if they are all
    null. Its type never changes: later incompatible values go to an additional column. Conflicting
    or invalid column names are sanitized and given a hash suffix.

    ``table_factory(columns)`` opens the underlying table, and ``schema_folder`` stores the list of added columns.
    """

    def __init__(
        self,
        table_factory: Callable[[Columns], Table],
        columns: Columns,
        schema_folder: Folder,
    ):
        self._table_with = table_factory
        self._fixed = columns
        self._journal = Journal(schema_folder)

    @classmethod
    def in_folder(cls, folder: Folder, columns: Columns) -> "WideningTable":
        return cls(partial(AppendTable, folder), columns, folder / "_columns")

    def added(self) -> list[AddedColumn]:
        return [
            AddedColumn(*column)
            for column in (self._journal.last() or {}).get("added", [])
        ]

    def _columns(self) -> Columns:
        return self._fixed | {column.name: column.type for column in self.added()}

    def read(self) -> DataFrame:
        return self._table_with(self._columns()).read()

    def has_batch(self, batch_id: str) -> bool:
        return self._table_with(self._fixed).has_batch(batch_id)

    def append(self, df: DataFrame, batch_id: str | None = None) -> int:
        """Evolve the schema to fit ``df``, append its rows, and return the number of rows written."""
        with cached(df):
            self._widen_for(df)
            covered_types, column_exprs = {}, {}
            for column in self.added():
                field_value = col("_fields")[column.field]
                json_types = _COMPATIBLE_TYPES[column.type] - covered_types.setdefault(
                    column.field, set()
                )
                column_exprs[column.name] = when(
                    field_value["kind"].isin(*json_types),
                    field_value["text"].try_cast(column.type),
                )
                covered_types[column.field] |= json_types
            fields_df = df.withColumn("_fields", map_from_entries(OTHER_FIELDS))
            return self._table_with(self._columns()).append(
                fields_df.withColumns(column_exprs), batch_id
            )

    def _widen_for(self, df: DataFrame) -> None:
        """Register the new columns ``df`` needs. Collects one row per distinct field, bounded by the column count."""
        fields = (
            df.select(inline(OTHER_FIELDS))
            .groupBy("key")
            .agg(collect_set("value.kind"))
            .collect()
        )
        added_columns = self.added()
        initial_count = len(added_columns)
        used_names = {"batch", *map(str.lower, self._columns())}
        for field, json_types in sorted(fields):
            covered_types = [
                _COMPATIBLE_TYPES[column.type]
                for column in added_columns
                if column.field == field
            ]
            new_types = set(json_types).difference(*covered_types)
            if new_types or not covered_types:
                data_type = next(
                    name
                    for name, accepted in _COMPATIBLE_TYPES.items()
                    if (new_types or {"string"}) <= accepted
                )
                added_columns.append(
                    AddedColumn(
                        _make_column_name(field, data_type, used_names),
                        data_type,
                        field,
                    )
                )
                used_names.add(added_columns[-1].name.lower())
        if len(added_columns) > initial_count:
            self._journal.add({"added": added_columns})

    def column_usage(self) -> DataFrame:
        """Return one row per column with its type, ``added`` flag, source field, and non-null and total row counts."""
        source_fields = {column.name: column.field for column in self.added()}
        column_stats = [
            struct(
                lit(name).alias("column_name"),
                lit(data_type).alias("data_type"),
                lit(name in source_fields).alias("added"),
                lit(source_fields.get(name, name)).alias("field"),
                count(name).alias("filled_rows"),
            )
            for name, data_type in self._columns().items()
        ]
        counts = self.read().agg(
            array(*column_stats).alias("usage"), count("*").alias("total_rows")
        )
        return counts.select(inline("usage"), "total_rows")


def _make_column_name(field: str, data_type: str, used_names: set[str]) -> str:
    if _COLUMN_NAME_PATTERN.fullmatch(field) and field.lower() not in used_names:
        return field
    prefix = "_".join(re.findall("[A-Za-z][A-Za-z0-9]*", field))[:40] or "field"
    return f"{prefix}_{data_type}_{hashlib.sha256(field.encode()).hexdigest()[:8]}"
