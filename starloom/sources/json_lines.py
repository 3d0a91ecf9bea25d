"""Reading, schema inference and parsing for JSON Lines files."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from starloom.functions.sql import quoted

UNPARSED = "unparsed_line"
# Most lines start with a brace, so the prefix check usually short-circuits the regex.
NOT_BLANK = r"startswith(value, '{') OR value RLIKE r'\S'"
IS_OBJECT = r"startswith(value, '{') OR value RLIKE r'^\s*\{'"

NUMBER_TYPES = {"bigint", "double"}
# Maps Spark's inferred JSON types to column types. All other types are stored as strings.
COLUMN_TYPES = {
    "bigint": "bigint",
    "decimal": "double",
    "double": "double",
    "boolean": "boolean",
}
NULL_TYPE = "void"

FieldTypes = dict[str, str]


class LineProfile(NamedTuple):
    """The inferred type of each field with a non-null value, and the total size of the input lines."""

    types: FieldTypes
    size_in_bytes: int


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the non-blank lines of a folder's files into the ``value`` column without parsing them."""
    return spark.read.text(folder, recursiveFileLookup=True).filter(NOT_BLANK)


def profile_lines(lines_df: DataFrame) -> LineProfile:
    """Infer field types and compute the total size of ``lines_df`` in a single aggregation.

    A field is bigint, double or boolean if all its values are; anything else, including timestamps and
    nested values, is a string. The JSON reader's built-in inference would treat empty strings as null.
    """
    schema_ddl, size_in_bytes = lines_df.selectExpr(
        f"schema_of_variant_agg(try_parse_json(value)) FILTER (WHERE {IS_OBJECT})",
        "sum(octet_length(value))",
    ).first()
    fields = (
        DataType.fromDDL(schema_ddl.replace("OBJECT<", "STRUCT<"))
        if schema_ddl.lower() != NULL_TYPE
        else ()
    )
    inferred_types = {
        field.name: field.dataType.simpleString()
        for field in fields
        if field.name != UNPARSED
    }
    return LineProfile(
        {
            name: column_type(dtype)
            for name, dtype in inferred_types.items()
            if dtype != NULL_TYPE
        },
        size_in_bytes or 0,
    )


def column_type(inferred_type: str) -> str:
    """Return the column type for an inferred type such as 'decimal(5,2)'."""
    return COLUMN_TYPES.get(inferred_type.partition("(")[0], "string")


def widest_type(dtypes: Collection[str]) -> str:
    """Return the common type that all ``dtypes`` can be widened to."""
    distinct_types = set(dtypes)
    if len(distinct_types) == 1:
        return distinct_types.pop()
    return "double" if distinct_types == NUMBER_TYPES else "string"


def parse_lines(
    lines_df: DataFrame, inferred_types: FieldTypes, known: FieldTypes | None = None
) -> DataFrame:
    """Parse each line into a row, merging ``inferred_types`` with the ``known`` schema.

    Column names are lowercased, and types are widened to fit both schemas. A line that cannot be
    fully parsed is also preserved in ``unparsed_line``. The other columns of ``lines_df`` pass
    through; a JSON field whose name collides with one of them is prefixed with ``raw_``.
    """
    passthrough_columns = [name for name in lines_df.columns if name != "value"]
    refs_by_column = defaultdict(list)
    types_by_column = defaultdict(list)
    for column, dtype in (known or {}).items():
        types_by_column[column].append(dtype)
    for position, (field, dtype) in enumerate(inferred_types.items()):
        column = (
            f"raw_{field.lower()}"
            if field.lower() in passthrough_columns
            else field.lower()
        )
        refs_by_column[column].append(f"fields.f{position}")
        types_by_column[column].append(dtype)

    # Reference fields by position because their names may differ only in case.
    named_schema = ", ".join(
        [
            *(f"{quoted(field)} {dtype}" for field, dtype in inferred_types.items()),
            f"{UNPARSED} string",
        ]
    )
    positional_schema = ", ".join(
        [
            *(f"f{i} {dtype}" for i, dtype in enumerate(inferred_types.values())),
            f"{UNPARSED} string",
        ]
    )
    parsed_fields = F.from_json(
        "value", named_schema, {"columnNameOfCorruptRecord": UNPARSED}
    ).cast(f"struct<{positional_schema}>")

    def coalesce_fields_sql(column: str) -> str:
        casts = (
            f"CAST({ref} AS {widest_type(types_by_column[column])})"
            for ref in refs_by_column[column] or ["NULL"]
        )
        return f"coalesce({', '.join(casts)}) AS {quoted(column)}"

    return lines_df.withColumn("fields", parsed_fields).selectExpr(
        *map(coalesce_fields_sql, types_by_column),
        f"fields.{UNPARSED}",
        *passthrough_columns,
    )
