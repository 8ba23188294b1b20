"""Schema definitions and schema validation for the source tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    CharType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

_KEY = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LMS_TABLES = {
    "course_main": _build_schema(
        pk1=_KEY, course_id=_TEXT, course_name=_TEXT, dtcreated=_TIME
    ),
    "lms_users": _build_schema(
        pk1=_KEY, user_id=_TEXT, firstname=_TEXT, lastname=_TEXT, email=_TEXT
    ),
    "course_users": _build_schema(
        crsmain_pk1=_KEY, users_pk1=_KEY, role=_TEXT, last_access_date=_TIME
    ),
    "course_contents": _build_schema(
        pk1=_KEY,
        parent_pk1=_KEY,
        crsmain_pk1=_KEY,
        title=_TEXT,
        cnthndlr_handle=_TEXT,
        available_ind=_TEXT,
        main_data=_TEXT,
    ),
    "course_assessment": _build_schema(
        pk1=_KEY, crsmain_pk1=_KEY, force_completion_ind=_TEXT
    ),
    "content_link": _build_schema(
        course_contents_pk1=_KEY, link_source_table=_TEXT, link_source_pk1=_KEY
    ),
    "attached_files": _build_schema(pk1=_KEY, link_name=_TEXT),
    "course_contents_files": _build_schema(course_contents_pk1=_KEY, files_pk1=_KEY),
    "xyf_urls": _build_schema(
        file_id=_KEY, parent_id=_KEY, file_name=_TEXT, full_path=_TEXT
    ),
    "xyf_files": _build_schema(file_id=_KEY, file_size=LongType(), mime_type=_TEXT),
    "domain_course_coll": _build_schema(domain_pk1=_KEY, course_main_pk1=_KEY),
    "domain_admin": _build_schema(domain_pk1=_KEY, system_role=_TEXT),
}

# The access log and the HTML pages fetched from the file store accompany a snapshot, but are not database tables.
SCHEMAS = {
    **LMS_TABLES,
    "access_log": _build_schema(crsmain_pk1=_KEY, users_pk1=_KEY, visited_at=_TIME),
    "pages": _build_schema(page_id=_KEY, url=_TEXT, html=_TEXT),
}


class SourceError(ValueError):
    """Raised when a source is missing a table or column, or a column has an incompatible type."""


def conform_to_schema(source_df: DataFrame, table: str, *extra_exprs: str) -> DataFrame:
    """Validate and cast `source_df` to the declared schema of `table`, appending any SQL `extra_exprs`.

    Reading Parquet with an explicit schema would fill a missing column with nulls, and a null
    `course_id` makes every course look deleted, so the source schema is validated instead.
    """
    source_types = {field.name.lower(): field.dataType for field in source_df.schema}
    for field in SCHEMAS[table]:
        if field.name not in source_types:
            raise SourceError(f"column {table}.{field.name} is missing")
        if not _is_safe_cast(source_types[field.name], field.dataType):
            raise SourceError(
                f"column {table}.{field.name} is {source_types[field.name].simpleString()}, "
                f"which cannot be used as {field.dataType.simpleString()}"
            )
    return source_df.selectExpr(
        *(
            _build_cast_sql(table, field, source_types[field.name])
            for field in SCHEMAS[table]
        ),
        *extra_exprs,
    )


def _build_cast_sql(table: str, field: StructField, source_type: DataType) -> str:
    """Build the SQL cast to the declared type. Fractional decimals raise an error instead of being truncated."""
    value_sql = quoted_name = f"`{field.name}`"
    if isinstance(source_type, DecimalType) and source_type.scale > 0:
        error_message_sql = f"'column {table}.{field.name} holds ' || {quoted_name} || ', which is no whole number'"
        value_sql = f"if({quoted_name} != floor({quoted_name}), raise_error({error_message_sql}), {quoted_name})"
    return f"CAST({value_sql} AS {field.dataType.simpleString()}) AS {quoted_name}"


def _is_safe_cast(source_type: DataType, target_type: DataType) -> bool:
    """Check whether the types are compatible. Decimals are allowed, as databases often return integers that way."""
    compatible_types = {
        _KEY: (IntegralType, DecimalType),
        _TEXT: (StringType, VarcharType, CharType),
        _TIME: (TimestampNTZType, TimestampType, DateType),
    }
    return isinstance(source_type, (NullType, *compatible_types[target_type]))
