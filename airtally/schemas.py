"""Column groups and schema definitions for all input tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Emission record fields, in export file order. `substance` is a code and
# `source_type` is that substance's name; `oktmo_code` identifies the territory.
RECORD_FIELDS = (
    "section",
    "indicator",
    "unit",
    "code",
    "substance",
    "source_type",
    "emission_type",
    "location_level",
    "region",
    "municipal_district",
    "municipal_formation",
    "oktmo_code",
    "year",
    "value",
)

# Columns of the four star schema tables. Each dimension lists its key first.
FACT_COLUMNS = ("section", "code", "substance", "value", "oktmo_code", "year")
INDICATOR_COLUMNS = ("code", "indicator")
SUBSTANCE_COLUMNS = ("substance", "source_type")
LOCATION_COLUMNS = ("oktmo_code", "municipal_formation", "municipal_district", "region")

PLACE_COLUMNS = ("region", "municipal_district", "municipal_formation")
SERIES_KEY = ("section", "code", "substance", "oktmo_code")
MEASUREMENT_KEY = (*SERIES_KEY, "year")


def text_schema(*names: str, **types: DataType) -> StructType:
    """Build a schema whose columns default to `StringType` unless overridden in `types`."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


LINE_SCHEMA = text_schema("line_no", "file_name", "line_text", line_no=LongType())
RELEASE_SCHEMA = text_schema("record_no", *RECORD_FIELDS, record_no=LongType())
LATE_SCHEMA = text_schema(
    "record_id",
    "delivery_id",
    "filed_at",
    *RECORD_FIELDS,
    record_id=LongType(),
    delivery_id=LongType(),
    filed_at=TimestampType(),
)

FACT_SCHEMA = text_schema(*FACT_COLUMNS, value=DoubleType(), year=IntegerType())
INDICATOR_SCHEMA = text_schema(*INDICATOR_COLUMNS)
SUBSTANCE_SCHEMA = text_schema(*SUBSTANCE_COLUMNS)
LOCATION_SCHEMA = text_schema(*LOCATION_COLUMNS)

SELECTION_SCHEMA = text_schema(
    "selection_id",
    "section",
    "years",
    "level",
    "regions",
    "substances",
    "codes",
    selection_id=LongType(),
    years=ArrayType(IntegerType()),
    regions=ArrayType(StringType()),
    substances=ArrayType(StringType()),
    codes=ArrayType(StringType()),
)
