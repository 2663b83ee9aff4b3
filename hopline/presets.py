"""Field lists, schemas and the default rule set of the brewery feed."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen record fields the feed sends, in the feed's own order.
RECORD_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)

# Fields that must not be NULL; a NULL in any of them makes the record an error.
REQUIRED_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "city",
    "state_province",
    "postal_code",
    "country",
)

# Order of field names in a record's list of failed fields.
FIELD_STATUS_ORDER = REQUIRED_FIELDS + ("phone", "longitude", "latitude")

# Dimensions of the published summary.
SUMMARY_DIMENSIONS = ("brewery_type", "country", "state")

# Lineage columns a landed record carries.
LINEAGE_COLUMNS = ("file_name", "landed_at")

# Patterns of the default warning rules (Java regular expressions).
POSTAL_CODE_PATTERN = "^[0-9-]*$"
PHONE_PATTERN = "^[0-9]*$"

# Inclusive coordinate ranges of the default warning rules.
LONGITUDE_RANGE = (-180.0, 180.0)
LATITUDE_RANGE = (-90.0, 90.0)

# Mark used when nothing has been loaded yet.
FLOOR_DATE = "1900-01-01"

RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RECORD_FIELDS])

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
    + list(RECORD_SCHEMA.fields)
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("brewery_type", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("quantity", T.LongType(), True),
    ]
)
