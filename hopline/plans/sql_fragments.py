"""DuckDB SQL pieces shared by the reference statements of the reports.

Each report module states what its query returns as a DuckDB statement over the input tables
(``brewery_records``, ``api_pages``, ``quality_rules``); the tests run both and compare. The
pieces below restate the feed's rules in DuckDB's dialect: RE2 has no "end or before a final
line break" anchor, so the patterns spell that case out.
"""

# Rows of dated files with their file date.
DATED_CTE = r"""dated AS (
  SELECT *, try_strptime(regexp_extract(file_name, '_([0-9]{8})\.json$', 1), '%Y%m%d')::DATE AS snapshot_date
  FROM brewery_records
  WHERE try_strptime(regexp_extract(file_name, '_([0-9]{8})\.json$', 1), '%Y%m%d') IS NOT NULL
)"""

# A required field is NULL.
IS_ERROR = (
    "(id IS NULL OR name IS NULL OR brewery_type IS NULL OR address_1 IS NULL OR city IS NULL "
    "OR state_province IS NULL OR postal_code IS NULL OR country IS NULL)"
)

_LINE_END = r"(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?"
_NUM = r"\s*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*"


def _coord_bad(col: str, lo: int, hi: int) -> str:
    v = f"TRY_CAST(regexp_replace({col}, '^\\s+|\\s+$', '', 'g') AS DOUBLE)"
    return (
        f"(coalesce(regexp_full_match({col}, '{_NUM}'), false) "
        f"AND (isnan({v}) OR {v} < {lo} OR {v} > {hi}))"
    )


POSTAL_BAD = f"(postal_code IS NOT NULL AND NOT regexp_full_match(postal_code, '[0-9-]*{_LINE_END}'))"
PHONE_BAD = f"(phone IS NOT NULL AND NOT regexp_full_match(phone, '[0-9]*{_LINE_END}'))"
LON_BAD = _coord_bad("longitude", -180, 180)
LAT_BAD = _coord_bad("latitude", -90, 90)
ANY_WARNING = f"({POSTAL_BAD} OR {PHONE_BAD} OR {LON_BAD} OR {LAT_BAD})"

FIELD_STATUS = (
    "concat_ws(', ', "
    "CASE WHEN id IS NULL THEN 'id' END, "
    "CASE WHEN name IS NULL THEN 'name' END, "
    "CASE WHEN brewery_type IS NULL THEN 'brewery_type' END, "
    "CASE WHEN address_1 IS NULL THEN 'address_1' END, "
    "CASE WHEN city IS NULL THEN 'city' END, "
    "CASE WHEN state_province IS NULL THEN 'state_province' END, "
    f"CASE WHEN postal_code IS NULL OR {POSTAL_BAD} THEN 'postal_code' END, "
    "CASE WHEN country IS NULL THEN 'country' END, "
    f"CASE WHEN {PHONE_BAD} THEN 'phone' END, "
    f"CASE WHEN {LON_BAD} THEN 'longitude' END, "
    f"CASE WHEN {LAT_BAD} THEN 'latitude' END)"
)

STATUS = f"CASE WHEN {IS_ERROR} THEN 'error' WHEN {ANY_WARNING} THEN 'warning' END"

RECORD_COLUMNS = (
    "id, name, brewery_type, address_1, address_2, address_3, city, state_province, "
    "postal_code, country, longitude, latitude, phone, website_url, state, street"
)

# Rows of the newest file date.
NEWEST_CTE = "newest AS (SELECT * FROM dated WHERE snapshot_date = (SELECT max(snapshot_date) FROM dated))"

# Distinct ids of error rows of the whole load.
ERROR_IDS_CTE = f"error_ids AS (SELECT DISTINCT id FROM dated WHERE {IS_ERROR} AND id IS NOT NULL)"

# The rows the published summary counts.
COUNTED_CTE = "counted AS (SELECT * FROM newest WHERE id IS NULL OR id NOT IN (SELECT id FROM error_ids))"
