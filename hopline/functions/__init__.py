"""Column expressions shared by the operators."""

from hopline.functions.files import file_date, is_dated, landed_name, name_token
from hopline.functions.numbers import lenient_double, outside_range, reads_as_double
from hopline.functions.records import record_fingerprint, record_struct
from hopline.functions.text import folded, host_key, nfc, normalized_id, phone_key

__all__ = [
    "file_date",
    "folded",
    "host_key",
    "is_dated",
    "landed_name",
    "lenient_double",
    "name_token",
    "nfc",
    "normalized_id",
    "outside_range",
    "phone_key",
    "reads_as_double",
    "record_fingerprint",
    "record_struct",
]
