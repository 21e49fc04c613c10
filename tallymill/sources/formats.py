"""Supported file formats, with read and write options that round-trip values losslessly."""

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_UTC_OPTIONS = {"timeZone": "UTC"}
_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_DIALECT, **_UTC_OPTIONS, **_TIMESTAMP_OPTIONS, "lineSep": "\n"},
    "json": {**_UTC_OPTIONS, **_TIMESTAMP_OPTIONS},
}

# Fail on rows or CSV headers that do not match the schema instead of producing rows of nulls.
# A non-default nullValue makes the CSV reader distinguish an empty field from a quoted empty string ("").
READ_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_DIALECT,
        **_UTC_OPTIONS,
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "multiLine": "true",
        "nullValue": "\0null\0",
    },
    "json": {**_UTC_OPTIONS, "mode": "FAILFAST"},
}

FILE_FORMATS = tuple(WRITE_OPTIONS)


def validate_format(file_format: str) -> str:
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"unknown file format {file_format!r}; choose from {FILE_FORMATS}"
        )
    return file_format
