"""DuckDB SQL equivalents of this package's column expressions, used by the jobs' `sql` modules."""

_PLATFORMS = """
    WHEN contains(segment, 'mssql') THEN 'W' WHEN contains(segment, 'mysql') THEN 'L'
    WHEN contains(segment, 'oracle') THEN 'L' WHEN contains(segment, 'windows') THEN 'W'
    WHEN contains(segment, 'freebsd') THEN 'F' WHEN contains(segment, 'solaris') THEN 'S'
    WHEN contains(segment, 'linux') THEN 'L'
"""
OS_CLASS = f"CASE WHEN contains(segment, 'ss') THEN 'SS' {_PLATFORMS} ELSE 'na' END"
OS_CLASS_CORRECTED = (
    f"CASE {_PLATFORMS} WHEN contains(segment, 'ss') THEN 'SS' ELSE 'na' END"
)
LINKABLE = "coalesce(NOT regexp_matches(segment, 'mon$|test'), false)"

FIRST_NAME = "nullif(regexp_extract(contact, '(?s)^.* '), '')"
LAST_NAME = "nullif(trim(regexp_replace(contact, '^[^ ]* ', ''), ' '), '')"
FIRST_NAME_CORRECTED = (
    "nullif(trim(regexp_extract(trim(contact, ' '), '(?s)^.* '), ' '), '')"
)
LAST_NAME_CORRECTED = "nullif(regexp_extract(trim(contact, ' '), '[^ ]*$'), '')"

EMAIL_KEY = "CASE WHEN contains(email, '@') THEN lower(trim(email, ' ')) END"
PHONE_KEY = (
    "nullif(regexp_extract(regexp_replace(phone, '[^0-9]', '', 'g'), '.{7,}'), '')"
)
