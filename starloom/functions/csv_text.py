"""SQL expressions for parsing and validating input CSV files.

A field that starts with a quote is quoted and may contain commas, line breaks and doubled quotes;
a quote anywhere else is a literal character. Lines end in LF or CRLF. All quantifiers are
possessive, so matching takes linear time and constant stack space regardless of field length.
"""

from __future__ import annotations

from starloom.functions.export_text import WHITE_SPACE

CHARSETS = ("utf-8", "latin-1")

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n])"{_QUOTED_TEXT}"?|"|\r(?!\n))++'
_BALANCED_QUOTES = rf'\A(?:[^"]++|(?<![^,\n])"{_QUOTED_TEXT}"|(?<=[^,\n])")*+\z'
_FIELD = rf'(?:"{_QUOTED_TEXT}")?+[^,\n]*+'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'


def decode_bytes(content: str, charset: str) -> str:
    """Decode bytes to a string, or return null if the charset is unknown or decoding fails."""
    return f"""CASE {charset}
        WHEN 'utf-8' THEN try_validate_utf8(string({content}))
        WHEN 'latin-1' THEN decode({content}, 'ISO-8859-1')
    END"""


def strip_bom(content: str) -> str:
    """Strip a leading UTF-8 BOM, which some programs write regardless of the file's charset."""
    return f"IF(substring({content}, 1, 3) = X'EFBBBF', substring({content}, 4), {content})"


def records(text: str) -> str:
    """Split CSV text into an array of records, dropping line terminators and empty lines."""
    return f"regexp_extract_all({text}, r'{_RECORD}', 0)"


def has_unclosed_quote(text: str) -> str:
    """Check whether the text ends inside a quoted field."""
    return f"({text} NOT RLIKE r'{_BALANCED_QUOTES}')"


def has_extra_fields(text: str, max_fields: str) -> str:
    """Check whether any record in the text has more than `max_fields` fields."""
    start = rf"\A(?:{_FIELD}(?:,{_FIELD}){{0,"
    end = r"}+(?:\n|\z))*+\z"
    return f"({text} NOT RLIKE concat(r'{start}', {max_fields} - 1, r'{end}'))"


def fields(record: str, empty_as_null: bool = False) -> str:
    """Split a record into an array of unquoted fields.

    If `empty_as_null` is set, empty fields become null unless they are quoted.
    """
    raw_fields = f"regexp_extract_all(concat({record}, ','), r'({_FIELD}),', 1)"
    split_fields = f"split({record}, ',')"
    value = _unquote("field")
    if empty_as_null:
        split_fields = (
            f"transform({split_fields}, field -> IF(field = '', NULL, field))"
        )
        value = f"IF(field = '', NULL, {value})"
    return f"""IF(contains({record}, '"'), transform({raw_fields}, field -> {value}), {split_fields})"""


def _unquote(field: str) -> str:
    """Unquote a field, using a regex only if it contains more than two quotes."""
    quoted_text, suffix = (
        f"regexp_extract({field}, r'{_QUOTED_FIELD}', {group})" for group in (1, 2)
    )
    return f"""CASE
        WHEN NOT startswith({field}, '"') THEN {field}
        WHEN substring_index({field}, '"', 3) = {field} THEN replace({field}, '"', '')
        ELSE replace({quoted_text}, '""', '"') || {suffix}
    END"""


def parse_header(header: str) -> str:
    """Parse a header record into trimmed, lowercase column names."""
    return f"transform({fields(header)}, name -> lower(btrim(name, '{WHITE_SPACE}')))"


def build_header_checks(header: str, extra_fields_check: str) -> dict[str, str]:
    """Return named predicates that detect when a file's fields cannot be mapped to its header."""
    duplicate_name_check = f"size(array_distinct({header})) < size({header})"
    return {"repeated_name": duplicate_name_check, "long_record": extra_fields_check}


def first_failed_check(**conditions: str) -> str:
    """Return the name of the first true failure condition, or null if the file is readable."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return f"CASE {cases} END"
