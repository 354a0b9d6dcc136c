"""SQL expressions for parsing sales exports. Invalid text yields null and never fails a job."""

from __future__ import annotations

# Strings that represent a missing value in an export.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Spark's casts accept more than the feeds allow ("5d", "2024-1"), so validate with a regex first.
_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_SIMPLE_NUMBER = r"\A-?+\d{1,9}+\.?+\d{0,6}+\z"
_SIMPLE_INTEGER = r"\A-?+\d{1,9}+\z"
_INFINITY = r"(?i)\A[+-]?inf(?:inity)?\z"
_KEY = r"\A[+-]?\d{1,18}(?:\.0+)?\z"
_SLASH_DATE = r"\A\d\d?/\d\d?/(?:19|20|21)\d\d(?: \d\d?:\d\d)?\z"
_ISO_DATE = r"\A(?:19|20|21)\d\d-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\z"

_MARKER_LIST = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)


def is_present(text: str) -> str:
    """Check that the text is not a missing-value marker. Null input yields null."""
    return f"{text} NOT IN ({_MARKER_LIST})"


def null_if_missing(text: str) -> str:
    """Replace missing-value markers with null, leaving other text unchanged."""
    return f"IF({is_present(text)}, {text}, NULL)"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace.

    Most values start and end in visible ASCII, and checking for that is far cheaper than trimming.
    """
    last_byte = f"string(substring(binary({text}), -1))"
    is_trimmed = (
        f"{text} >= '!' AND {text} < '~' AND {last_byte} >= '!' AND {last_byte} < '~'"
    )
    return f"IF({is_trimmed}, {text}, btrim({text}, '{WHITE_SPACE}'))"


def key(text: str) -> str:
    """Parse trimmed text as an order or line number. Spreadsheets may write 7 as "007" or "7.0"."""
    return f"IF({text} RLIKE r'{_KEY}', bigint(substring_index({text}, '.', 1)), NULL)"


def number(text: str) -> str:
    """Parse trimmed text as a double, or return null if non-numeric or of magnitude >= 10^15.

    Values just below the limit round up to it as doubles, so their first significant digit is
    checked to distinguish them.
    """
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    return f"""try_cast(CASE
        WHEN {text} RLIKE r'{_SIMPLE_NUMBER}' THEN {text}
        WHEN {text} NOT RLIKE r'{_NUMBER}' THEN NULL
        WHEN {magnitude} < 1e15 OR {magnitude} = 1e15 AND {text} RLIKE '^[+-]?[0.]*9' THEN {text}
    END AS DOUBLE)"""


def is_numeric(text: str) -> str:
    """Check whether trimmed text is a number of any magnitude, including infinity. Never null."""
    return f"(({text} RLIKE r'{_NUMBER}|{_INFINITY}') IS TRUE)"


def may_reach_a_billion(text: str) -> str:
    """Check cheaply, without parsing, whether the magnitude could be a billion or more.

    Such a value needs at least ten digits, an exponent or "inf".
    """
    return f"(octet_length({text}) > 9 OR {text} LIKE ANY ('%e%', '%E%', '%f%', '%F%'))"


def cents(text: str, money_type: str) -> str:
    """Parse trimmed text as `money_type`, or return null if it is non-numeric or overflows.

    Rounds the source digits rather than a double, so 1.005 gives 1.01. Extreme exponents
    skip the decimal cast, which would expand 1e-999999999 digit by digit.
    """
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    return f"""try_cast(CASE
        WHEN {text} RLIKE r'{_SIMPLE_NUMBER}' THEN {text}
        WHEN {text} NOT RLIKE r'{_NUMBER}' THEN NULL
        WHEN {magnitude} < 1e-3 THEN '0'
        WHEN {magnitude} < 1e15 THEN {text}
    END AS {money_type})"""


def whole_part(text: str, integer_type: str) -> str:
    """Parse trimmed text as `integer_type`, or return null if it is non-numeric or overflows.

    Truncates toward zero using the source digits, not a double, so 2.99999999999999999 gives 2.
    """
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    digits = f"regexp_replace({text}, '[.]|[eE].*', '')"
    exponent = f"nvl(try_cast(regexp_extract({text}, '[eE](.*)') AS INT), 0)"
    decimal_pos = f"regexp_instr({text} || '.', '[.eE]') - 1 + {exponent}"
    return f"""try_cast(CASE
        WHEN {text} RLIKE r'{_SIMPLE_INTEGER}' THEN {text}
        WHEN {text} NOT RLIKE r'{_NUMBER}' THEN NULL
        WHEN {magnitude} < 1 THEN '0'
        WHEN {magnitude} <= 1e15 THEN regexp_replace(rpad({digits}, {decimal_pos}, '0'), '^[+-]?$', '0')
    END AS {integer_type})"""


def parse_slash_timestamp(text: str) -> str:
    """Parse M/D/YYYY with an optional H:MM as TIMESTAMP_NTZ, for the years 1900 to 2199."""
    return f"try_cast({_slash_date_to_iso(text)} AS TIMESTAMP_NTZ)"


def parse_timestamp(text: str) -> str:
    """Parse a trimmed date in `parse_slash_timestamp` format, or ISO with optional HH:MM:SS."""
    iso = f"IF({text} RLIKE r'{_ISO_DATE}', {text}, NULL)"
    return f"try_cast(coalesce({_slash_date_to_iso(text)}, {iso}) AS TIMESTAMP_NTZ)"


def _slash_date_to_iso(text: str) -> str:
    month_and_day = f"replace(substring_index({text}, '/', 2), '/', '-')"
    iso = f"overlay(substring_index({text}, '/', -1), '-' || {month_and_day}, 5, 0)"
    return f"IF({text} RLIKE r'{_SLASH_DATE}', {iso}, NULL)"


def fingerprint(*exprs: str) -> str:
    """Hash strings or string arrays into a 32-byte SHA-256 digest for comparing wide rows.

    Inputs must be non-null. They are joined with a separator byte that never occurs in UTF-8.
    """
    return f"unhex(sha2(concat_ws(string(X'FF'), {', '.join(exprs)}), 256))"
