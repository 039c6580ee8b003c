"""Strict parsing of raw JSON documents from the landing zone."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    concat,
    endswith,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sequence,
    struct,
    transform,
    when,
)

from saleclock.functions import ColumnOrName

DOCUMENT_SUFFIX = ".json"
STRING_MAP = "map<string, string>"

# Random sentinel keys prevent a document body from spoofing the end of its envelope.
_OPEN, _CLOSE = (secrets.token_hex(8) for _ in range(2))
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    "maxStringLen": str(2**31 - 1),
}

# Regex grammar for a JSON object whose values are strings or null.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_MEMBER = (
    f"{_WHITESPACE}{_STRING}{_WHITESPACE}:{_WHITESPACE}(?:{_STRING}|null){_WHITESPACE}"
)
_FLAT_OBJECT = rf"\A{_WHITESPACE}\{{(?:{_MEMBER}(?:,{_MEMBER})*+)\}}{_WHITESPACE}\z"


def is_document(file_name: ColumnOrName) -> Column:
    return endswith(file_name, lit(DOCUMENT_SUFFIX))


def document_id(file_name: ColumnOrName) -> Column:
    """Extract the game ID from a document's file name."""
    return regexp_replace(file_name, rf"\Q{DOCUMENT_SUFFIX}\E\z", "")


def parse_whole(body: ColumnOrName, data_type: str) -> Column:
    """Parse `body` as exactly one complete JSON value of `data_type`, or return null.

    Plain `from_json` returns partial results for malformed input, ignores trailing text and
    accepts a single object as an array. Wrapping the body in an envelope turns each case into a
    parse error or a sentinel key mismatch, so a single pass both parses and validates it.
    """
    envelope = from_json(
        concat(lit(f'{{"parts":{{"{_OPEN}":'), body, lit(f',"{_CLOSE}":null}}}}')),
        f"parts map<string, {data_type}>, error string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_envelope(parsed: Column) -> Column:
        is_valid = parsed["error"].isNull() & (
            map_keys(parsed["parts"]) == lit([_OPEN, _CLOSE])
        )
        return when(is_valid, parsed["parts"][_OPEN])

    # Bind the envelope to a lambda argument so it is parsed once rather than per field access.
    return get(transform(array(envelope), unwrap_envelope), 0)


def parse_members(body: ColumnOrName) -> Column:
    """Parse one complete JSON object of strings into `key`/`value` entries, or return null.

    The JSON parser limits keys, but not values, to 50,000 characters. If it rejects a well-formed
    object, fall back to parsing the object as an array of alternating keys and values.
    """
    tokens = regexp_extract_all(body, lit(f"{_STRING}|null"), 0)
    array_json = concat(lit("["), array_join(tokens, ","), lit("]"))

    def build_entries(items: Column) -> Column:
        def build_entry(index: Column) -> Column:
            return struct(items[index].alias("key"), items[index + 1].alias("value"))

        return transform(sequence(lit(0), array_size(items) - 2, lit(2)), build_entry)

    fallback_entries = transform(
        array(parse_whole(array_json, "array<string>")), build_entries
    )[0]
    entries = map_entries(parse_whole(body, STRING_MAP))
    return coalesce(entries, when(rlike(body, lit(_FLAT_OBJECT)), fallback_entries))
