"""SQL expressions for strict JSON parsing that distinguish missing, null and mistyped values.

On its own, ``from_json`` maps all three to null, rounds long numbers and ignores trailing content.
To avoid this, every scalar is first encoded as a type-tagged string, called a *token*::

    "12.5"  ->  ' 12.5'        12.5  ->  '12.5 '        null  ->  'null '

Strings, including keys, get a leading space and other scalars get a trailing space. The token of
an array or object is its encoded text, and the token of a missing key is NULL.

All functions take and return SQL strings for use with ``selectExpr`` or ``expr``. Streams replan
these long expressions on every micro-batch, and a SQL string reaches the JVM in a single call.
"""

from collections.abc import Collection, Mapping, Sequence

from stakeline.schemas import MONEY

# Accepted formats for numeric and timestamp strings. Spark's casts are more permissive and accept
# values such as '7.5d', '0x1p4' or a bare year.
NUMERIC_PATTERN = r" *[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)? *"
TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z| UTC|[+-]\d\d:\d\d)?)?"
)

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
MIN_EPOCH_SECONDS = "-62135596800"
MAX_EPOCH_SECONDS = "253402300799.999999"

# Token returned by ``parse_flat_object`` for a missing key.
MISSING_TOKEN = "' '"

# Match JSON strings, and other scalars in value position. These patterns do not backtrack.
_STRING = r'(?<!\\)"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_SCALAR = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|null"
_NON_STRING_SCALAR = rf"(?<![^\s\[:,])({_SCALAR})(?!\s*+:)"
_VALID_STRING = r'(?<!\\)"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_PLAIN_STRING = r'"[^"\\\x00-\x1f]++"'
_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'corrupt',
    'maxNestingDepth', '2147483647', 'maxStringLen', '2147483647')"""


def parse_object(text: str) -> str:
    """Parse a JSON object into a map of key tokens to value tokens, or null for any other input.

    Member order and duplicate keys are preserved. Keys of 50,000 characters and values nested
    1,000 levels deep also return null; see ``parse_oversized``.
    """
    return _parse(
        text, "map<string, string>", '{"end": ""}', "map_contains_key({}, 'end')"
    )


def parse_flat_object(text: str, keys: Sequence[str]) -> str:
    """Validate and parse a flat JSON object with one regex, as a fast path for typical records.

    The object must be on one line, with no keys outside ``keys`` and no nested values, escapes or
    empty strings. Returns each key's last value token or ``MISSING_TOKEN``; null for other input.
    """
    member_pattern = "|".join(f'{key}": ?({_PLAIN_STRING}|{_SCALAR})' for key in keys)
    record_pattern = rf'\A\{{(?:"(?:{member_pattern})(?:, ?(?=")|(?=\}})))*+\}}\z'
    replacement = "".join(rf"${group + 1} \n" for group in range(len(keys)))
    lines = (
        f"nullif(regexp_replace({text}, r'{record_pattern}', '{replacement}'), {text})"
    )
    return rf"""split(replace(replace({lines}, '" \n', '\n'), '"', ' '), '\n')"""


def parse_array(text: str) -> str:
    """Parse a JSON array into element tokens, or null for any other input."""
    return _parse(text, "array<string>", '["end"]', "{} = array('end')")


def is_json(text: str) -> str:
    """Check that ``text`` is exactly one strict JSON value, regardless of depth or key length."""
    blanked = (
        f"""regexp_replace({text}, r'{_VALID_STRING}|{_NON_STRING_SCALAR}', '""')"""
    )
    # Only a single value is valid both after a key and inside an array. The parser skips both.
    wrapped = """concat('{"a": ', blanked, ', "b": [', blanked, '], "end": true}')"""
    parsed = (
        f"from_json({wrapped}, 'end boolean, corrupt string', {_STRICT_JSON_OPTIONS})"
    )
    is_valid = _let("parsed", parsed, "parsed.corrupt IS NULL AND parsed.end IS TRUE")
    return _let("blanked", blanked, is_valid)


def parse_oversized(text: str) -> str:
    """Parse a valid object too large for ``parse_object`` into alternating key and value tokens.

    Spark's parser limits key length and the nesting depth of returned values. To work around
    this, nested values are emptied and the members are parsed as array elements.
    """
    segments = rf"""regexp_extract_all({text}, r'(?:{_STRING}|[^"\[\]{{}}])++|[\[\]{{}}]', 0)"""
    members = f"""aggregate({segments}, named_struct('depth', 0, 'kept', ''),
        (so_far, piece) -> named_struct(
            'depth', so_far.depth + int(piece IN ('[', '{{')) - int(piece IN (']', '}}')),
            'kept', if(so_far.depth != 1, so_far.kept, concat(so_far.kept, CASE piece
                WHEN '[' THEN '[]' WHEN '{{' THEN '{{}}' WHEN '}}' THEN ',0' ELSE piece END))),
        so_far -> so_far.kept)"""
    # The appended 0 ensures a colon or comma follows every string. It is dropped after parsing.
    elements = rf"""concat('[', regexp_replace({members}, r'({_STRING})\s*+[:,]', '$1,'), ']')"""
    return _let("tokens", parse_array(elements), "slice(tokens, 1, size(tokens) - 1)")


def key_token(key: str) -> str:
    return f"' {key}'"


def decode_string(token: str) -> str:
    """Decode a string or key token by removing its leading space."""
    return f"substr({token}, 2)"


def is_null(token: str) -> str:
    return f"{token} = 'null '"


def is_string(token: str) -> str:
    return f"startswith({token}, ' ')"


def is_number(token: str) -> str:
    return f"({token} >= '-' AND {token} < ':')"


def json_type(token: str) -> str:
    """Return the token's JSON type: string, number, null, array, object or boolean."""
    return f"""CASE WHEN {is_string(token)} THEN 'string' WHEN {is_number(token)} THEN 'number'
        WHEN {is_null(token)} THEN 'null' WHEN startswith({token}, '[') THEN 'array'
        WHEN startswith({token}, '{{') THEN 'object' ELSE 'boolean' END"""


def as_boolean(token: str) -> str:
    return f"CASE {token} WHEN 'true ' THEN true WHEN 'false ' THEN false END"


def as_text(token: str) -> str:
    """Cast a string or integer token to a string; null for any other type."""
    return f"""CASE WHEN {is_string(token)} THEN {decode_string(token)} WHEN {token} = '-0 ' THEN '0'
        WHEN {_matches(token, "-?[0-9]+ ")} THEN rtrim({token}) END"""


def as_double(token: str) -> str:
    """Cast a quoted or unquoted number to a double; null if it is non-numeric or not finite."""
    number = f"try_cast({token} AS double)"
    return f"""CASE WHEN NOT {_is_numeric(token)} THEN NULL
        WHEN abs({number}) < double('Infinity') THEN {number} END"""


def as_money(token: str) -> str:
    """Cast a quoted or unquoted number to ``MONEY``, rounding half up to nine decimal places.

    Returns null for non-numeric input or on overflow.
    """
    return f"CASE WHEN {_is_numeric(token)} THEN {_as_decimal(token, MONEY)} END"


def as_timestamp(token: str) -> str:
    """Cast epoch seconds or a string matching ``TIMESTAMP_PATTERN`` to a timestamp.

    Returns null for any other input or for values outside the years 1 to 9999.
    """
    timestamp = f"""CASE
        WHEN {is_number(token)} THEN timestamp_seconds({_as_decimal(token, "decimal(18,6)")})
        WHEN {_matches(token, f" {TIMESTAMP_PATTERN}")} THEN try_cast({token} AS timestamp) END"""
    min_ts = f"timestamp_seconds({MIN_EPOCH_SECONDS})"
    max_ts = f"timestamp_seconds({MAX_EPOCH_SECONDS})"
    return f"CASE WHEN {timestamp} >= {min_ts} AND {timestamp} <= {max_ts} THEN {timestamp} END"


CONVERSIONS = {
    "string": as_text,
    "double": as_double,
    MONEY: as_money,
    "timestamp": as_timestamp,
}


def parse_object_array(text: str, field_names: Collection[str]) -> str:
    """Parse a JSON array of objects into structs holding the tokens of ``field_names``.

    Non-object elements become null. The whole result is null if the input is not an array.
    """
    tagged_schema = ", ".join(f"` {name}` string" for name in field_names)
    output_schema = ", ".join(f"{name} string" for name in field_names)
    return f"""transform({parse_array(text)}, element -> CASE WHEN startswith(element, '{{')
        THEN CAST(from_json(element, '{tagged_schema}') AS struct<{output_schema}>) END)"""


def cast_strict(token: str, sql_type: str) -> str:
    """Cast a token to ``sql_type`` only if its JSON type matches; quoted numbers aren't coerced."""
    if sql_type == "string":
        return f"CASE WHEN {is_string(token)} THEN {decode_string(token)} END"
    value = (
        f"try_cast({token} AS bigint)"
        if sql_type == "bigint"
        else CONVERSIONS[sql_type](token)
    )
    return f"CASE WHEN {is_number(token)} THEN {value} END"


def parse_struct_array(text: str, fields: Mapping[str, str]) -> str:
    """Parse a JSON array of objects into typed structs. ``fields`` maps names to SQL types.

    Missing members become null and extra members are ignored. The whole result is null if any
    element is not an object or has a member of the wrong type.
    """
    values = {
        name: cast_strict(f"item.{name}", sql_type) for name, sql_type in fields.items()
    }
    types_match = " AND ".join(
        f"(item.{name} IS NULL OR {is_null(f'item.{name}')} OR {value} IS NOT NULL)"
        for name, value in values.items()
    )
    struct_args = ", ".join(f"'{name}', {value}" for name, value in values.items())
    return _let(
        "items",
        parse_object_array(text, fields),
        f"""CASE WHEN forall(items, item -> item IS NOT NULL AND {types_match})
            THEN transform(items, item -> named_struct({struct_args})) END""",
    )


def _parse(text: str, sql_type: str, sentinel: str, sentinel_check: str) -> str:
    """Tokenize ``text`` and parse it as the first element of an array, followed by ``sentinel``.

    The sentinel is the second element only if the input is one complete value with no trailing
    content. The input cannot forge the sentinel because all its tokenized strings contain a space.
    """
    tokenized = (
        f"""regexp_replace({text}, r'{_STRING}|{_NON_STRING_SCALAR}', '"$2 $1"')"""
    )
    wrapped = f"""concat('{{"values": [', {tokenized}, ', {sentinel}]}}')"""
    parsed = f"from_json({wrapped}, 'values array<{sql_type}>, corrupt string', {_STRICT_JSON_OPTIONS})"
    is_valid = (
        f"parsed.corrupt IS NULL AND {sentinel_check.format('get(parsed.values, 1)')}"
    )
    return _let("parsed", parsed, f"CASE WHEN {is_valid} THEN parsed.values[0] END")


def _matches(token: str, pattern: str) -> str:
    return rf"{token} RLIKE r'\A{pattern}\z'"


def _is_numeric(token: str) -> str:
    return f"({is_number(token)} OR {_matches(token, NUMERIC_PATTERN)})"


def _as_decimal(token: str, sql_type: str) -> str:
    """Exponents are checked on a double first, as expanding 1e-999999999 would stall the task."""
    magnitude = f"abs(try_cast({token} AS double))"
    decimal_value = f"try_cast({token} AS {sql_type})"
    return f"""CASE WHEN NOT (contains({token}, 'e') OR contains({token}, 'E')) THEN {decimal_value}
        WHEN {magnitude} < 1e-10 THEN CAST(0 AS {sql_type}) WHEN {magnitude} < 1e30 THEN {decimal_value} END"""


def _let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
