"""Validate JSON records against the bets schema and convert them to typed columns.

The message feed and the backfill files share these rules. Everything is a SQL expression, so
validation is a single pass in the JVM, without a shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stakeline.functions import json_values
from stakeline.functions.json_values import MISSING_TOKEN, is_null, key_token
from stakeline.operators.relational import with_optimizer_barrier
from stakeline.schemas import BET_COLUMNS, BETS, REQUIRED_BET_COLUMNS

_ERROR_PRECEDENCE = ("missing_key", "unknown_field", "null_required", "bad_value")
_TOKENS = {name: f"given_{name}" for name in BET_COLUMNS}
_KNOWN_KEYS = f"array({', '.join(map(key_token, BET_COLUMNS))})"
_UNKNOWN_KEYS = f"coalesce(array_except(keys, {_KNOWN_KEYS}), array())"

# SQL over ``conform_to_schema`` output: keys not in the bets schema, in code-point order.
UNKNOWN_KEY_NAMES = (
    f"sort_array(transform({_UNKNOWN_KEYS}, key -> {json_values.decode_string('key')}))"
)


def parse_json_objects(records: DataFrame, column: str) -> DataFrame:
    """Parse each string or binary value in ``column`` as a JSON object.

    Adds the object's top-level ``keys`` and ``values`` as token arrays. The arrays are reversed, so
    looking up a duplicate key finds its last occurrence. Also adds ``reason``: bad_utf8, malformed,
    not_object, or null for a valid object.
    """
    text = f"CAST({column} AS string)"
    parsed = records.selectExpr("*", f"{json_values.parse_object(text)} AS members")
    reason_sql = rf"""CASE WHEN NOT is_valid_utf8({text}) THEN 'bad_utf8'
        WHEN members IS NOT NULL OR {text} IS NULL THEN NULL
        WHEN NOT {json_values.is_json(text)} THEN 'malformed'
        WHEN {text} NOT RLIKE r'\A\s*+\{{' THEN 'not_object' END"""
    oversized_sql = f"""CASE WHEN members IS NULL AND reason IS NULL AND {text} IS NOT NULL
        THEN {json_values.parse_oversized(text)} END"""
    validated = parsed.selectExpr("*", f"{reason_sql} AS reason").selectExpr(
        "*", f"{oversized_sql} AS flat"
    )
    return validated.selectExpr(
        *records.columns,
        "reverse(coalesce(map_keys(members), filter(flat, (token, n) -> n % 2 = 0))) AS keys",
        "reverse(coalesce(map_values(members), filter(flat, (token, n) -> n % 2 = 1))) AS values",
        f"if({text} IS NULL, 'malformed', reason) AS reason",
    )


def value_token_sql(key: str) -> str:
    """Return SQL for a key token's value token in ``parse_json_objects`` output (null if absent)."""
    return f"get(values, int(array_position(keys, {key})) - 1)"


def conform_to_schema(
    records: DataFrame,
    column: str,
    required_keys: Sequence[str] = REQUIRED_BET_COLUMNS,
    conversions: Mapping[str, str] | None = None,
    allow_unknown: bool = False,
) -> DataFrame:
    """Parse the JSON string or bytes in ``column`` into the 13 bet columns and add a ``reason``.

    ``reason`` is null for a valid record. Otherwise it is the first applicable error, in this
    order: parse errors, missing_key, unknown_field, null_required, bad_value. ``given_<column>``
    holds each column's raw token.

    Args:
        required_keys: the keys that must be present.
        conversions: SQL over ``given_<column>`` that overrides a column's default type conversion.
        allow_unknown: ignore keys that are not in the bets schema.
    """
    column_exprs = {
        name: json_values.CONVERSIONS[BETS.columns[name]](token)
        for name, token in _TOKENS.items()
    }
    column_exprs |= conversions or {}
    conditions = {
        error: " OR ".join(by_column.values())
        for error, by_column in _build_error_conditions(required_keys).items()
    }
    conditions["unknown_field"] = (
        "false" if allow_unknown else f"size({_UNKNOWN_KEYS}) > 0"
    )
    cases = " ".join(
        f"WHEN {conditions[error]} THEN '{error}'" for error in _ERROR_PRECEDENCE
    )

    # Optimizer barriers also split generated code into methods small enough for the JVM to compile.
    tokenized = with_optimizer_barrier(_with_tokens(records, column))
    typed = with_optimizer_barrier(
        tokenized.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in column_exprs.items())
        )
    )
    return typed.selectExpr(
        "* EXCEPT (reason)", f"coalesce(reason, CASE {cases} END) AS reason"
    )


def faulty_keys(required_keys: Sequence[str] = REQUIRED_BET_COLUMNS) -> str:
    """Return SQL listing the keys, if any, that caused ``reason`` in ``conform_to_schema`` output."""
    keys_by_error = {"unknown_field": UNKNOWN_KEY_NAMES}
    for error, conditions in _build_error_conditions(required_keys).items():
        names = ", ".join(
            f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
        )
        keys_by_error[error] = f"array_compact(array({names}))"
    cases = " ".join(
        f"WHEN '{error}' THEN {keys}" for error, keys in keys_by_error.items()
    )
    return f"CASE reason {cases} END"


def _with_tokens(records: DataFrame, column: str) -> DataFrame:
    """Add ``given_<column>`` per bet column, using the full parser only if the fast path fails."""
    fast_path_sql = json_values.parse_flat_object(
        f"try_validate_utf8(CAST({column} AS string))", BET_COLUMNS
    )
    fast_parsed = with_optimizer_barrier(
        records.selectExpr("*", f"{fast_path_sql} AS plain")
    )
    parsed = parse_json_objects(fast_parsed, f"nvl2(plain, NULL, {column})").selectExpr(
        *fast_parsed.columns,
        "keys",
        "nvl2(plain, NULL, reason) AS reason",
        f"nvl2(plain, NULL, transform({_KNOWN_KEYS}, key -> {value_token_sql('key')})) AS parsed",
    )
    token_exprs = (
        f"coalesce(nullif(plain[{position}], {MISSING_TOKEN}), parsed[{position}]) AS {token}"
        for position, token in enumerate(_TOKENS.values())
    )
    return with_optimizer_barrier(parsed).selectExpr(
        "* EXCEPT (plain, parsed)", *token_exprs
    )


def _build_error_conditions(required_keys: Sequence[str]) -> dict[str, dict[str, str]]:
    """Return SQL predicates for column-level errors, keyed by error type and then by column."""
    return {
        "missing_key": {name: f"{_TOKENS[name]} IS NULL" for name in required_keys},
        "null_required": {
            name: is_null(_TOKENS[name]) for name in REQUIRED_BET_COLUMNS
        },
        "bad_value": {
            name: f"{name} IS NULL AND NOT {is_null(token)}"
            for name, token in _TOKENS.items()
        },
    }
