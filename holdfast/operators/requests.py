"""JSON scoring requests: ``{"dataframe_records": [{input: value, ...}, ...]}``.

Payloads are held to a model's signature in the JVM. One that lists exactly the inputs, in order, is
recognised by a pattern and read directly; any other is examined as a variant. The few that a
variant cannot settle go to Python's JSON reader: those that do not parse, repeat a field, or give a
whole number with an exponent or more than 38 digits.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    from_json,
    isnull,
    md5,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.functions.columns import quoted, text_literal
from holdfast.functions.numeric import finite_or_null
from holdfast.sources.schemas import Schema, to_ddl

RECORDS_FIELD = "dataframe_records"

_INTEGER_LIMITS = {"tinyint": 2**7, "smallint": 2**15, "int": 2**31, "bigint": 2**63}


def encode_request(signature: Schema) -> Column:
    """Serialize the row's inputs as a single-record JSON request, with missing values as null."""
    double_cols = {name for name, kind in signature.items() if kind == "double"}
    record = struct(
        [
            finite_or_null(name).alias(name) if name in double_cols else name
            for name in signature
        ]
    )
    return to_json(
        struct(array(record).alias(RECORDS_FIELD)), {"ignoreNullFields": "false"}
    )


def decode_requests(requests: DataFrame, signature: Schema) -> DataFrame:
    """Replace ``payload`` with ``status``, ``record_count``, typed ``records`` and ``violations``.

    ``status`` is ``ok``, ``bad_payload`` or ``bad_record``, and only ``ok`` requests have records.
    """
    result_schema = StructType.fromDDL(
        f"status string, record_count int, records array<struct<{to_ddl(signature)}>>, "
        "violations array<struct<record_no int, input_name string, problem string>>"
    )
    arrow_type = pa.struct(to_arrow_schema(result_schema))

    @arrow_udf(result_schema)
    def decode_in_python(payloads: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            parse_int=Decimal,
            parse_float=_parse_decimal,
            parse_constant=_reject_json_constant,
        )
        encoded = payloads.dictionary_encode()
        results = [
            _verdict(_parse_records(text, decoder), signature)
            for text in encoded.dictionary.to_pylist()
        ]
        return pa.array(results, arrow_type).take(encoded.indices)

    standard_payload = when(
        col("payload").rlike(_standard_layout(signature)), col("payload")
    )
    parsed_payload = from_json(
        standard_payload, f"{RECORDS_FIELD} array<struct<{to_ddl(signature)}>>"
    )
    fast_path_result = expr(
        "nvl2(_standard, struct('ok', size(_standard), _standard, array()), null)"
    )
    fallback_payload = when(isnull("_verdict"), col("_other"))
    fallback_result = decode_in_python.asNondeterministic()(fallback_payload)
    return (
        requests.withColumn("_standard", parsed_payload[RECORDS_FIELD])
        .withColumn("_other", expr("nvl2(_standard, null, nvl(payload, ''))"))
        .transform(_with_variant_verdict, signature)
        .withColumn(
            "_verdict",
            coalesce(fast_path_result.cast(result_schema), "_verdict", fallback_result),
        )
        .select(*requests.drop("payload").columns, "_verdict.*")
    )


def _standard_layout(signature: Schema) -> str:
    """Build a regex for valid payloads with inputs in order and no escapes or extreme numbers."""

    def build_value_pattern(kind: str) -> str:
        if kind == "string":
            return r'"[^"\\\x00-\x1f]*+"'
        if kind in _INTEGER_LIMITS:
            return f"-?(?:0|[1-9][0-9]{{0,{len(str(_INTEGER_LIMITS[kind])) - 2}}}+)"
        return r"-?(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]{1,30}+)?"

    def allow_whitespace(*tokens: str) -> str:
        return r"[ \t\n\r]*+".join(["", *tokens])

    field_patterns = (
        allow_whitespace(
            re.escape(json.dumps(name)), ":", f"(?:{build_value_pattern(kind)}|null)"
        )
        for name, kind in signature.items()
    )
    record_pattern = (
        allow_whitespace(r"\{")
        + allow_whitespace(",").join(field_patterns)
        + allow_whitespace(r"\}")
    )
    prefix = allow_whitespace(r"\{", f'"{RECORDS_FIELD}"', ":", r"\[")
    suffix = allow_whitespace(r"\]", r"\}", r"\z")
    return rf"\A{prefix}{record_pattern}(?:{allow_whitespace(',')}{record_pattern})*+{suffix}"


def _with_variant_verdict(requests: DataFrame, signature: Schema) -> DataFrame:
    """Validate the ``_other`` payload as a variant and add the result as ``_verdict``.

    The result is null if the payload needs the Python fallback.
    """
    # The parser ignores trailing content, so append the payload's digest as a sentinel to detect it.
    wrapped_payload_sql = """try_parse_json(concat('[', _other, ',"', _seal, '"]'))"""
    records_sql = f"try_variant_get(_sealed, '$[0].{RECORDS_FIELD}', 'array<variant>')"
    record_struct_sql = (
        f"try_cast(record AS struct<{to_ddl(dict.fromkeys(signature, 'variant'))}>)"
    )
    field_checks_sql = ", ".join(
        _field_violation_sql(f"record.{quoted(name)}", kind)
        for name, kind in signature.items()
    )
    typed_fields_sql = ", ".join(
        f"try_cast(record.{quoted(name)} AS {kind}) AS {quoted(name)}"
        for name, kind in signature.items()
    )
    format_violation = "named_struct('record_no', int({}), 'input_name', string({}), 'problem', {})".format
    input_names_sql = f"array({', '.join(map(text_literal, signature))})"
    record_violations_sql = f"""if(
        record IS NULL,
        array({format_violation("record_no", "null", "'not_object'")}),
        array_compact(transform(array({field_checks_sql}), (problem, at) ->
            nvl2(problem, {format_violation("record_no", f"{input_names_sql}[at]", "problem")}, null))))"""
    result_sql = f"""if(
        try_variant_get(_sealed, '$[1]', 'string') = _seal
            AND NOT nvl(array_contains(_violations.problem, 'inexact'), false),
        named_struct(
            'status', nvl2(_records, if(size(_violations) = 0, 'ok', 'bad_record'), 'bad_payload'),
            'record_count', array_size(_records),
            'records', transform(
                if(size(_violations) = 0, _records, null), record -> struct({typed_fields_sql})),
            'violations', nvl(_violations, array({format_violation("null", "null", "'bad_payload'")}))),
        null)"""
    return (
        requests.withColumn("_seal", md5("_other"))
        .withColumn("_sealed", expr(wrapped_payload_sql))
        .withColumn(
            "_records", expr(f"transform({records_sql}, record -> {record_struct_sql})")
        )
        .withColumn(
            "_violations",
            expr(
                f"flatten(transform(_records, (record, record_no) -> {record_violations_sql}))"
            ),
        )
        .withColumn("_verdict", expr(result_sql))
    )


def _field_violation_sql(field: str, kind: str) -> str:
    """Build SQL that validates a variant field against ``kind``, returning a violation or null."""
    # Keyed by the first two letters of the field's type: VOID, STRING, BIGINT, DECIMAL or DOUBLE.
    violations_by_type = {"": "'missing'", "VO": "null"}
    if kind == "string":
        violations_by_type["ST"] = "null"
    elif kind in _INTEGER_LIMITS:
        format_cast_check = f"nvl2(try_cast({{}} AS {kind}), null, 'wrong_type')".format
        violations_by_type |= {
            "BI": format_cast_check(field),
            "DE": format_cast_check(f"to_json({field})"),
            "DO": "'inexact'",
        }
    else:
        violations_by_type |= dict.fromkeys(("BI", "DE", "DO"), "null")
    when_clauses = " ".join(
        f"WHEN '{prefix}' THEN {violation}"
        for prefix, violation in violations_by_type.items()
    )
    type_prefix_sql = f"array(left(nvl(schema_of_variant({field}), ''), 2))"
    return f"transform({type_prefix_sql}, found -> CASE found {when_clauses} ELSE 'wrong_type' END)[0]"


def _verdict(records: list | None, signature: Schema) -> dict:
    if records is None:
        return {"status": "bad_payload", "violations": [(None, None, "bad_payload")]}
    violations = []
    for record_no, record in enumerate(records):
        if not isinstance(record, dict):
            violations.append((record_no, None, "not_object"))
            continue
        for name, kind in signature.items():
            try:
                record[name] = _validate_value(record[name], kind)
            except KeyError:
                violations.append((record_no, name, "missing"))
            except TypeError:
                violations.append((record_no, name, "wrong_type"))
    return {
        "status": "bad_record" if violations else "ok",
        "record_count": len(records),
        "records": None if violations else records,
        "violations": violations,
    }


def _parse_records(payload: str, decoder: json.JSONDecoder) -> list | None:
    """Return the payload's list of records, or None if it is malformed or has no such list."""
    try:
        document = decoder.decode(payload)
    except (ValueError, RecursionError):
        return None
    records = document.get(RECORDS_FIELD) if isinstance(document, dict) else None
    return records if isinstance(records, list) else None


def _validate_value(value: object, kind: str) -> str | float | int | None:
    """Validate a JSON value against a SQL type and return the corresponding Python value.

    Raises ``TypeError`` on a mismatch instead of coercing the value.
    """
    if value is None:
        return None
    if kind == "string":
        if isinstance(value, str):
            # JSON allows unpaired surrogates, which UTF-8 cannot encode.
            return value if value.isascii() else value.encode(errors="replace").decode()
    elif isinstance(value, Decimal):
        limit = _INTEGER_LIMITS.get(kind)
        if limit is None:
            return float(value)
        if -limit <= value < limit and value == int(value):
            return int(value)
    raise TypeError(kind)


def _parse_decimal(text: str) -> Decimal:
    """Parse a JSON number without rounding, clamping exponents that ``Decimal`` cannot represent."""
    try:
        return Decimal(text)
    except InvalidOperation:
        mantissa, _, exponent = text.lower().partition("e")
        return Decimal(f"{mantissa}e{'-' if exponent.startswith('-') else ''}999999999")


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
