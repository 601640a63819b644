"""Strict decoding of telemetry messages into typed entries.

A line is valid when, after trimming JSON white space (space, tab, CR, LF),
it is exactly one strict JSON object holding the envelope keys ``fields``,
``gcs_timestamp_ms`` (integer literal), ``id`` (string), ``instance``
(integer), ``name`` (string) and ``setting`` (boolean).  Each field carries a
string ``name``, ``type`` and ``unit`` and an array ``values`` of objects with
a string ``name`` and a ``value`` of any JSON type.

Nearly all lines arrive exactly as the sender's firmware writes them: keys in
one order, no blanks between tokens, no escapes.  One regular expression checks
the whole message against that form (:data:`PLAIN_MESSAGE`); a line that fits
is valid by construction and is parsed once, straight into its typed columns.

Every other line takes the general way, as Spark SQL expressions over the
VARIANT type:

* ``try_parse_json`` rejects NaN/Infinity tokens and broken text but stops at
  the end of the first value.  Trailing bytes are caught by parsing the text
  twice, wrapped as ``{"k": t}`` and as ``[t]``: any remainder after the
  object makes one of the two wrappers invalid.
* The envelope is cast to a struct of VARIANT members; a missing key becomes
  SQL NULL and a JSON null becomes a variant null, which tells "missing" from
  "wrong type".  ``schema_of_variant`` gives the JSON type of each scalar.
* A JSON number becomes ``value`` (double, through its exact decimal text so
  it is rounded once); a JSON string becomes ``text``; anything else leaves
  both NULL.

Rejected lines keep a reason, the first of ``blank``, ``not_json``,
``missing_key`` and ``bad_type`` that applies.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadtrace.functions.rows import with_columns_once
from quadtrace.schemas import ENTRY_COLUMNS, FIELDS

# White space that JSON allows around a value.
JSON_BLANKS = " \t\r\n"

REASONS = ("blank", "not_json", "missing_key", "bad_type")

_ENVELOPE = (
    "struct<fields:variant,gcs_timestamp_ms:variant,id:variant,"
    "instance:variant,name:variant,setting:variant>"
)
_FIELD = "array<struct<name:variant,type:variant,unit:variant,values:variant>>"
_VALUE = "array<struct<name:variant,value:variant>>"


def _plain_message() -> str:
    """The pattern of a message in the sender's own form.

    Repetitions are possessive, so matching takes linear time and constant
    stack for messages of any length.  Negative zeros, numbers of very many
    digits and large exponents are left to the general way.
    """
    text = r'"[^"\\\x00-\x1F]*+"'
    whole = r"-?+(?:0|[1-9]\d{0,17}+)"
    number = rf"(?!-0(?:\.0*+)?+[^.\d]){whole}(?:\.\d{{1,40}}+)?+(?:[eE][+-]?+\d{{1,2}}+)?+"
    value = rf'\{{"name":{text},"value":(?:{text}|{number})\}}'
    field = rf'\{{"name":{text},"type":{text},"unit":{text},"values":\[(?:{value}(?:,{value})*+)?+\]\}}'
    return (
        rf'\A\{{"fields":\[(?:{field}(?:,{field})*+)?+\],"gcs_timestamp_ms":{whole},"id":{text},'
        rf'"instance":{whole},"name":{text},"setting":(?:true|false)\}}\z'
    )


PLAIN_MESSAGE = _plain_message()
_PLAIN_ENVELOPE = "struct<gcs_timestamp_ms:bigint,id:string,instance:bigint,name:string,setting:boolean>"
_PLAIN_TYPE = _PLAIN_ENVELOPE.replace("<", f"<fields:{FIELDS.simpleString()},", 1)


def _plain(text: Column, with_fields: bool) -> Column:
    """The typed message of a text in the sender's form, else NULL.

    Texts are told from numbers by renaming their key first; without escapes,
    the key can stand nowhere else.
    """
    split = F.replace(text, F.lit('"value":"'), F.lit('"text":"'))
    return F.when(text.rlike(PLAIN_MESSAGE), F.from_json(split, _PLAIN_TYPE if with_fields else _PLAIN_ENVELOPE))


def _absent(x: str) -> str:
    return f"({x} IS NULL OR is_variant_null({x}))"


def _kind_is(x: str, kind: str) -> str:
    return f"(schema_of_variant({x}) = '{kind}')"


# Decoded fields: the variant arrays below are already cast element by element.
_FIELDS_CAST = f"""
transform(try_variant_get(_env.fields, '$', '{_FIELD}'),
  f -> CASE WHEN f IS NULL THEN NULL ELSE named_struct(
        'name', f.name, 'type', f.type, 'unit', f.unit, 'values', f.values,
        'vals', try_variant_get(f.values, '$', '{_VALUE}')) END)
"""

_MISSING = f"""(
  {_absent('_env.fields')} OR {_absent('_env.gcs_timestamp_ms')} OR {_absent('_env.id')}
  OR {_absent('_env.instance')} OR {_absent('_env.name')} OR {_absent('_env.setting')}
  OR coalesce(exists(_fv, f -> f IS NOT NULL AND (
        {_absent('f.name')} OR {_absent('f.type')} OR {_absent('f.unit')} OR {_absent('f.values')}
        OR coalesce(exists(f.vals, x -> x IS NOT NULL AND ({_absent('x.name')} OR x.value IS NULL)), false)
     )), false)
)"""

_BAD_TYPE = f"""(
  NOT {_kind_is('_env.gcs_timestamp_ms', 'BIGINT')} OR NOT {_kind_is('_env.instance', 'BIGINT')}
  OR NOT {_kind_is('_env.id', 'STRING')} OR NOT {_kind_is('_env.name', 'STRING')}
  OR NOT {_kind_is('_env.setting', 'BOOLEAN')}
  OR _fv IS NULL
  OR exists(_fv, f -> f IS NULL
        OR NOT {_kind_is('f.name', 'STRING')} OR NOT {_kind_is('f.type', 'STRING')}
        OR NOT {_kind_is('f.unit', 'STRING')} OR f.vals IS NULL
        OR exists(f.vals, x -> x IS NULL OR NOT {_kind_is('x.name', 'STRING')}))
)"""

# A number keeps its exact decimal text until the single cast to double;
# __OTHER__ is what a value that is not a number becomes (NULL, or 0.0).
_TYPED_FIELDS = """
transform(_fv, f -> named_struct(
  'name', variant_get(f.name, '$', 'string'),
  'type', variant_get(f.type, '$', 'string'),
  'unit', variant_get(f.unit, '$', 'string'),
  'values', transform(
      transform(f.vals, x -> named_struct('n', x.name, 'v', x.value, 'k', schema_of_variant(x.value))),
      y -> named_struct(
        'name', variant_get(y.n, '$', 'string'),
        'value', CASE WHEN y.k IN ('BIGINT', 'DOUBLE', 'FLOAT') OR startswith(y.k, 'DECIMAL')
                      THEN CAST(variant_get(y.v, '$', 'string') AS DOUBLE) ELSE __OTHER__ END,
        'text', CASE WHEN y.k = 'STRING' THEN variant_get(y.v, '$', 'string') END))))
"""


NON_NUMERIC = {"null": "CAST(NULL AS DOUBLE)", "zero": "0.0D"}


def _decode_envelope(
    df: DataFrame,
    variant: Column,
    path: str,
    structure_ok: Column,
    blank: Column,
    non_numeric: str = "null",
    with_fields: bool = True,
) -> DataFrame:
    """Adds ``reason`` and the typed message columns from a message variant.

    ``structure_ok`` is false when the text is not exactly one JSON value and
    ``blank`` marks empty input; both come from the caller's text layer.  Rows
    whose ``_plain`` column is set are valid and take their columns from there.
    Each stage is computed once per row (see :func:`with_columns_once`).
    """
    staged = with_columns_once(
        df, {"_blank": blank, "_ok": structure_ok, "_env": F.try_variant_get(variant, path, _ENVELOPE)}
    )
    staged = with_columns_once(staged, {"_fv": F.expr(_FIELDS_CAST)})
    reason = F.expr(
        f"""CASE WHEN _plain IS NOT NULL THEN NULL
                 WHEN _blank THEN 'blank'
                 WHEN NOT _ok OR _env IS NULL THEN 'not_json'
                 WHEN {_MISSING} THEN 'missing_key'
                 WHEN {_BAD_TYPE} THEN 'bad_type' END"""
    )
    staged = with_columns_once(staged, {"reason": reason})

    def typed(key: str, value: str) -> Column:
        return F.expr(f"CASE WHEN _plain IS NOT NULL THEN _plain.{key} WHEN reason IS NULL THEN {value} END")

    columns = {
        "ts_ms": typed("gcs_timestamp_ms", "variant_get(_env.gcs_timestamp_ms, '$', 'bigint')"),
        "name": typed("name", "variant_get(_env.name, '$', 'string')"),
        "id": typed("id", "variant_get(_env.id, '$', 'string')"),
        "instance": typed("instance", "variant_get(_env.instance, '$', 'bigint')"),
        "setting": typed("setting", "variant_get(_env.setting, '$', 'boolean')"),
    }
    if with_fields:
        columns["fields"] = typed("fields", _TYPED_FIELDS.replace("__OTHER__", NON_NUMERIC[non_numeric])).cast(FIELDS)
    return with_columns_once(staged, columns).drop("_blank", "_ok", "_env", "_fv", "_plain")


def trim_json_blanks(text: Column) -> Column:
    return F.trim(text, F.lit(JSON_BLANKS))


def may_carry(line: Column, names: Iterable[str]) -> Column:
    """Cheap necessary condition for a valid line to carry one of ``names``.

    A decoded name equals its literal text unless the line uses a JSON escape,
    so lines that contain neither a name nor a backslash can be skipped before
    parsing.
    """
    cond = F.instr(line, "\\") > 0
    for n in names:
        cond = cond | (F.instr(line, n) > 0)
    return cond


def decode_text(df: DataFrame, text_col: str = "line", non_numeric: str = "null", with_fields: bool = True) -> DataFrame:
    """Decodes the JSON text in ``text_col``; adds reason and message columns.

    Valid rows have a NULL reason and typed ``ts_ms, name, id, instance,
    setting, fields``; rejected rows have a reason and NULL message columns.
    ``non_numeric="zero"`` gives values that are not JSON numbers the value
    0.0 instead of NULL (their ``text`` is kept either way), for consumers
    that expect every value to be a number.  ``with_fields=False`` leaves
    ``fields`` out for jobs that need only the envelope; the same lines are
    valid.
    """
    staged = with_columns_once(df, {"_t": trim_json_blanks(F.col(text_col))})
    plain = _plain(F.col("_t"), with_fields)
    if non_numeric != "null":
        plain = F.when(~F.contains("_t", F.lit('"value":"')), plain)
    staged = with_columns_once(staged, {"_plain": plain})
    other = F.when(F.col("_plain").isNull(), F.col("_t"))
    staged = with_columns_once(
        staged,
        {
            "_w": F.try_parse_json(F.concat(F.lit('{"k":'), other, F.lit("}"))),
            "_whole": F.try_parse_json(F.concat(F.lit("["), other, F.lit("]"))).isNotNull(),
        },
    )
    out = _decode_envelope(
        staged,
        F.col("_w"),
        "$.k",
        F.col("_w").isNotNull() & F.col("_whole"),
        F.col("_t") == F.lit(""),
        non_numeric,
        with_fields,
    )
    return out.drop("_t", "_w", "_whole")


def decode_variants(df: DataFrame, variant_col: str) -> DataFrame:
    """Decodes messages that are already parsed (elements of a JSON array)."""
    never = df.withColumn("_plain", F.lit(None).cast(_PLAIN_TYPE))
    return _decode_envelope(never, F.col(variant_col), "$", F.lit(True), F.lit(False))


def decode_lines(
    lines: DataFrame, names: Iterable[str] | None = None, non_numeric: str = "null", with_fields: bool = True
) -> DataFrame:
    """Decodes received lines: drone_id, received_at, line, reason + entry columns.

    With ``names``, lines that cannot carry one of those message types are
    skipped before parsing; the decoded rows of those types are unchanged.
    """
    src = lines.select("drone_id", "received_at", "line")
    if names is not None:
        src = src.where(may_carry(F.col("line"), list(names)))
    return decode_text(src, "line", non_numeric, with_fields)


def entries(decoded: DataFrame) -> DataFrame:
    """Valid lines only, as typed entries (one row per line, repeats kept)."""
    return decoded.where(F.col("reason").isNull()).select(*[c for c in ENTRY_COLUMNS if c in decoded.columns])


def rejects(decoded: DataFrame) -> DataFrame:
    """Invalid lines with the reason they failed."""
    return decoded.where(F.col("reason").isNotNull()).select("drone_id", "received_at", "line", "reason")


def unlike_plain(df: DataFrame, text_col: str = "line") -> DataFrame:
    """Rows whose text is not in the sender's own form; every invalid line is among them.

    The test costs far less than decoding, so invalid lines can be set aside in
    a pass of their own and no decoded line has to be kept for it.
    """
    return df.where(~F.coalesce(trim_json_blanks(F.col(text_col)).rlike(PLAIN_MESSAGE), F.lit(False)))


def invalid_lines(lines: DataFrame) -> DataFrame:
    """The rows of :func:`rejects`, straight from received lines."""
    return rejects(decode_lines(unlike_plain(lines), with_fields=False))


def decode_entries(lines: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    return entries(decode_lines(lines, names))


def require_all_valid(decoded: DataFrame) -> None:
    """Strict mode: raises naming the earliest received invalid line, if any."""
    first = (
        decoded.where(F.col("reason").isNotNull())
        .orderBy("received_at", "drone_id")
        .select("drone_id", "received_at", "reason", "line")
        .limit(1)
        .collect()
    )
    if first:
        r = first[0]
        raise ValueError(
            f"invalid line from {r.drone_id} received at {r.received_at}: {r.reason}: {r.line!r}"
        )
