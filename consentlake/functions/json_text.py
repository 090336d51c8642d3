"""Expressions over raw JSON text lines, evaluated inside the JVM.

A landing line is *blank* when it holds only white space. It is *one object*
when its text, ignoring surrounding white space, is exactly one complete
JSON object; a key may occur twice in it. Spark's JSON parsers stop after the
first value and ignore what follows, so the check parses the line inside two
different wrappers, ``[line]`` and ``{"k":line}``. Text after the first object
can satisfy at most one of them, so only a single object passes both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options that make Spark's JSON reader accept only standard JSON: no NaN or
# Infinity tokens and no single-quoted strings.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank_line(line: Column | str) -> Column:
    """Empty or only white space."""
    return _col(line).rlike(r"^\s*$")


def trimmed(line: Column | str) -> Column:
    """The line without the white space around it, of every kind that makes a line blank."""
    return F.btrim(_col(line), F.lit(" \t\n\x0b\f\r"))


def is_complete(line: Column | str) -> Column:
    """Whether the line starts with one complete JSON value; what follows it is ignored."""
    return F.get_json_object(_col(line), "$").isNotNull()


def is_single_object(line: Column | str) -> Column:
    """Exactly one complete JSON object, surrounding white space ignored."""
    text = trimmed(line)
    in_array = F.concat(F.lit("["), text, F.lit("]"))
    in_object = F.concat(F.lit('{"k":'), text, F.lit("}"))
    # The map's parser is strict about quotes and control characters, which the others let pass.
    strict = F.from_json(text, "map<string,string>", STRICT_JSON_OPTIONS).isNotNull()
    return F.coalesce(text.startswith("{") & is_complete(in_array) & is_complete(in_object) & strict, F.lit(False))


def object_fields(line: Column | str, names: list[str]) -> Column:
    """The named fields of the object on the line, as a struct of VARIANT values.

    Keys must match exactly, letter case included. Missing keys give SQL
    NULL; a JSON ``null`` gives a VARIANT null. Of a repeated key the last
    value counts.
    """
    schema = T.StructType([T.StructField(name, T.VariantType()) for name in names])
    return F.from_json(trimmed(line), schema, STRICT_JSON_OPTIONS)


def json_kind(value: Column) -> Column:
    """Kind of a VARIANT value: 'BIGINT', 'STRING', 'DOUBLE', 'DECIMAL(p,s)', 'VOID', ..."""
    return F.schema_of_variant(value)


def fits_type(value: Column, data_type: T.DataType) -> Column:
    """Whether a non-null JSON value has the kind a declared column accepts.

    Strings take JSON strings; bigint and int take JSON integers in their
    range (a fraction or a quoted number does not fit); double takes any
    JSON number.
    """
    kind = json_kind(value)
    is_integer = kind.isin(*INTEGER_KINDS)
    if isinstance(data_type, T.StringType):
        return kind == "STRING"
    if isinstance(data_type, T.LongType):
        return is_integer
    if isinstance(data_type, T.IntegerType):
        as_long = F.try_variant_get(value, "$", "bigint")
        return is_integer & as_long.between(INT32_MIN, INT32_MAX)
    if isinstance(data_type, T.DoubleType):
        return is_integer | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    raise ValueError(f"no JSON kind rule for {data_type.simpleString()}")


def first_object(line: Column | str, schema: T.StructType) -> Column:
    """Typed struct of the first JSON object on the line.

    Keys match exactly; unknown keys are ignored; a value of the wrong kind
    becomes NULL while the other fields survive, for text fields as for
    numbers (a JSON number in a text field is not text); a line that does
    not start with a complete object yields a struct of NULLs, however much
    of the object could be read. The line is
    parsed once: text fields are read as VARIANT so that their JSON kind can
    be checked.
    """
    read_as = T.StructType(
        [
            T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType)
            for f in schema.fields
        ]
    )
    parsed = F.from_json(F.when(is_complete(line), _col(line)), read_as, STRICT_JSON_OPTIONS)
    fields = []
    for f in schema.fields:
        value = parsed[f.name]
        if isinstance(f.dataType, T.StringType):
            value = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
        fields.append(value.alias(f.name))
    return F.struct(*fields)
