"""Decoding submit-call calldata and reading the JSON postings it carries.

The single ``bytes`` argument is ABI encoded: a 32-byte offset word (always 32 for one argument), a
32-byte length word, then the bytes padded to 32. The bytes are UTF-8 JSON: one ``{topic, hash,
timestamp}`` object or an array of them. Everything here is a built-in expression; bad calldata gives
NULL or no element, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.columns import col_or

_OFFSET_WORD_32 = "0" * 62 + "20"
_ZERO_56 = "0" * 56


def abi_bytes_arg(input_hex) -> Column:
    """``0x`` + lower-case hex of the bytes argument, or NULL when the offset word is not 32, the length
    is 2^32 or more, or fewer bytes follow than the length announces."""
    s = F.lower(col_or(input_hex))
    offset = F.substring(s, 3, 64)
    len_hi = F.substring(s, 67, 56)
    len_lo = F.substring(s, 123, 8)
    n_bytes = F.conv(len_lo, 16, 10).cast("long")
    ok = (
        s.startswith("0x")
        & (offset == F.lit(_OFFSET_WORD_32))
        & (len_hi == F.lit(_ZERO_56))
        & len_lo.rlike("^[0-9a-f]{8}$")
    )
    body = F.substring(s, 131, 2**31 - 1)
    enough = F.length(body) >= n_bytes * 2
    return F.when(ok & enough, F.concat(F.lit("0x"), F.substring(body, F.lit(1), (n_bytes * 2).cast("int"))))


def payload_text(payload_hex) -> Column:
    """The payload's bytes as text, NULL when they are not valid hex or not valid UTF-8."""
    p = col_or(payload_hex)
    raw = F.unhex(F.substring(p, 3, 2**31 - 1))
    return F.try_validate_utf8(raw.cast("string"))


def _is_object(x: Column) -> Column:
    return F.try_variant_get(x, "$", "map<string,variant>").isNotNull()


def payload_objects(text) -> Column:
    """Array of the payload's JSON objects as variants: the lone object, or every element of an array
    of objects. NULL for non-JSON text, scalars, and arrays holding anything but objects."""
    v = F.try_parse_json(col_or(text))
    arr = F.try_variant_get(v, "$", "array<variant>")
    return (
        F.when(arr.isNotNull() & F.forall(arr, _is_object), arr)
        .when(arr.isNull() & _is_object(v), F.array(v))
    )


def object_string(obj, path: str) -> Column:
    """A field as text when it is a JSON string, else NULL."""
    field = F.try_variant_get(obj, path, "variant")
    return F.when(F.schema_of_variant(field) == F.lit("STRING"), F.try_variant_get(field, "$", "string"))


def object_text(obj, path: str) -> Column:
    """A field converted to text (a number gives its digits), NULL when absent or JSON null."""
    return F.try_variant_get(obj, path, "string")


def object_integer(obj, path: str) -> Column:
    """A field as bigint when it is a JSON integer or a quoted integer, else NULL."""
    field = F.try_variant_get(obj, path, "variant")
    kind = F.schema_of_variant(field)
    as_text = F.try_variant_get(field, "$", "string")
    return (
        F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(field, "$", "bigint"))
        .when((kind == F.lit("STRING")) & as_text.rlike(r"^-?[0-9]+$"), as_text.try_cast("bigint"))
    )
