"""Decoding of raw message payloads (UTF-8 JSON bytes as a message topic delivers them).

The payload is parsed once into a VARIANT; every field test below reads that value.  Key
presence is tested on the variant, which tells a key holding JSON null apart from a missing
key, so ``{"delete": null}`` counts as a delete notice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def payload_text(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing malformed sequences with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_payload(text: Column) -> Column:
    """Parse JSON text into a VARIANT; malformed, cut or empty text gives null.

    The parser ignores what follows a value, so the text is put into an array with an end
    marker: more text after the value then breaks the array or moves the marker.  The marker is a
    hash of the text, which a text cannot hold by intent or by chance.
    """
    marker = F.xxhash64(text)
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), marker.cast("string"), F.lit("]")))
    return F.transform(
        F.array(framed),
        lambda f: F.when(F.try_variant_get(f, "$[1]", "bigint") == marker, F.variant_get(f, "$[0]", "variant")),
    )[0]


def is_object(v: Column, text: Column) -> Column:
    """True when ``text`` parsed (``v`` not null) and its first non-blank character is '{'.

    Valid JSON whose text opens with a brace is an object; this avoids walking the value.
    """
    return F.coalesce(v.isNotNull() & text.rlike(r"^[ \t\n\r]*\{"), F.lit(False))


def has_key(v: Column, key: str) -> Column:
    """True when the object has ``key``, whatever its value (JSON null included)."""
    return F.variant_get(v, f"$.{key}", "variant").isNotNull()


def string_field(v: Column, path: str) -> Column:
    """The field's value when it is a JSON string, else null."""
    field = F.variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.variant_get(field, "$", "string"))


def bigint_field(v: Column, path: str) -> Column:
    """The field when it is a whole JSON number of at most 64 bits, else null; texts and fractions are not converted."""
    field = F.variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field) == "BIGINT", F.variant_get(field, "$", "bigint"))
