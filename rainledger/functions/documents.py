"""Strict JSON parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from rainledger.functions.costly import bind_once
from rainledger.schemas import STRING, struct_of

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_document(body: Column, schema: StructType) -> Column:
    """Parse `body` into a struct, returning null unless it is exactly one JSON object matching the schema's types.

    On its own, `from_json` returns partial results for malformed documents and ignores trailing content after a
    valid one. To detect both, the body is parsed as the middle element of an array, between two sentinels. The
    sentinels contain the body's hash, so the body cannot forge one to close the array early.
    """
    envelope_schema = struct_of(
        entries=ArrayType(StructType([*schema, StructField("seal", STRING)])),
        fault=STRING,
    )

    def parse_with_sentinels(digest: Column) -> Column:
        sentinel = F.concat(F.lit('{"seal":"'), digest, F.lit('"}'))
        envelope_json = F.concat(
            F.lit('{"entries":['),
            sentinel,
            F.lit(","),
            body,
            F.lit(","),
            sentinel,
            F.lit("]}"),
        )

        def extract_document(parsed: Column) -> Column:
            first, document, last = (
                F.get(parsed["entries"], index) for index in range(3)
            )
            return F.when(
                parsed["fault"].isNull()
                & (first["seal"] == digest)
                & (last["seal"] == digest),
                document,
            )

        return bind_once(
            F.from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS),
            extract_document,
        )

    return bind_once(F.xxhash64(body).cast("string"), parse_with_sentinels)


def first_json_element(body: Column, elements: Column, path: str) -> Column:
    """Return the first array element as JSON text, or null if that element is a JSON string.

    `elements` is the array at `path` in `body`, parsed as `array<string>`. Parsing as strings accepts any element
    type, but strips the quotes that distinguish the number 1 from the string "1".
    """
    return F.when(~F.get_json_object(body, path).startswith('["'), F.get(elements, 0))
