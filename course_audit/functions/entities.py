"""Decode character references in HTML attribute values, matching browser behaviour."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legacy entities need no semicolon unless followed by an alphanumeric or `=`, so `?a=1&copy=2` is unchanged.
_LEGACY_ENTITY_NAMES = "|".join(name for name in html5 if not name.endswith(";"))
# Tokenizes a value into candidate references, bare ampersands, and plain text.
_TOKEN_PATTERN = rf"[^&]+|&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z0-9]++;|(?:{_LEGACY_ENTITY_NAMES})(?![a-zA-Z0-9=]))?"
_NAMED_ENTITIES_JSON = json.dumps({f"&{name}": text for name, text in html5.items()})
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"
# Code points 128 to 159 map to their Windows-1252 characters, where defined.
_WINDOWS_1252 = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)


def decode_entities(value: Column) -> Column:
    """Decode named, decimal and hexadecimal character references, leaving all other text unchanged."""
    return F.array_join(
        F.transform(
            F.regexp_extract_all(value, F.lit(_TOKEN_PATTERN), 0), _decode_token
        ),
        "",
    )


def _decode_token(piece: Column) -> Column:
    decoded_entity = F.try_element_at(
        F.from_json(F.lit(_NAMED_ENTITIES_JSON), "map<string,string>"), piece
    )
    return (
        F.when(piece == "&amp;", "&")
        .when(~piece.startswith("&") | (piece == "&"), piece)
        .when(
            piece.startswith("&#"),
            F.get(
                F.transform(F.array(_parse_code_point(piece)), _code_point_to_char), 0
            ),
        )
        .otherwise(F.coalesce(decoded_entity, piece))
    )


def _parse_code_point(piece: Column) -> Column:
    """Parse a numeric character reference, returning null if it has too many digits to be a code point."""
    decimal = F.regexp_extract(piece, r"\A&#0*([0-9]{1,7});?\z", 1)
    hexadecimal = F.conv(
        F.regexp_extract(piece, r"\A&#[xX]0*([0-9a-fA-F]{1,6});?\z", 1), 16, 10
    )
    return F.coalesce(decimal.try_cast("int"), hexadecimal.try_cast("int"))


def _code_point_to_char(code: Column) -> Column:
    utf32 = F.unhex(F.format_string("0000FEFF%08X", code))
    return (
        F.when(
            code.between(128, 159), F.substr(F.lit(_WINDOWS_1252), code - 127, F.lit(1))
        )
        .when(
            code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF),
            F.decode(utf32, "UTF-32"),
        )
        .otherwise(_REPLACEMENT_CHARACTER)
    )
