"""Windows-1252 support. Spark lacks that charset, but it differs from Latin-1 in 27 bytes only."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    decode,
    encode,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    when,
)

_CP1252_EXTRAS = bytes(range(0x80, 0xA0)).decode("cp1252", "ignore")
_LATIN1_CONTROLS = _CP1252_EXTRAS.encode("cp1252").decode("latin-1")

# The well-formed multi-byte UTF-8 sequences of RFC 3629, as one range per byte.
_CONTINUATION_BYTE_RANGE = (0x80, 0xBF)
_UTF8_SEQUENCES = (
    ((0xC2, 0xDF), _CONTINUATION_BYTE_RANGE),
    ((0xE0, 0xE0), (0xA0, 0xBF), _CONTINUATION_BYTE_RANGE),
    ((0xE1, 0xEC), _CONTINUATION_BYTE_RANGE, _CONTINUATION_BYTE_RANGE),
    ((0xED, 0xED), (0x80, 0x9F), _CONTINUATION_BYTE_RANGE),
    ((0xEE, 0xEF), _CONTINUATION_BYTE_RANGE, _CONTINUATION_BYTE_RANGE),
    ((0xF0, 0xF0), (0x90, 0xBF), _CONTINUATION_BYTE_RANGE, _CONTINUATION_BYTE_RANGE),
    (
        (0xF1, 0xF3),
        _CONTINUATION_BYTE_RANGE,
        _CONTINUATION_BYTE_RANGE,
        _CONTINUATION_BYTE_RANGE,
    ),
    ((0xF4, 0xF4), (0x80, 0x8F), _CONTINUATION_BYTE_RANGE, _CONTINUATION_BYTE_RANGE),
)

_MOJIBAKE_PATTERN = "|".join(
    "".join(
        f"[{bytes(range(low, high + 1)).decode('cp1252', 'ignore')}]"
        for low, high in ranges
    )
    for ranges in _UTF8_SEQUENCES
)


def convert_if_non_ascii(text: Column, converted: Column) -> Column:
    """Use `converted` only for non-ASCII text, skipping a slow no-op conversion for ASCII."""
    return when(length(text) == octet_length(text), text).otherwise(converted)


def latin1_as_cp1252(text: Column) -> Column:
    """Correct text whose Windows-1252 bytes were decoded as Latin-1."""
    return convert_if_non_ascii(text, translate(text, _LATIN1_CONTROLS, _CP1252_EXTRAS))


def cp1252_as_latin1(text: Column) -> Column:
    """Remap `text` so Latin-1 encoding yields Windows-1252; unencodable characters become `?`."""
    encodable = regexp_replace(text, rf"[^\x00-\x7F\xA0-\xFF{_CP1252_EXTRAS}]", "?")
    return convert_if_non_ascii(
        text, translate(encodable, _CP1252_EXTRAS, _LATIN1_CONTROLS)
    )


def repair_cp1252_misreading(text: Column) -> Column:
    """Repair mojibake from UTF-8 decoded as Windows-1252 (`Ã©`) in a single pass."""

    def repair_segment(segment: Column) -> Column:
        decoded = decode(encode(cp1252_as_latin1(segment), "ISO-8859-1"), "UTF-8")
        return when(segment.rlike(_MOJIBAKE_PATTERN), decoded).otherwise(segment)

    segments = regexp_extract_all(
        text, lit(rf"(?s)\p{{ASCII}}+|{_MOJIBAKE_PATTERN}|."), 0
    )
    repaired = array_join(transform(segments, repair_segment), "")
    return when(text.rlike(_MOJIBAKE_PATTERN), repaired).otherwise(text)
