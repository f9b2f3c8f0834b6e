"""Charset decoding and repair of mojibake (UTF-8 incorrectly decoded as Latin-1)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The charset name as declared by senders, and its Spark equivalent.
DECLARED_LATIN_1 = "latin1"
LATIN_1 = "ISO-8859-1"

BYTE_ORDER_MARK = "\ufeff"

# Matches Latin-1 text whose first non-ASCII characters look like the start of a UTF-8 sequence.
_MOJIBAKE_CANDIDATE_PATTERN = r"\A[\x00-\x7F]*+[\xC2-\xF4][\x80-\xBF][\x00-\xFF]*+\z"

# Mojibake always contains a character from U+0080 to U+00BF, which is rare in normal text. In UTF-8
# those characters start with this byte, so it makes a much cheaper pre-filter than the regex.
_MOJIBAKE_MARKER_BYTE = b"\xc2"


def decode_file(content: Column, declared_charset: Column) -> Column:
    """Decode file content as Latin-1 if that is the declared charset, otherwise as UTF-8.

    For UTF-8, the byte-order mark is stripped and invalid bytes are replaced with U+FFFD.
    """
    bom = BYTE_ORDER_MARK.encode()
    has_bom = F.substring(content, 1, len(bom)) == F.lit(bom)
    without_bom = F.when(has_bom, F.substr(content, F.lit(len(bom) + 1))).otherwise(
        content
    )
    return F.when(
        declared_charset == DECLARED_LATIN_1, F.decode(content, LATIN_1)
    ).otherwise(F.make_valid_utf8(without_bom.cast("string")))


def is_multibyte_utf8(content: Column) -> Column:
    """Check whether the bytes are valid non-ASCII UTF-8, which is rarely true of real Latin-1."""
    text = content.cast("string")
    return F.is_valid_utf8(text) & (F.length(text) < F.octet_length(text))


def is_mojibake(text: Column) -> Column:
    """Check whether the text is UTF-8 decoded as Latin-1, like ``SÃ£o``. Never null."""
    is_candidate = F.contains(
        text.cast("binary"), F.lit(_MOJIBAKE_MARKER_BYTE)
    ) & text.rlike(_MOJIBAKE_CANDIDATE_PATTERN)
    return F.when(is_candidate, F.is_valid_utf8(_redecode_as_utf8(text))).otherwise(
        False
    )


def fix_mojibake(text: Column) -> Column:
    """Repair mojibake, even if mis-decoded multiple times. Other text is returned unchanged."""
    # Each pass at least halves the non-ASCII character count, which bounds the number of passes.
    passes = F.sequence(F.lit(0), F.log2(F.length(text)).cast("int"))
    repaired = F.aggregate(
        passes,
        text,
        lambda acc, _: F.when(is_mojibake(acc), _redecode_as_utf8(acc)).otherwise(acc),
    )
    return F.when(is_mojibake(text), repaired).otherwise(text)


def _redecode_as_utf8(text: Column) -> Column:
    return F.encode(text, LATIN_1).cast("string")
