"""Expressions for parsing CSV text stored in a column and casting its fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, LongType

from casario.functions.dates import parse_strict_date

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# A field is an optional quoted part followed by anything up to a comma or line break. Possessive
# quantifiers keep matching linear in time and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+'
_UNQUOTED_LINE_PATTERN = r'[^"\r\n]++(?!")'
_RECORD_PATTERN = (
    rf"{_UNQUOTED_LINE_PATTERN}|(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
)

_PLAIN_NUMBER_PATTERN = r"\A-?(?:\d++\.?\d*+|\.\d++)\z"


def split_records(text: Column) -> Column:
    """Split CSV text into records, skipping empty lines and preserving quoted line breaks."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def extract_first_record(text: Column) -> Column:
    """Return the first CSV record without splitting the rest, or null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD_PATTERN))


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    # Quotes are only significant at the start of a field, as in `_FIELD_PATTERN`.
    closed_field = r'(?:"[^"]*+")*+(?!")[^,\r]*+'
    return line.contains('"') & ~line.rlike(
        rf"\A{closed_field}(?:[,\r]{closed_field})*+\z"
    )


def split_fields(record: Column) -> Column:
    """Split a CSV record into fields and unquote them."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(record.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")


def parse_header_names(header: Column) -> Column:
    """Parse a header into stripped, lowercase column names with spaces replaced by underscores."""

    def normalize_column_name(name: Column) -> Column:
        return F.translate(F.lower(strip(name)), " ", "_")

    return F.coalesce(
        F.transform(split_fields(header), normalize_column_name), F.array()
    )


def replace_null_tokens(field: Column) -> Column:
    """Replace values listed in `NULL_TOKENS` with null."""
    return F.when(~field.isin(*NULL_TOKENS), field)


def extract_plain_number(field: Column) -> Column:
    """Return the field if it is digits with an optional minus and decimal point, otherwise null."""
    return F.when(field.rlike(_PLAIN_NUMBER_PATTERN), field)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Cast the field to `data_type`, returning null for invalid values.

    Integers must be whole numbers but may be written as ``12.0``. Decimals are rounded half up.
    """
    if isinstance(data_type, DateType):
        return parse_strict_date(field)
    if isinstance(data_type, LongType):
        integer_text = F.regexp_replace(field, r"(?<=\d)\.0*\s*\z|\.(?=0+\s*\z)", "")
        return (
            F.when(field.contains("."), integer_text)
            .otherwise(field)
            .try_cast(data_type)
        )
    return field.try_cast(data_type)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )
