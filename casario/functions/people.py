"""Validation and normalization of taxpayer numbers (CPF), names and birth dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from casario.functions.dates import parse_strict_date

# Matches ddd.ddd.ddd-dd, allowing Unicode digits and surrounding Unicode whitespace.
CPF_PATTERN = r"(?U)\A\s*\d{3}\.\d{3}\.\d{3}-\d{2}\s*\z"
CPF_DIGITS = 11

# Placeholder used on registration forms when the birth date is unknown.
UNKNOWN_BIRTH_DATE = "1900-01-01"


def is_well_formed_cpf(cpf: Column) -> Column:
    """Check whether the text matches the CPF format. Never null; check digits are not validated."""
    return F.coalesce(cpf.rlike(CPF_PATTERN), F.lit(False))


def cpf_to_person_key(cpf: Column) -> Column:
    """Convert a CPF to a numeric person key, ignoring punctuation.

    Returns null unless the text has exactly eleven ASCII digits that are not all the same, since
    offices enter a repeated digit for a missing CPF. `person_key_to_cpf` restores leading zeros.
    """
    digits = F.regexp_replace(cpf, "[^0-9]", "")
    person_key = digits.try_cast("bigint")
    non_placeholder_key = F.when(person_key % int("1" * CPF_DIGITS) != 0, person_key)
    return F.when(F.octet_length(digits) == CPF_DIGITS, non_placeholder_key)


def person_key_to_cpf(person_key: Column) -> Column:
    """Convert a key from `cpf_to_person_key` back to a zero-padded, eleven-digit string."""
    return F.lpad(person_key.cast("string"), CPF_DIGITS, "0")


def normalize_name(name: Column) -> Column:
    """Lowercase and trim the name and collapse repeated spaces. Blank names become null."""
    single_spaced = F.when(
        name.contains("  "), F.regexp_replace(name, " +", " ")
    ).otherwise(name)
    return F.when(F.trim(name) != "", F.lower(F.trim(single_spaced)))


def parse_birth_date(text: Column) -> Column:
    """Parse a birth date, returning null if it is invalid or the placeholder date."""
    return F.when(text != UNKNOWN_BIRTH_DATE, parse_strict_date(text))
