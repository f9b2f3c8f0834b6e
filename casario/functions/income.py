"""Income band classification from numeric incomes and free-text labels."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from casario.vocabulary import INCOME_BAND_1, INCOME_BAND_2, INCOME_BAND_3

# Maximum monthly income, in reais, for the two lower bands.
BAND_1_CEILING = 2640
BAND_2_CEILING = 4400

# Lowercase phrases that identify each band on registration forms, in order of precedence.
BAND_PHRASES = {
    INCOME_BAND_1: ("faixa 1", "até r$ 2.640", "ate r$ 2.640"),
    INCOME_BAND_2: ("faixa 2", "2.641", "4.400"),
    INCOME_BAND_3: ("faixa 3", "4.401"),
}


def classify_income_band(income: Column) -> Column:
    """Return the band for a monthly income, or null for a null income. Ceilings are inclusive."""
    return (
        F.when(income > BAND_2_CEILING, INCOME_BAND_3)
        .when(income > BAND_1_CEILING, INCOME_BAND_2)
        .when(income.isNotNull(), INCOME_BAND_1)
    )


def parse_income_band(label: Column) -> Column:
    """Parse the income band from a free-text label, returning null if no band matches.

    Matching is by substring, so ``Faixa 3 (acima de R$ 4.400)`` is parsed as band 2.
    """
    lowercase_label = F.lower(label)
    # Band names sort in order of precedence. Unlike chained `when` calls, `least` evaluates every
    # branch, so Spark's subexpression elimination can lowercase the label just once.
    return F.least(
        *(
            F.when(reduce(or_, map(lowercase_label.contains, phrases)), band)
            for band, phrases in BAND_PHRASES.items()
        )
    )
