"""Column expressions for the three-part establishment identifier and its check digits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmroll.functions.text import is_full_match
from firmroll.schema import IDENTIFIER

# Modulo-11 weights for the first and second check digits.
CHECK_WEIGHTS = (
    (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2),
    (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2),
)


def full_identifier() -> Column:
    """Concatenate the three identifier parts. Null parts are skipped, giving a shorter string."""
    return F.concat_ws("", *IDENTIFIER)


def is_well_formed() -> Column:
    """Check that all three parts are present with eight, four and two digits; never null."""
    company_id, branch_number, check_digits = IDENTIFIER
    formatted_id = F.concat(
        company_id, F.lit("/"), branch_number, F.lit("-"), check_digits
    )
    return F.coalesce(
        is_full_match(formatted_id, "[0-9]{8}/[0-9]{4}-[0-9]{2}"), F.lit(False)
    )


def append_check_digit(number: Column, weights: tuple[int, ...]) -> Column:
    """Append the modulo-11 check digit to a number with ``len(weights)`` digits."""
    weighted_sum = sum(
        F.call_function("div", number, F.lit(10**position)) % 10 * weight
        for position, weight in enumerate(reversed(weights))
    )
    # The check digit is 11 minus the remainder, with 10 and 11 both mapped to 0.
    return number * 10 + F.pmod(-weighted_sum, F.lit(11)) % 10
