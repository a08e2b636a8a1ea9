"""Display formatting for reports. Operators return full precision; formatting is applied last."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.functions.words import join_words

# Templates for model results. Downstream consumers of the stored reports match on these strings.
LINE_SUMMARY = "Coeff: %s | Intercept: %s"
ITEMSET_LABEL = "%s (Freq: %d)"
TOP_PATTERN = "Top Pattern: %s (Freq: %d)"
NO_TOP_PATTERN = "No significant patterns found"
NO_BASKETS = "Insufficient data for pattern mining"
PHRASE_PATTERN = "Pattern: ['%s'] (Freq: %d)"
NO_PHRASE_PATTERN = "No patterns found"

LABEL_WORDS = 3
LINE_DECIMALS = 4

# Written as SQL strings, which take one Py4J call; building the same expressions with the Column API takes hundreds.
# For doubles >= 2**62, take the leading bits as an integer and double it repeatedly, using 18 limbs of 18 digits.
_INTEGER_DIGITS_SQL = f"""
    trim(LEADING '0' FROM aggregate(
        sequence(1L, floor(log2(abs(value))) - 56),
        array_append(array_repeat(0L, 17), bigint(abs(value) / pow(2, floor(log2(abs(value))) - 56))),
        (limbs, doubling) -> transform(
            limbs, (limb, place) -> limb * 2 % {10**18} + if(get(limbs, place + 1) >= {10**18 // 2}, 1, 0)),
        limbs -> array_join(transform(limbs, limb -> lpad(string(limb), 18, '0')), '')))"""
# Java formats only about 17 digits exactly, so pass it just the remainder modulo 2. It also treats half a unit
# in the last decimal place as an exact tie, even when the double is slightly larger.
_REMAINDER_SQL = "format_number(if(abs(value) % 2 = {half_place}D, {shown}D, abs(value) % 2), {decimals})"
_FORMAT_FIXED_SQL = f"""
    value -> if(
        abs(value) < double('inf'),
        concat(
            if(startswith(string(value), '-'), '-', ''),
            if(abs(value) < {2**62}D,
                string(bigint(abs(value) - abs(value) % 2) + int(left({_REMAINDER_SQL}, 1))),
                {_INTEGER_DIGITS_SQL}),
            substr({_REMAINDER_SQL}, 2)),
        format_number(value, {{decimals}}))"""


def format_fixed(number: Column, decimals: int) -> Column:
    """Format ``number`` with ``decimals`` decimal places and no thousands separators.

    The exact binary value is rounded half to even, so 4.25 becomes 4.2 and 4.35 becomes 4.3. Negative
    numbers keep their sign even when they round to zero. Large numbers include every digit of their exact value.
    """
    half_place = float(f"5e-{decimals + 1}")
    sql = _FORMAT_FIXED_SQL.format(
        decimals=decimals, half_place=half_place, shown=f"{half_place:.{decimals}f}"
    )
    return F.call_function("transform", F.array(number.cast("double")), F.expr(sql))[0]


def stabilize_rounding(
    number: Column, decimals: int, tolerance: float = 1e-10
) -> Column:
    """Round half to even within ``tolerance`` of a tie or zero, so float error cannot flip the last digit or sign."""
    scaled = number * 10**decimals
    midpoint = F.rint(scaled - 0.5) + 0.5
    is_tie = (F.abs(scaled - midpoint) <= tolerance * 10**decimals) & (
        F.abs(scaled) < 2.0**51
    )
    return (
        F.when(F.abs(number) <= tolerance, 0.0)
        .when(is_tie, F.rint(midpoint) / 10**decimals)
        .otherwise(number)
    )


def round_fixed(number: Column, decimals: int) -> Column:
    """Round ``number`` to the value that :func:`format_fixed` displays."""
    return format_fixed(number, decimals).try_cast("double")


def format_count(count: Column) -> Column:
    """Format a count with thousands separators, e.g. ``10,000``."""
    return F.format_number(count, 0)


def format_ratio(ratio: Column) -> Column:
    """Format a ratio, e.g. ``1.60x``."""
    return F.concat(format_fixed(ratio, 2), F.lit("x"))


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage, e.g. ``80.0%``."""
    return F.concat(format_fixed(fraction * 100, 1), F.lit("%"))


def format_line_summary(slope: Column, intercept: Column) -> Column:
    """Format a regression slope and intercept, or return null if no line was fitted."""
    terms = (format_fixed(term, LINE_DECIMALS) for term in (slope, intercept))
    return F.when(slope.isNotNull(), F.format_string(LINE_SUMMARY, *terms))


def format_itemset_label(items: Column, freq: Column) -> Column:
    """Build an itemset label from its first ``LABEL_WORDS`` words and its frequency."""
    return F.format_string(
        ITEMSET_LABEL, join_words(F.slice(items, 1, LABEL_WORDS)), freq
    )


def format_top_pattern(basket_count: Column, pattern: Column, freq: Column) -> Column:
    """Format the top pattern, with separate fallback messages for empty input and for no frequent patterns."""
    return (
        F.when(pattern.isNotNull(), F.format_string(TOP_PATTERN, pattern, freq))
        .when(basket_count > 0, NO_TOP_PATTERN)
        .otherwise(NO_BASKETS)
    )


def format_phrase_pattern(pattern: Column, freq: Column) -> Column:
    """Format the top pattern of a phrase column, or return a fallback message if there is none."""
    return F.when(
        pattern.isNotNull(), F.format_string(PHRASE_PATTERN, pattern, freq)
    ).otherwise(NO_PHRASE_PATTERN)
