"""Text normalisation and tokenisation expressions.

Word characters are ASCII letters, digits and '_' only.  Java's ``\\w`` is
ASCII by default, so the boundaries below are written as look-arounds on
``\\w`` rather than ``\\b`` (which treats accented letters as letters).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word's first digit.  What stands before it is looked at after the digit has been
# found, as most characters of a text are no digits.
_DIGIT = r"[0-9](?<!\w[0-9])"
_DIGITS = _DIGIT + "[0-9]*+"
_END = r"(?!\w)"

# The number rules, applied in this order, each replacing every match with a
# placeholder word.  Patterns run on lower-cased text.
NORMALISATION_RULES: list[tuple[str, str]] = [
    (r"\$[0-9]+", "moneyplaceholder"),
    (_DIGITS + r"(?:st|nd|rd|th)" + _END, "orderplaceholder"),
    (r"1(?<!\w1)[0-9]{3}" + _END, "yearplaceholder"),
    (_DIGITS + r"s" + _END, "decadeplaceholder"),
    (_DIGITS + r"(?:yr|yrs|year|years)" + _END, "yearcountplaceholder"),
    (_DIGITS + r"(?:w|wk|wks|week|weeks)" + _END, "weekcountplaceholder"),
    (_DIGITS + r"(?:m|month|months)" + _END, "monthscountplaceholder"),
    (_DIGITS + r"(?:d|day|days)" + _END, "dayscountplaceholder"),
    (
        _DIGITS + r"(?:t|ton|tons|lb|pound|pounds|kg|g|gram|grams|oz)" + _END,
        "weightplaceholder",
    ),
    # One digit at a word start, then characters 'A'..'z' in code order
    # (which also spans '[', '\', ']', '^', '_' and '`'); no end boundary.
    (_DIGIT + r"[A-z]+", "othercountsplaceholder"),
    (_DIGITS + _END, "numberplaceholder"),
]

# All that the number rules can change or look at: from a word's first digit, or the
# dollar sign before a digit, to the end of the run of characters that a rule can match.
_NUMBER = r"\$?+" + _DIGIT + r"[\w$\[-`]*+"

# The eleven placeholder words, in rule order.
PLACEHOLDERS: list[str] = [word for _, word in NORMALISATION_RULES]


def lower_one_to_one(text: Column) -> Column:
    """Lower-case each character to exactly one character.

    Java maps 'İ' (U+0130) to two code points; it is mapped to 'i' first so
    that every other character lower-cases one to one.
    """
    return F.lower(F.replace(text, F.lit("İ"), F.lit("i")))


def _replace_numbers(text: Column) -> Column:
    """Apply the number rules.  They run over the text's numbers, which are put together
    in one short string, a line each, and not over all of the text."""
    numbers = F.array_join(F.regexp_extract_all(text, F.lit(_NUMBER), 0), "\n")
    for pattern, word in NORMALISATION_RULES:
        numbers = F.regexp_replace(numbers, pattern, word)
    between = F.split(text, _NUMBER, -1)
    pairs = F.zip_with(between, F.split(numbers, "\n", -1), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return F.array_join(pairs, "")


def normalize_text(text: Column) -> Column:
    """Lower-case, replace numbers with placeholder words, blank symbols.

    A NULL text gives ''.  Every non-word character becomes one space, with
    no trimming or collapsing.
    """
    lowered = lower_one_to_one(F.coalesce(text, F.lit("")))
    # As an array's only element the lower-cased text is made once, though it is used twice.
    out = F.get(F.transform(F.array(lowered), _replace_numbers), F.lit(0))
    # Spaces, the most frequent of them, are right as they are.
    return F.regexp_replace(out, r"[^\w ]", " ")


def tokenize(text: Column, min_len: int = 1) -> Column:
    """Maximal runs of word characters of at least ``min_len`` characters."""
    pattern = r"\w+" if min_len <= 1 else r"\w{%d,}" % min_len
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)
