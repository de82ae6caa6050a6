"""String normalization for names, emails and genders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    lower,
    replace,
    split,
    split_part,
    substr,
    substring,
    transform,
    upper,
    url_decode,
    when,
)

# Words in a name are separated by whitespace or ASCII punctuation other than apostrophe, backtick and equals sign.
_WORD_SEPARATOR_PATTERN = r"[\p{IsWhite_Space}[\p{Punct}&&[^'`=]]]"


def _capitalize(word: Column) -> Column:
    first_char = substring(word, 1, 1)
    lowercase = lower(word)
    return concat(upper(first_char), substr(lowercase, length(lower(first_char)) + 1))


def title_case(text: Column) -> Column:
    """Capitalize every word: `mary-ann o'neil` becomes `Mary-Ann O'neil`.

    Spark's `initcap` knows only the space as a separator. Most names are one word and skip the split.
    """
    words = split(text, f"(?<={_WORD_SEPARATOR_PATTERN})")
    capitalized_text = array_join(transform(words, _capitalize), "")
    return when(text.rlike(_WORD_SEPARATOR_PATTERN), capitalized_text).otherwise(
        _capitalize(text)
    )


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the first and last name with a space; null if either is null."""
    return concat(first_name, lit(" "), last_name)


def email_domain(email: Column | str) -> Column:
    """Extract the text after the first `@`, up to any second `@`; an empty string if there is no `@`."""
    return split_part(email, lit("@"), lit(2))


def normalize_gender(gender: Column | str) -> Column:
    """Map `male`/`m` to `Male` and `female`/`f` to `Female`, ignoring case, and anything else to `Other`."""
    gender_lower = lower(gender)
    return (
        when(gender_lower.isin("male", "m"), "Male")
        .when(gender_lower.isin("female", "f"), "Female")
        .otherwise("Other")
    )


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded URI path segment. Unlike in a query string, `+` is not decoded as a space."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def regex_fullmatch(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Avoids `$`, which would also accept a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")
