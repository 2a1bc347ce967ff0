"""Column expressions for titles, keywords and labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    concat,
    encode,
    lit,
    lower,
    raise_error,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
    try_reflect,
    try_validate_utf8,
    when,
)

# Regex syntax whose meaning may change inside a larger pattern: back-references, quoting, special groups.
_NON_COMBINABLE_PATTERN = r"\\[1-9kQc]|\(\?"


def is_valid_regex(pattern: Column) -> Column:
    """Check whether the pattern compiles as a Java regular expression."""
    return try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), pattern
    ).isNotNull()


def distinct_keywords(keywords: Column | str) -> Column:
    """Return the distinct non-null keywords. An invalid regex raises an error that includes the pattern."""

    def validate(keyword: Column) -> Column:
        error_message = concat(lit("Invalid keyword pattern: "), keyword)
        return when(is_valid_regex(keyword), keyword).otherwise(
            raise_error(error_message)
        )

    return transform(array_distinct(array_compact(keywords)), validate)


def must_match_alone(keyword: Column) -> Column:
    """Check whether combining the keyword into a regex alternation could change its meaning."""
    return keyword.rlike(_NON_COMBINABLE_PATTERN)


def title_matches(title: Column | str, pattern: Column) -> Column:
    """Check whether the pattern matches anywhere in the lowercased title. The pattern is not lowercased."""
    # Unlike rlike, regexp_instr caches the compiled regex across consecutive rows with the same pattern.
    return regexp_instr(lower(title), pattern) > 0


def distinct_words(text: Column | str, separator_pattern: str = " ") -> Column:
    """Split the lowercased text on the ``separator_pattern`` regex and return the distinct non-empty tokens."""
    return array_remove(array_distinct(split(lower(text), separator_pattern)), "")


def normalise_search(terms: Column | str) -> Column:
    """Lowercase and trim the search terms, and collapse repeated spaces."""
    return regexp_replace(trim(lower(terms)), " +", " ")


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase the text and strip Spanish accents, in both precomposed and combining forms."""
    return translate(regexp_replace(lower(text), r"\p{M}", ""), "áéíóúüñ", "aeiouun")


def repair_encoding(label: Column) -> Column:
    """Repair one layer of mojibake caused by decoding UTF-8 as Latin-1. Other text is unchanged."""
    latin1_bytes = when(label.rlike(r"\A[\x00-\xff]*\z"), encode(label, "ISO-8859-1"))
    return coalesce(try_validate_utf8(latin1_bytes.cast("string")), label)


def tokenise_title(title: Column | str) -> Column:
    """Split the full title into ordered lowercase tokens without accents or punctuation. A plus sign is a token."""
    return regexp_extract_all(fold_case_and_accents(title), lit(r"[\p{L}\p{N}]+|\+"), 0)
