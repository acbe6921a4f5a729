"""String normalisation, text matching, and file name and size formatting."""

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bround,
    btrim,
    concat,
    floor,
    get,
    least,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    translate,
    upper,
    when,
)

_WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0x2000))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}
_SIZE_UNITS = ("B", "KB", "MB", "GB", "TB")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def title_case(text: Column | str) -> Column:
    """Capitalise each sequence of letters ('a/b 3d' becomes 'A/B 3D'); ``initcap`` only splits words on spaces."""
    tokens = regexp_extract_all(text, lit(r"\p{L}+\P{L}*|\P{L}+"), 0)
    return array_join(
        transform(
            tokens, lambda x: concat(upper(left(x, lit(1))), lower(substr(x, lit(2))))
        ),
        "",
    )


def spelling_key(text: Column | str) -> Column:
    """Normalise to unaccented lowercase letters and digits, so that 'Zurabón A.M.' matches 'ZURABON AM'."""
    unaccented = translate(
        lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return regexp_replace(unaccented, r"[^\p{L}\p{N}]", "")


def contains_any(text: Column, words: Iterable[str]) -> Column:
    """Check whether the text contains any of the words, ignoring case."""
    return text.rlike(f"(?iu){_regex_alternation(words)}")


def has_extension(name: Column, extensions: Iterable[str]) -> Column:
    """Check whether the name ends with any of the extensions (including the leading dot), ignoring case."""
    return name.rlike(rf"(?i){_regex_alternation(extensions)}\z")


def safe_file_name(
    text: Column, extensions: tuple[str, ...], max_length: int = 80
) -> Column:
    """Sanitise text into a file name, appending the first of ``extensions`` unless it already ends with one."""
    name = left(regexp_replace(strip(text), r"[^\p{L}\p{N}._-]", "_"), lit(max_length))
    return when(has_extension(name, extensions), name).otherwise(
        concat(name, lit(extensions[0]))
    )


def readable_size(size: Column) -> Column:
    """Format a byte count using the largest unit in which the value is at least 1, e.g. '48.8 KB'."""
    exponent = least(
        floor((length(F.bin(size)) - 1) / 10), lit(len(_SIZE_UNITS) - 1)
    ).cast("int")
    scaled_size = bround(size / F.pow(1024, exponent), 1).cast("decimal(20,1)")
    return concat(
        scaled_size.cast("string"), lit(" "), get(lit(list(_SIZE_UNITS)), exponent)
    )


def _regex_alternation(literals: Iterable[str]) -> str:
    return "(?:" + "|".join(rf"\Q{literal}\E" for literal in literals) + ")"
