"""Text cleanup expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that the source exports use to mean "missing".
NULL_TOKENS = ("NULL", "null", "")

# A word starts after whitespace or after ASCII punctuation other than the apostrophe.
_WORD_BREAK = r"(?<=[\s\p{Punct}&&[^']])"


def null_tokens_to_null(c: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Exact-match null tokens become NULL; other text is kept as is (no trimming)."""
    return F.when(~c.isin(*tokens), c)


def _capitalise(piece: Column) -> Column:
    return F.concat(F.upper(F.substring(piece, 1, 1)), F.substring(piece, 2, 1 << 30))


def title_case(c: Column) -> Column:
    """Lower-case the text, then capitalise the first letter of every word.

    Unlike Spark's ``initcap``, punctuation such as a hyphen starts a new word
    ('mogi-guacu' -> 'Mogi-Guacu') while an apostrophe does not ("d'oeste" ->
    "D'oeste"). Spacing is preserved and NULL stays NULL.
    """
    pieces = F.split(F.lower(c), _WORD_BREAK, -1)
    return F.array_join(F.transform(pieces, _capitalise), "")


def upper_case(c: Column) -> Column:
    return F.upper(c)


# Longer than a packed key, so that no other key can look like one.
_PLAIN_KEY = " " * 17


def packed_key(c: Column) -> Column:
    """A text key as bytes, for joins and grouping: 32 lower-case hexadecimal digits take half the space.

    Any other text is kept byte for byte with a fixed ending. Different keys stay different and NULL stays NULL.
    """
    digits = F.unhex(c)
    return F.when(F.lower(F.hex(digits)).eqNullSafe(c) & (F.length(digits) == 16), digits).otherwise(
        F.concat(c.cast("binary"), F.lit(_PLAIN_KEY).cast("binary"))
    )


def unpacked_key(c: Column) -> Column:
    """The text that ``packed_key`` was given."""
    plain = c.substr(F.lit(1), F.length(c) - len(_PLAIN_KEY)).cast("string")
    return F.when(F.length(c) == 16, F.lower(F.hex(c))).otherwise(plain)
