"""String normalization for names, addresses and categorical codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_OR_SEPARATOR_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
_SINGLE_WORD_PATTERN = r"\A[\p{L}\p{N}]+\z"


def title_case(text: Column | str) -> Column:
    """Capitalise each alphanumeric token: ``o'neil-smith`` becomes ``O'Neil-Smith``.

    Spark's ``initcap`` treats only spaces as word boundaries, which is wrong for such names. Most names are a
    single word and take a fast path that skips splitting.
    """

    def capitalize_word(token: Column | str, fallback: Column) -> Column:
        word = F.concat(
            F.upper(F.substring(token, 1, 1)), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(F.rlike(token, F.lit(_SINGLE_WORD_PATTERN)), word).otherwise(
            fallback
        )

    tokens = F.regexp_extract_all(text, F.lit(_WORD_OR_SEPARATOR_PATTERN), 0)
    return capitalize_word(
        text,
        F.array_join(
            F.transform(tokens, lambda token: capitalize_word(token, token)), ""
        ),
    )


def folded(text: Column | str) -> Column:
    """Trim and lowercase ``text`` to normalize emails and names for comparison."""
    return F.lower(F.trim(text))


def normalize_code(text: Column | str, default: str) -> Column:
    """Lowercase a categorical code, replacing null with ``default``. Empty strings are preserved."""
    return F.coalesce(F.lower(text), F.lit(default))
