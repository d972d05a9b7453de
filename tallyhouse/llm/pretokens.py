"""Pre-tokenization using the definitions of letters, digits and whitespace that the rank files assume.

Every Unicode release adds letters, so different regex engine versions split the same text differently, and token
ids would depend on what is installed on each machine. To avoid this, the pattern's character classes are expanded
once on the driver into code point ranges, as tiktoken interprets them. Tasks need only the standard library.
"""

import re
import sys
from collections.abc import Callable
from functools import cache

import numpy as np
import tiktoken

_CODE_POINTS = sys.maxunicode + 1
_BASIC_PLANE = 0x10000
_NON_BMP_CHAR = re.compile("[\U00010000-\U0010ffff]")

# Matches any escape sequence, capturing it if it is a named character class such as \p{L} or \S.
_ESCAPE_PATTERN = r"(\\[pP]\{\w+\}|\\[dDsSwW])|\\."
_CHAR_CLASS_PATTERN = r"\[(?:\\.|[^\]\\])*\]"


@cache
def splitter(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that finds all matches of ``pattern`` in a text. The pattern must have no capturing groups.

    Ranges outside the Basic Multilingual Plane (BMP) are tested one by one, which is three times slower. BMP-only
    text is therefore split with a pattern that omits them, which gives the same result.
    """
    bmp_regex, full_regex = (
        re.compile(_expand_char_classes(pattern, limit))
        for limit in (_BASIC_PLANE, _CODE_POINTS)
    )
    return lambda text: (
        full_regex if _NON_BMP_CHAR.search(text) else bmp_regex
    ).findall(text)


def _expand_char_classes(pattern: str, limit: int) -> str:
    """Replace each named class in ``pattern`` with ranges that cover at least its code points below ``limit``."""

    def format_ranges(name: str) -> str:
        runs = np.flatnonzero(
            np.diff(_char_class_mask(name), prepend=False, append=False)
        ).reshape(-1, 2)
        needed_runs = runs[: np.searchsorted(runs[:, 0], limit) + 1]
        return "".join(
            rf"\U{start:08x}-\U{stop - 1:08x}" for start, stop in needed_runs
        )

    def expand_in_brackets(match: re.Match) -> str:
        return format_ranges(match[1]) if match[1] else match[0]

    def expand_top_level(match: re.Match) -> str:
        return (
            f"[{format_ranges(match[1])}]"
            if match[1]
            else re.sub(_ESCAPE_PATTERN, expand_in_brackets, match[0])
        )

    return re.sub(f"{_ESCAPE_PATTERN}|{_CHAR_CLASS_PATTERN}", expand_top_level, pattern)


@cache
def _char_class_mask(name: str) -> np.ndarray:
    """Return a mask of the code points in a class, using a byte-level encoding that keeps only its pattern's matches."""
    if name[1].isupper():
        return ~_char_class_mask(name[:2].lower() + name[2:])
    all_chars = (
        np.arange(_CODE_POINTS, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        name, pat_str=name, mergeable_ranks=ranks, special_tokens={}
    )
    matched = bytes(encoding.encode_ordinary(all_chars)).decode()
    mask = np.zeros(_CODE_POINTS, bool)
    mask[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = True
    return mask
