"""Compile tokenizer split patterns with the Unicode 16 letter and number categories, to match tiktoken.

The `regex` package follows newer Unicode drafts, so it would otherwise match characters that tiktoken treats as
symbols as part of words.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Code points added to the letter and number categories after Unicode 16.
_NEWER_UNICODE_CODE_POINTS = {
    r"\p{L}": """0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
        10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF
        18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81
        1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
        2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F""",
    r"\p{N}": "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6",
}
_NEWER_UNICODE_CHARACTERS = {
    category: "".join(
        "-".join(chr(int(endpoint, 16)) for endpoint in span.split("-"))
        for span in spans.split()
    )
    for category, spans in _NEWER_UNICODE_CODE_POINTS.items()
}


def compile_split_pattern(pattern: str, texts: pa.Array) -> regex.Pattern:
    """Compile `pattern` for `texts`. Excluding newer Unicode characters is slow, so it is only done if any occur."""
    if not pc.any(
        pc.match_substring_regex(
            texts, f"[{''.join(_NEWER_UNICODE_CHARACTERS.values())}]"
        )
    ).as_py():
        return regex.compile(pattern)
    for category, newer_chars in _NEWER_UNICODE_CHARACTERS.items():
        pattern = pattern.replace(category, f"[{category}--[{newer_chars}]]")
    return regex.compile(pattern, regex.VERSION1)
