"""Pre-tokenization: split text into the pieces that byte-level BPE encodes independently."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from strikemart.llm.arrays import binary_array, flat_bytes
from strikemart.llm.texts import byte_mask

# The code points that became letters or digits after Unicode 16.0.
POST_UNICODE_16_ALPHANUMERICS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()

_POST_UNICODE_16_PATTERN = (
    "["
    + "".join(
        regex.sub(r"\w+", r"\\x{\g<0>}", code_range)
        for code_range in POST_UNICODE_16_ALPHANUMERICS
    )
    + "]"
)
_NONCHARACTER = "\uffff"
# In UTF-8, every whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


def split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly before each space whose next byte cannot start whitespace.

    Returns the words and the offset of each text's first word.
    """
    data, text_offsets = flat_bytes(texts)
    is_boundary = _leading_space_mask(data, text_offsets)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries).cast(pa.string()), np.searchsorted(
        boundaries, text_offsets
    )


def join_words(words: pa.Array) -> pa.Array:
    """Join words into the fewest texts that `split_before_spaces` splits into the same sequence."""
    data, offsets = flat_bytes(words)
    is_continuation = _leading_space_mask(data, offsets)[offsets] & (offsets > 0)
    return binary_array(data, offsets[~is_continuation]).cast(pa.string())


def _leading_space_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag spaces that directly precede a word in the same string.

    The mask has one entry per byte, plus one for the end offset.
    """
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (data[:-1] == ord(" ")) & ~byte_mask(data[1:], _WHITESPACE_LEAD_BYTES)
    mask[offsets - 1] = False
    return mask


class Splitter:
    """Regex pre-tokenizer that pins letters and digits to Unicode 16.0 to match tiktoken.

    `regex` tracks the latest Unicode version, so upgrading it would otherwise change token ids.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)

    def __call__(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield the pattern matches for each text. Texts must not be null."""
        affected = pc.match_substring_regex(texts, _POST_UNICODE_16_PATTERN).to_pylist()
        for text, needs_masking in zip(texts.to_pylist(), affected):
            yield (
                self._masked_pieces(text)
                if needs_masking
                else self._pattern.findall(text)
            )

    def _masked_pieces(self, text: str) -> list[str]:
        masked = pc.replace_substring_regex(
            text, _POST_UNICODE_16_PATTERN, _NONCHARACTER
        ).as_py()
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]
