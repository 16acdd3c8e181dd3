"""BPE tokenizer loading, and word splitting that preserves a text's tokenization."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_PROBE_TEXT = " It's 12,345.6 km,  or\tso...\n\nÉté (a.m.), naïve!\r\n  end.   x,\n"


class Vocabulary:
    """A ``tokenizers`` JSON file, read on the driver and serialized with the tasks.

    A relative ``path`` is resolved against ``folder``, which defaults to the TOKENIZER_DIR
    environment variable. Tokenizers whose tokens span words are rejected. Truncation and padding
    are always disabled.
    """

    def __init__(self, path: str, folder: str | None = None):
        folder = os.environ.get("TOKENIZER_DIR", "") if folder is None else folder
        self._definition = Path(folder, path).read_bytes()
        self._drops_space = _drops_space(self.tokenizer())

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into words whose concatenated tokens match those of the full text."""
        return _words(texts, self._drops_space)


def _words(texts: pa.Array, drops_space: bool) -> pa.ListArray:
    """Split each text before runs of ASCII whitespace.

    If the tokenizer drops whitespace, strip it and also split before a period or comma that follows
    a lowercase letter; both reduce the number of distinct words. Otherwise runs must stay intact,
    so never split after a non-ASCII character, which might itself be whitespace.
    """
    texts = texts.fill_null("").cast(pa.string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    content = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    before = content[:-1]
    after = content[1:]
    offsets = offsets - offsets[0]
    is_boundary = np.zeros(len(content) + 1, bool)
    if drops_space:
        is_punct = _in_char_range(before, "a", "z") & (
            (after == ord(".")) | (after == ord(","))
        )
        is_boundary[1:-1] = is_punct | (~_is_space(before) & _is_space(after))
    else:
        is_boundary[1:-1] = _in_char_range(before, "!", "~") & _is_space(after)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(content)
    )
    if drops_space:
        words = pc.ascii_ltrim_whitespace(words)
    return pa.ListArray.from_arrays(np.searchsorted(bounds, offsets), words)


def _in_char_range(codes: np.ndarray, first: str, last: str) -> np.ndarray:
    return (codes >= ord(first)) & (codes <= ord(last))


def _is_space(codes: np.ndarray) -> np.ndarray:
    return (codes == ord(" ")) | _in_char_range(codes, "\t", "\r")


def _drops_space(tokenizer: Tokenizer) -> bool:
    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
    for drops_space in (True, False):
        [words] = _words(pa.array([probe]), drops_space).to_pylist()
        if encode(probe) == [token_id for word in words for token_id in encode(word)]:
            return drops_space
    raise ValueError("this tokenizer does not encode a text word by word")
