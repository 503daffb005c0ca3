"""Token ids of texts under a word-level BPE tokenizer, worked out once per distinct word.

The tokenizer splits at white space first, so a text's ids are those of its
space-separated chunks in order.  Each worker remembers the ids of the chunks
it has seen, as bytes, and only asks the tokenizer about new ones.
"""

from __future__ import annotations

import os
from array import array

from tokenizers import Tokenizer

MARKS = ".,;:!?%$&*#|"
CACHE_CHUNKS = 1_000_000
# Longer chunks are encoded each time instead of being remembered.
MAX_CHUNK = 64


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class ChunkIds(dict):
    """Chunk of text without spaces -> its ids, as unsigned 32-bit integers in little-endian bytes."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.rstrip(MARKS)
        if word != chunk and word.isalpha():
            # Letters and the marks after them are always separate tokens.
            ids = self[word] + self[chunk[len(word):]]
        elif chunk.isascii() and chunk.isalpha():
            low = chunk.lower()
            # Plain letters need no normalising, so the model can be asked directly.
            ids = self[low] if low != chunk else array("I", [t.id for t in self.tokenizer.model.tokenize(chunk)]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        if len(chunk) <= MAX_CHUNK:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if len(self) > CACHE_CHUNKS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_LOADED: dict[str, ChunkIds] = {}


def chunk_ids(path: str) -> ChunkIds:
    """The worker's shared cache for one tokenizer file."""
    if path not in _LOADED:
        _LOADED[path] = ChunkIds(path)
    return _LOADED[path]
