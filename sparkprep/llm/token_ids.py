"""Token ids of texts under a byte-level BPE tokenizer, with a cache of pieces in each worker.

Byte-level BPE encodes each piece of text between white space on its own, so the ids of a text are those of its
pieces in a row.  Most pieces come again and again; only new ones are encoded.
"""

from __future__ import annotations

import struct
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from sparkprep.llm.token_counts import BYTE_CHARACTERS, CACHE_LENGTH, PIECE, WORD

#: Pieces that a worker gathers before it forgets those it has not met since the last time.
CACHE_PIECES = 500_000
#: What stands for a blank in a byte-level vocabulary, where other printable ASCII characters stand for themselves.
BLANK = chr(BYTE_CHARACTERS[ord(" ")])


class PieceIds(dict[str, bytes]):
    """Ids of each piece seen so far, as little-endian 32-bit numbers; a missing piece is encoded and remembered."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.older: dict[str, bytes] = {}

    def forget(self) -> None:
        """Keep what was met since the last call, for as long again."""
        self.older = dict(self)
        self.clear()

    def __missing__(self, piece: str) -> bytes:
        known = self.older.get(piece)
        if known is not None:
            self[piece] = known
            return known
        if WORD.fullmatch(piece):  # a single word needs no splitting, only merging of its bytes
            if piece.isascii():
                characters = piece.replace(" ", BLANK)
            else:
                characters = piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            tokens = self.tokenizer.model.tokenize(characters)
            ids = [t.id for t in tokens]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= CACHE_LENGTH:
            self[piece] = found
        return found


class TokenEncoder:
    """Encodes texts without added tokens, whole and unpadded; holds the cache of one worker.

    Special tokens' strings inside a text become those tokens, or with ``plain`` are text like any other.
    """

    def __init__(self, tokenizer_json: str, plain: bool = False):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain
        self.special = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces = PieceIds(self.tokenizer)

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian 32-bit numbers."""
        if not text:
            return b""
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.pieces) > CACHE_PIECES:
            self.pieces.forget()
        return b"".join(map(self.pieces.__getitem__, PIECE.findall(text)))


@lru_cache(maxsize=2)
def worker_encoder(tokenizer_json: str, plain: bool = False) -> TokenEncoder:
    """An encoder that the tasks of one worker share, so that its cache outlives each of them."""
    return TokenEncoder(tokenizer_json, plain)
