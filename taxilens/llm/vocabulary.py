"""Public tokenizers, applied word by word with a cache.

A byte-pair tokenizer first splits a text into pieces and then merges within each piece. Words come
back again and again, so each process keeps the ids of the pieces it has met. The ids of a text are
those of one call over the whole text.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Callable

#: Entries after which a process starts its cache anew, keeping the last one beside it; about 120 MB each.
CACHE_ENTRIES = 600_000

# Each chunk ends where these tokenizers split whatever follows: after letters before a white space,
# comma or full stop, or before a single blank or line end within a text.
_SPACE = r"\t-\r \x85\xa0  -     　"  # white space to the tokenizers
_CHUNK = re.compile(rf"[ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[{_SPACE},.])|[ \n]?[^{_SPACE}]+|[{_SPACE}]+?(?=[ \n][^{_SPACE}])|[{_SPACE}]+[^{_SPACE}]*")

# A line end, a word and ASCII marks other than the apostrophe: the tokenizers split between them.
_WORD = re.compile(r"(\n?)( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def _byte_letters() -> list[str]:
    """The character by which byte-level vocabularies write each byte: itself if it prints, else the next from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in prints]
    return [chr(b) if b in prints else chr(256 + hidden.index(b)) for b in range(256)]


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceCache(dict):
    """Piece -> its packed ids. When it is full, pieces that come back soon keep their ids."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode
        self.older: dict = {}

    def __missing__(self, piece):
        if len(self) >= CACHE_ENTRIES:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece)
        if ids is None:
            ids = self.encode(piece)
        self[piece] = ids
        return ids


_CACHES: dict[str, PieceCache] = {}  # holds the vocabulary used last


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_encoder(path: str) -> Callable[[str], bytes]:
    """Text -> ids (little-endian unsigned 32-bit) by the tokenizers library, no special tokens added.

    For byte-level vocabularies that split letters, digits, punctuation and white space from each
    other. The strings of special tokens are ordinary text.
    """
    if path not in _CACHES:
        _CACHES.clear()
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        merge, letters = tokenizer.model.tokenize, _byte_letters()
        folds = tokenizer.encode(" Ab", add_special_tokens=False).ids == tokenizer.encode("ab", add_special_tokens=False).ids

        def encode(piece: str) -> bytes:
            parts = _WORD.fullmatch(piece)
            if not parts:
                return packed(tokenizer.encode(piece, add_special_tokens=False).ids)
            before, word, after = parts.groups()
            if before or after:
                return (cache[before] if before else b"") + cache[word] + (cache[after] if after else b"")
            own = word.strip().lower() if folds else word  # one piece to the tokenizer: only its merges are left to do
            if own.isascii():
                own = own.replace(" ", letters[32])
            else:
                own = "".join([letters[b] for b in own.encode()])
            return packed([token.id for token in merge(own)])

        cache = _CACHES[path] = PieceCache(encode)
    ids = _CACHES[path].__getitem__
    return lambda text: b"".join(map(ids, _CHUNK.findall(text)))


# How the byte-level vocabularies that are stored as ranks split a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def rank_encoder(path: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """Text -> ids by a file of byte-level ranks, and the bytes of each id; there are no special tokens."""
    from tiktoken import Encoding

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(name): int(rank) for name, rank in map(bytes.split, lines)}
    names = [b""] * (max(ranks.values()) + 1)
    for name, rank in ranks.items():
        names[rank] = name
    return Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary, names


def word_encoder(path: str) -> tuple[Callable[[list[bytes]], bytes], frozenset[int]]:
    """Words -> their ids by a sentencepiece model, and the model's byte-fallback ids."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    if path not in _CACHES:
        _CACHES.clear()
        _CACHES[path] = PieceCache(lambda word: packed(model.encode(word.decode("utf-8", "replace"))))
    ids = _CACHES[path].__getitem__
    return lambda words: b"".join(map(ids, words)), frozenset(k for k in range(model.vocab_size()) if model.is_byte(k))
