"""Token ids of many texts under a byte-level BPE vocabulary (a tokenizers JSON file)."""

from __future__ import annotations

import numpy as np

#: How the vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenIds:
    """Encodes as the tokenizers library does without added special tokens.

    The file's byte-level vocabulary, with ids in merge order, is handed to
    tiktoken, which gives the same ids in a fraction of the time.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        source = Tokenizer.from_file(tokenizer_file)
        special = {t.content: i for i, t in source.get_added_tokens_decoder().items()}
        # Byte-level vocabularies write printable bytes as themselves and the others as the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = (b for b in range(256) if b not in printable)
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in source.get_vocab(with_added_tokens=False).items() if t not in special}
        self._encoder = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        #: One more than the largest id.
        self.size = 1 + max(source.get_vocab().values())

    def encode(self, text: str | None) -> np.ndarray:
        return self._encoder.encode_to_numpy(text or "", allowed_special="all")
