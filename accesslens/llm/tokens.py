"""Token ids of many texts at once, for word-level BPE vocabularies in lower case.

Gives exactly the ids of the ``tokenizers`` library for a vocabulary whose words
end in ``</w>``, several times faster: words are cut by character class over
whole batches, each distinct word is merged once, and the ids are gathered from
there.  Texts with characters outside Latin-1, or with the name of a token that
the file adds to its vocabulary, go through the library itself.
"""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

SPACE, LETTER, DIGIT, OTHER = range(4)

#: Control characters and the two spaces of Latin-1 are left to the library.
UNUSUAL = re.compile("[^\t\n\r -~¡-¬®-ÿ]")


def _kind(code: int) -> int:
    char = chr(code)
    return SPACE if char.isspace() else LETTER if char.isalpha() else DIGIT if char.isnumeric() else OTHER


KIND = np.array([_kind(code) for code in range(256)], np.uint8)

#: English endings that are words of their own after an apostrophe.
ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]


def _byte_letters() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write bytes."""
    shown = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordTokenizer:
    """Encoder for the vocabulary file at ``path``."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        self.added = [token["content"].lower() for token in content.get("added_tokens") or []]
        letters, ranks = _byte_letters(), {}
        for token, number in vocabulary.items():
            word = token.removesuffix("</w>") or token
            if all(c in letters for c in word) and not token.startswith("<|"):
                end = b"\0" if word != token else b""
                ranks[bytes(letters[c] for c in word) + end] = number
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.ends = np.zeros(max(ranks.values()) + 1, bool)
        self.ends[[n for word, n in ranks.items() if len(word) > 1 and word[-1] == 0]] = True

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, without special tokens."""
        usual = [i for i, text in enumerate(texts) if not UNUSUAL.search(text) and not self._names_added(text)]
        out: list[np.ndarray] = [np.empty(0, np.uint32)] * len(texts)
        for i, ids in zip(usual, self._latin([texts[i] for i in usual])):
            out[i] = ids
        rest = sorted(set(range(len(texts))) - set(usual))
        for i, found in zip(rest, self.library.encode_batch([texts[i] for i in rest], add_special_tokens=False)):
            out[i] = np.array(found.ids, np.uint32)
        return out

    def _names_added(self, text: str) -> bool:
        lower = text.lower()
        return any(token in lower for token in self.added)

    def _latin(self, texts: list[str]) -> list[np.ndarray]:
        data = "\n".join(texts).lower().encode("latin-1")
        raw = np.frombuffer(data, np.uint8)
        starts, stops = self._pieces(data, raw)
        if not len(starts):
            return [np.empty(0, np.uint32)] * len(texts)
        letters = raw[KIND[raw] != SPACE].tobytes()
        offsets = np.concatenate([[0], np.cumsum(stops - starts)])
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        distinct = words.dictionary_encode()
        _, ends, each = distinct.dictionary.buffers()
        ends = np.frombuffer(ends, np.int64, len(distinct.dictionary) + 1)[1:]
        text = np.insert(np.frombuffer(each, np.uint8, ends[-1]), ends, 0).tobytes().decode("latin-1")
        ids = np.array(self.merges.encode_ordinary(text), np.uint32)
        first = np.concatenate([[0], np.flatnonzero(self.ends[ids]) + 1])
        which = distinct.indices.to_numpy()
        sizes = np.diff(first)[which]
        total = np.concatenate([[0], np.cumsum(sizes)])
        every = ids[np.repeat(first[which] - total[:-1], sizes) + np.arange(total[-1])]
        breaks = np.cumsum([len(t) + 1 for t in texts])[:-1]
        return np.split(every, total[np.searchsorted(starts, breaks)])

    @staticmethod
    def _pieces(data: bytes, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run of letters, digit, run of other characters and English ending."""
        kind = KIND[raw]
        edge = np.ones(len(raw) + 1, bool)
        edge[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)
        for ending in ENDINGS:
            for found in re.finditer(b"'" + ending.encode(), data):
                at, end = found.span()
                if edge[at]:
                    edge[at + 1] = False
                    edge[end] = True
        cuts = np.flatnonzero(edge)
        inside = kind[cuts[:-1]] != SPACE
        return cuts[:-1][inside], cuts[1:][inside]


@cache
def tokenizer(path: str) -> WordTokenizer:
    """The encoder for ``path``, loaded once per process."""
    return WordTokenizer(path)
