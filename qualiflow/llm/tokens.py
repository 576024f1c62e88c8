"""Fast exact tokenisation of whole texts with a byte-level BPE of the tokenizers library.

Such a tokenizer splits a text before it merges bytes, and no piece goes on over a blank
that follows something else. A text can therefore be cut there, and each different cut
piece needs encoding only once; a corpus repeats most of them.
"""

from __future__ import annotations

import os

import numpy as np

from .textarrays import BLANK, gather, span_hashes

#: Bytes whose pieces are hashed at a time, unless one piece has more.
HASHED = 1 << 18
#: Texts given to the library at a time; what it returns takes many times their size.
ENCODED = 16

#: Encoded pieces that a worker remembers at most; then it starts anew.
REMEMBERED = 1_000_000


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """:func:`span_hashes` of ascending spans, part by part, as it needs many times the size of a part."""
    heads = np.unique(np.searchsorted(starts, np.arange(0, len(data), HASHED)))
    parts = [slice(i, k) for i, k in zip(heads, np.append(heads[1:], len(starts)), strict=True) if i < k]
    hashes = [span_hashes(data[starts[p][0] : ends[p][-1]], starts[p] - starts[p][0], ends[p] - starts[p][0]) for p in parts]
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)


class PieceEncoder:
    """Token ids of many texts at once.

    A special token's string in a text is that token, as the library has it; with
    ``plain_text`` it is ordinary text.
    """

    def __init__(self, path: str, plain_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_text
        pieces = self.tokenizer.get_vocab()  # each byte is written as one character
        self.widths = np.zeros(max(pieces.values()) + 1, np.int64)
        self.widths[list(pieces.values())] = [len(x) for x in pieces]
        #: The narrowest type that holds every id.
        self.id_type = np.dtype("<u2" if len(self.widths) <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        # Sorted arrays, as a dict of as many pieces takes ten times their memory.
        self.keys = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int32)  # of each key, in order of appearance
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1, np.int64)  # one more than there are slots

    @staticmethod
    def _cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where pieces begin: at each text's start, and at a blank after a visible character.

        Behind characters of three or four bytes there is no cut, as some are blanks too.
        """
        before = np.concatenate([[np.uint8(0)] * 2, data])[: len(data) + 1]
        last, lead = before[1:], before[:-1]
        visible = ((last > 0x20) & (last < 0x7F)) | ((last >= 0x80) & (lead >= 0xC3) & (lead <= 0xDF))
        cut = BLANK[data] & visible[: len(data)]
        cut[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        return np.flatnonzero(cut)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order, and where each text's ids begin (one more for the end)."""
        starts = self._cuts(data, bounds)
        ends = np.append(starts[1:], len(data))
        keys, first, piece = np.unique(_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.slots) + len(keys) > max(REMEMBERED, 2 * len(keys)):
            self._forget()
        slot = self._slots(keys, data, starts[first], ends[first])[piece]
        lengths = self.starts[slot + 1] - self.starts[slot]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return gather(self.ids, self.starts[slot], lengths), total[np.searchsorted(starts, bounds)]

    def _slots(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the ids of each piece are remembered; ``keys`` ascend."""
        at = np.searchsorted(self.keys, keys)
        known = (at < len(self.keys)) & (np.append(self.keys, np.uint64(0))[at] == keys)
        slots = np.append(self.slots, np.int32(0))[at]
        new = np.flatnonzero(~known)
        if len(new):
            used = self.starts[-1]
            slots[new] = np.arange(len(self.slots), len(self.slots) + len(new))
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.slots = np.insert(self.slots, at[new], slots[new])
            ids, ends_of = self._encode_new(data, starts[new], ends[new])
            while len(self.ids) < used + len(ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[used : used + len(ids)] = ids
            self.starts = np.concatenate([self.starts, used + ends_of])
        return slots

    def _encode_new(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces in turn, and where each piece's ids end.

        Pieces that would be cut apart again are put together, so one call encodes many.
        """
        lengths = ends - starts
        text = gather(data, starts, lengths)
        at = np.concatenate([[0], np.cumsum(lengths)])
        # Where two pieces would run into each other, a new text begins.
        cut = np.isin(at[:-1], self._cuts(text, at[[0, -1]]), assume_unique=True)
        heads = np.append(at[:-1][~cut | (np.arange(len(starts)) % 1000 == 0)], at[-1]).tolist()
        raw = text.tobytes()
        texts = [raw[s:e].decode() for s, e in zip(heads, heads[1:], strict=False)]
        encoded = [np.zeros(0, np.uint32)]
        for i in range(0, len(texts), ENCODED):
            encoded += [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts[i : i + ENCODED], add_special_tokens=False)]
        ids = np.concatenate(encoded)
        return ids, np.searchsorted(np.cumsum(self.widths[ids]), at[1:], side="left") + 1


_encoders: dict[tuple[str, bool], PieceEncoder] = {}


def encoder(path: str, plain_text: bool = False) -> PieceEncoder:
    """The worker's encoder for a tokenizer file; loaded once."""
    if (path, plain_text) not in _encoders:
        _encoders[path, plain_text] = PieceEncoder(path, plain_text)
    return _encoders[path, plain_text]
