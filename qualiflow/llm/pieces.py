"""Exact tokenisation of whole texts with a piece model of the sentencepiece library.

Such a model writes blanks as part of the piece that follows them. Where no piece goes on
over a blank after something else, a text can be cut there, and each different cut piece
needs encoding only once.
"""

from __future__ import annotations

import os

import numpy as np

from .textarrays import gather
from .tokens import PieceEncoder

BLANK_SIGN = "▁"


class SentencePieceEncoder(PieceEncoder):
    """Piece ids of many texts that each begin with the blank that the model puts before a text.

    A cut piece whose pieces' bytes are not those of the text gets the id of the unknown piece.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        texts = [self.model.id_to_piece(i) for i in ids]
        if any(BLANK_SIGN in t.lstrip(BLANK_SIGN) for t in texts):
            raise ValueError("a piece of this model goes on over a blank")
        self.bytes = [bytes([int(t[3:5], 16)]) if self.model.is_byte(i) else t.replace(BLANK_SIGN, " ").encode() for i, t in zip(ids, texts)]
        self.widths = np.array([len(b) for b in self.bytes], np.int64)
        self.unknown, self.blank = self.model.unk_id(), self.model.piece_to_id(BLANK_SIGN)
        self._forget()

    @staticmethod
    def _cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where cut pieces begin: at each text's start, and at a blank after anything else."""
        cut = data == 0x20
        cut[1:] &= ~(data[:-1] == 0x20)
        cut[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        return np.flatnonzero(cut)

    def _encode_new(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = ends - starts
        raw, at = gather(data, starts, lengths).tobytes(), np.concatenate([[0], np.cumsum(lengths)]).tolist()
        texts = [raw[s:e] for s, e in zip(at, at[1:], strict=False)]
        out = []
        for text, ids in zip(texts, self.model.encode([t[1:].decode() for t in texts], num_threads=1), strict=True):
            ids = ids or [self.blank]  # a blank alone
            out.append(ids if b"".join([self.bytes[i] for i in ids]) == text else [self.unknown])
        return np.fromiter((i for ids in out for i in ids), np.uint32), np.cumsum([len(ids) for ids in out])


_encoders: dict[str, SentencePieceEncoder] = {}


def piece_encoder(path: str) -> SentencePieceEncoder:
    """The worker's encoder for a model file; loaded once."""
    if path not in _encoders:
        _encoders[path] = SentencePieceEncoder(os.fspath(path))
    return _encoders[path]
