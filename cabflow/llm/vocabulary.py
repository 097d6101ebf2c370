"""Pieces and scores of a SentencePiece model, and the parts of a text that are encoded on their own."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import sentencepiece

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Blanks with the word after them, blanks at an end, or one line feed.  No piece crosses these borders.
PART = re.compile(r" *[^ \n]+| +|\n")


@dataclass(frozen=True)
class Vocabulary:
    """``pieces``: text (blanks as blanks), score and id of every normal piece; ``byte_ids``: ids of the 256 byte pieces."""

    pieces: list[tuple[str, float, int]]
    byte_ids: list[int]
    size: int

    @property
    def unknown(self) -> float:
        return min(score for _, score, _ in self.pieces) - UNKNOWN_PENALTY


def read_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Read a model with byte pieces; by default the one in the folder that TOKENIZER_DIR names."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    ids = range(model.vocab_size())
    bytes_ = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
    if len(bytes_) != 256:
        raise ValueError("the model has no byte pieces")
    special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
    pieces = [(model.id_to_piece(i).replace(MARK, " "), model.get_score(i), i) for i in ids if not special(i)]
    crossing = [p for p, _, _ in pieces if PART.fullmatch(p) is None]
    if crossing:
        raise ValueError(f"pieces cross the borders of words: {crossing[:3]}")
    return Vocabulary(pieces, [bytes_[b] for b in range(256)], len(ids))


def parts(text: str | None) -> list[str]:
    """Parts of a text behind the blank that encoding puts in front (null or empty: none)."""
    return PART.findall(" " + text.replace(MARK, " ")) if text else []
