"""SentencePiece encoding and decoding with a unigram model.

The pieces lie in a double-array trie: the child of node ``s`` by byte ``c``
is ``base[s] + c`` if ``check`` there names ``s``.  All new words of a batch
walk the trie together, one numpy step for a byte of each, and so does the
Viterbi pass over their positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cabflow.llm.staging import schema_with, with_columns
from cabflow.llm.vocabulary import Vocabulary, parts
from cabflow.llm.words import ranges

#: Words whose tokens a task keeps before it starts again, and texts encoded at once.
KEPT_WORDS, TEXTS_AT_ONCE = 1 << 19, 500


class Trie:
    """Double array over the UTF-8 bytes of the pieces, with the score and id of the piece that ends at a node."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        children: list[dict[int, int]] = [{}]
        ends: dict[int, tuple[float, int]] = {}
        for piece, score, i in vocabulary.pieces:
            node = 0
            for byte in piece.encode():
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = (score, i)
        size = 2 * len(children) + 512
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.score, self.id = np.zeros(size, np.float64), np.full(size, -1, np.int32)
        self.unknown, self.byte_ids = vocabulary.unknown, np.array(vocabulary.byte_ids, np.int32)
        self.check[0] = 0
        places, first, used = {0: 0}, 1, bytearray(size)
        used[0] = 1
        for node, below in enumerate(children):
            if not below:
                continue
            lowest, bytes_ = min(below), list(below)
            at = used.index(0, first)
            first = at
            while at < lowest or any(used[at - lowest + b] for b in bytes_):
                at = used.index(0, at + 1)
            base = at - lowest
            self.base[places[node]] = base
            for byte, child in below.items():
                places[child] = base + byte
                used[base + byte] = 1
                self.check[base + byte] = places[node]
        for node, (score, i) in ends.items():
            self.score[places[node]], self.id[places[node]] = score, i

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words after one another, and how many each has."""
        lengths = np.array([len(w) for w in words], np.int64)
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(words) + bytes(4), np.uint8).astype(np.int32)
        starts = (np.cumsum(lengths) - lengths)[order] + np.arange(len(words))[order]
        lengths = lengths[order]
        # One more position for each word than it has bytes: its end.
        text = np.zeros(len(data) + len(words), np.int32)
        text[np.delete(np.arange(len(data) - 4 + len(words)), np.sort(starts + lengths))] = data[:-4]
        best = np.full(len(text), -np.inf)
        best[starts] = 0
        back, token = np.zeros(len(text), np.int32), np.full(len(text), -1, np.int32)
        whole = (text & 0xC0) != 0x80
        for i in range(int(lengths[0]) if len(words) else 0):
            active = int(np.searchsorted(-lengths, -i, "left"))
            at = starts[:active] + i
            at_end = starts[:active] + lengths[:active]
            keep = whole[at]
            at, at_end = at[keep], at_end[keep]
            width = 1 + (text[at] >= 0xC0).astype(np.int32) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
            here, node, where, end, single = best[at], np.zeros(len(at), np.int32), np.arange(len(at)), at, np.zeros(len(at), bool)
            step = 0
            while len(where):
                step += 1
                child = self.base[node] + text[end]
                ok = (self.check[child] == node) & (end < at_end[where]) & ((child != 0) | (node != 0))
                where, node, end = where[ok], child[ok], end[ok] + 1
                ids = self.id[node]
                full = ids >= 0
                w, e, s = where[full], end[full], here[where[full]] + self.score[node[full]]
                better = s > best[e]
                best[e[better]], back[e[better]], token[e[better]] = s[better], at[w[better]], ids[full][better]
                single[w[width[w] == step]] = True
            rest = np.flatnonzero(~single)
            e, s = at[rest] + width[rest], here[rest] + self.unknown
            better = s > best[e]
            best[e[better]], back[e[better]], token[e[better]] = s[better], at[rest[better]], -1
        found_word, found_token = [], []
        word, at = np.arange(len(words)), starts + lengths
        word, at = word[lengths > 0], at[lengths > 0]
        while len(word):
            known, previous = token[at] >= 0, back[at]
            found_word.append(word[known])
            found_token.append(token[at[known]])
            cut, low, high = word[~known], previous[~known], at[~known]
            for k in range(4):  # the bytes of an unknown character, last first
                some = high - 1 - k >= low
                if not some.any():
                    break
                found_word.append(cut[some])
                found_token.append(self.byte_ids[text[high[some] - 1 - k]])
            go = previous > starts[word]
            word, at = word[go], previous[go]
        words_, tokens = (np.concatenate(x or [np.zeros(0, np.int32)])[::-1] for x in (found_word, found_token))
        original = order[words_]
        return tokens[np.argsort(original, kind="stable")].astype(np.int32), np.bincount(original, minlength=len(words))


class Encoder:
    """Encodes texts; the tokens of a word are worked out once and kept."""

    def __init__(self, trie: Trie) -> None:
        self.trie = trie
        self.reset()

    def reset(self) -> None:
        self.known: dict[str, int] = {}
        self.starts, self.lengths, self.tokens = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts after one another, and how many each has."""
        if len(self.known) > KEPT_WORDS:
            self.reset()
        split = [parts(t) for t in texts]
        new = [w for w in dict.fromkeys(w for words in split for w in words) if w not in self.known]
        tokens, lengths = self.trie.encode([w.encode("utf-8", "replace") for w in new])
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.tokens) + np.cumsum(lengths) - lengths])
        self.lengths, self.tokens = np.concatenate([self.lengths, lengths]), np.concatenate([self.tokens, tokens])
        at = np.array([self.known[w] for words in split for w in words], np.int64)
        each = self.lengths[at]
        sums = np.concatenate([[0], np.cumsum(each)])
        ends = np.cumsum([len(words) for words in split])
        return self.tokens[ranges(self.starts[at], each)], np.diff(sums[ends], prepend=0)


def encode_pieces(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``pieces``, the token ids of each whole text; a null or empty text has none.  Other columns stay."""
    documents = documents.drop("pieces")
    trie = Trie(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(trie)
        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(first, TEXTS_AT_ONCE)
                tokens, lengths = encoder(some.column("text").to_pylist())
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                yield with_columns(some, pieces=pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens)))

    return documents.mapInArrow(encode, schema_with(documents, pieces="array<int>"))


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text of ``pieces`` without the blank put in front (no pieces: empty).

    Whitespace markers become blanks and byte pieces their bytes; bytes that
    are no UTF-8 become the replacement character.  Ids outside the vocabulary
    stand for nothing.  Other columns stay.
    """
    encoded = encoded.drop("decoded")
    bytes_ = [b""] * vocabulary.size
    for piece, _, i in vocabulary.pieces:
        bytes_[i] = piece.encode()
    for byte, i in enumerate(vocabulary.byte_ids):
        bytes_[i] = bytes([byte])
    data, lengths = np.frombuffer(b"".join(bytes_), np.uint8), np.array([len(b) for b in bytes_])
    starts = np.cumsum(lengths) - lengths

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for ids in batch.column("pieces"):
                ids = np.asarray(ids.values.fill_null(-1)) if ids.is_valid else np.zeros(0, np.int32)
                ids = ids[(ids >= 0) & (ids < len(lengths))]
                texts.append(data[ranges(starts[ids], lengths[ids])].tobytes().decode("utf-8", "replace").removeprefix(" "))
            yield with_columns(batch, decoded=pa.array(texts, pa.string()))

    return encoded.mapInArrow(decode, schema_with(encoded, decoded="string"))
