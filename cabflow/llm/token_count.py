"""Token counts without tokens: a Viterbi pass that keeps scores and counts only.

An Aho-Corasick automaton lists the vocabulary's pieces in a word by their
ends.  For each end the pass keeps the best score and how many tokens reach it.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from cabflow.llm.staging import schema_with, with_columns
from cabflow.llm.vocabulary import Vocabulary, parts

#: Words whose counts a task keeps before it starts again, and the longest of them.
KEPT_WORDS, KEPT_LENGTH = 1 << 19, 64


class Counts(dict):
    """Token count of each part of a text, worked out when it is first asked for."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.unknown, self.pieces = vocabulary.unknown, ahocorasick.Automaton()
        for piece, score, _ in vocabulary.pieces:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()

    def __missing__(self, part: str) -> int:
        n = self.count(part)
        if len(part) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[part] = n
        return n

    def count(self, part: str) -> int:
        """Tokens of the best segmentation.  Of equal scores the one whose last piece is longest wins.

        A character without a piece of its own may also be cut into its bytes.
        """
        matches: list[list[tuple[int, float]]] = [[] for _ in part]
        for end, match in self.pieces.iter(part):
            matches[end].append(match)
        scores, counts = [0.0], [0]
        for end, found in enumerate(matches):
            best, n = None, 0
            for length, score in found:  # the longest comes first
                score += scores[end + 1 - length]
                if best is None or score > best:
                    best, n = score, counts[end + 1 - length] + 1
            if not found or found[-1][0] > 1:
                score = scores[end] + self.unknown
                if best is None or score > best:
                    best, n = score, counts[end] + len(part[end].encode("utf-8", "replace"))
            scores.append(best)
            counts.append(n)
        return counts[-1]


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the tokens of each whole text (null or empty: 0); other columns stay."""
    documents = documents.drop("n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counts(vocabulary)
        for batch in batches:
            totals = [sum(map(counts.__getitem__, parts(t.as_py()))) for t in batch.column("text")]
            yield with_columns(batch, n_tokens=pa.array(totals, pa.int64()))

    return documents.mapInArrow(count, schema_with(documents, n_tokens="long"))
