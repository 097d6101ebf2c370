"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1.  The vector of three letters in
a row is the product of their vectors, each rotated by its place; a document
is the sum of its n-gram vectors and a language the sum of its documents.  The
nearest language by cosine wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.staging import schema_with, with_columns

GRAM = 3
WIDTH = 512
UNKNOWN = "und"
#: N-gram vectors that a task keeps before it starts again: 64 MB.
KEPT_GRAMS = 1 << 17
BLANK = 32


class Profiler:
    """Makes vectors of texts; those of n-grams are made once and kept."""

    def __init__(self) -> None:
        self.letters: dict[int, np.ndarray] = {}
        self.known = np.array([chr(i).isalpha() for i in range(0x3000)])
        self.codes = np.zeros(0, np.int64)
        self.grams = np.zeros((0, WIDTH), np.int8)

    def letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            self.letters[code] = 2 * np.random.default_rng([7, code]).integers(0, 2, WIDTH, np.int8) - 1
        return self.letters[code]

    def gram(self, code: int) -> np.ndarray:
        out = np.ones(WIDTH, np.int8)
        for place in range(GRAM):
            out *= np.roll(self.letter(code >> 21 * place & 0x1FFFFF), place)
        return out

    def rows(self, codes: np.ndarray) -> np.ndarray:
        """The vectors of sorted n-grams, which are made where they are missing."""
        new = codes[~np.isin(codes, self.codes, assume_unique=True)]
        if len(new):
            if len(self.codes) + len(new) > KEPT_GRAMS:
                self.codes, self.grams, new = self.codes[:0], self.grams[:0], codes
            at = np.searchsorted(self.codes, new)
            self.grams = np.insert(self.grams, at, np.stack([self.gram(c) for c in new.tolist()]), axis=0)
            self.codes = np.insert(self.codes, at, new)
        return self.grams[np.searchsorted(self.codes, codes)]

    def of(self, text: str | None) -> np.ndarray | None:
        """Unit vector of a text; None if it has no letter."""
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        letters = self.known[np.minimum(codes, len(self.known) - 1)]
        for i in np.flatnonzero(codes >= len(self.known)).tolist():
            letters[i] = chr(codes[i]).isalpha()
        if not letters.any():
            return None
        codes = np.concatenate([[BLANK], np.where(letters, codes, BLANK), [BLANK]])
        codes = codes[np.concatenate([[True], (codes[1:] != BLANK) | (codes[:-1] != BLANK)])]
        grams, counts = np.unique(codes[2:] << 42 | codes[1:-1] << 21 | codes[:-2], return_counts=True)
        out = np.zeros(WIDTH, np.float32)
        for i in range(0, len(grams), 4096):
            out += counts[i : i + 4096].astype(np.float32) @ self.rows(grams[i : i + 4096]).astype(np.float32)
        return out / max(float(np.linalg.norm(out)), 1e-9)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    profiler, sums = Profiler(), {}
    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist(), strict=True):
            vector = profiler.of(text.as_py())
            if vector is not None:
                sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
    yield pa.RecordBatch.from_pydict(
        {"lang": pa.array(list(sums), pa.string()), "part": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))}
    )


def language_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Unit vector of each language in ``labelled`` (text, lang), over all its documents.

    Rows without a language or without a letter teach nothing.  What reaches
    the driver is one vector for each language.
    """
    parts = labelled.where(F.col("lang").isNotNull()).select("text", "lang").mapInArrow(_sums, "lang string, part array<double>")
    sums = (
        parts.select("lang", F.posexplode("part").alias("place", "x"))
        .groupBy("lang", "place")
        .agg(F.sum("x").alias("x"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("place", "x"))).getField("x").alias("x"))
    )
    return {r["lang"]: np.array(r["x"]) / max(float(np.linalg.norm(r["x"])), 1e-9) for r in sums.collect()}


def identify_language(documents: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Add lang_pred and score, the cosine with that language's profile cut to 0 to 1.

    A text that is null or has no letter gets ``und`` and 0, as does every text
    when there are no profiles.  Of equally near languages the first by name
    wins.  Other columns stay; ``lang_pred`` and ``score`` are replaced if they
    are there already.
    """
    names = sorted(profiles)
    matrix = np.array([profiles[n] for n in names], np.float32).reshape(len(names), WIDTH)
    documents = documents.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler()
        for batch in batches:
            found, scores = [], []
            for text in batch.column("text"):
                vector = profiler.of(text.as_py()) if names else None
                near = matrix @ vector if vector is not None else None
                found.append(UNKNOWN if near is None else names[int(near.argmax())])
                scores.append(0.0 if near is None else float(min(1.0, max(0.0, near.max()))))
            yield with_columns(batch, lang_pred=pa.array(found, pa.string()), score=pa.array(scores, pa.float64()))

    return documents.mapInArrow(predict, schema_with(documents, lang_pred="string", score="double"))
