"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexicon turns words into symbols: insults (learnt from labelled rows, as
whole words or stems), threats, targets, negations and reporting verbs.  Four
small transducers rewrite the symbols of a clause: reported speech, negation,
target and threat.  A fifth weighs the readings that come out, such as "aimed at
somebody" or "denied".  They are composed into one table, and the strongest
reading scores the text.  A word counts in its clause, never alone.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.staging import schema_with, staged, with_columns
from cabflow.llm.transducers import Transducer, composed, once_seen, within_reach

THREATS = "kill hurt destroy beat stab shoot burn strangle töten schlagen verletzen tuer frapper détruire matar golpear destruir".split()
TARGETS = "you your he she they him her them this that these those du dich sie ihr tu toi vous il elle ils usted tú él ella ellos".split()
NEGATIONS = "not no never isn't aren't wasn't don't nicht kein keine nie pas jamais ne nunca ni".split()
REPORTS = "said says called wrote quoted reported claimed sagte schrieb dit écrit dijo escribió".split()

#: Readings of a matched clause, weakest first; each has a weight learnt from labelled rows.
READINGS = ("threat", "reported", "denied", "plain", "aimed")
#: Words between a negation or a report and what it governs, at most.
REACH = 3
STEMS = (4, 5, 6, 7)
CLASSES = {"threat": frozenset(THREATS), "target": frozenset(TARGETS), "negation": frozenset(NEGATIONS), "report": frozenset(REPORTS)}
#: What the lexicon writes; other words are blank.
SYMBOLS = ("", "insult", *CLASSES)

#: An insult soon after a reporting verb is somebody else's.
REPORTED = within_reach("report", REACH, {"insult": "reported"})
#: An insult soon after a negation is denied, and a target there is spared.
NEGATED = within_reach("negation", REACH, {"insult": "denied", "target": "spared"})
#: Any other insult is aimed at somebody if its clause has named a target.
AIMED = once_seen({"target": "target", "spared": "spared"}, {"insult": "plain"}, {"insult": "aimed"})
#: A threat takes effect on the targets behind it, unless they are spared.
THREATENED = once_seen({"threat": ""}, {"target": "", "spared": ""}, {"target": "threat", "spared": "denied"})


def clause_grammar(readings: dict[str, float]) -> Transducer:
    """All parts of the grammar in one table, with the weights of readings on its arcs."""
    whole = REPORTED
    for part in (NEGATED, AIMED, THREATENED, Transducer({(0, name): (0, name, weight) for name, weight in readings.items()})):
        whole = composed(whole, part, SYMBOLS)
    return whole


CLAUSE = re.compile(r"[.!?;:\n]+")
EDGE = re.compile(r"^[\W_]+|[\W_]+$")
WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Grammar:
    """Weights of insults (a word ends in a blank, a stem does not) and of readings; ``prior`` is the log-odds of any text."""

    terms: dict[str, float]
    readings: dict[str, float]
    prior: float

    def symbol(self, word: str) -> tuple[str, float]:
        """What the lexicon writes for a lower-case word: its class and weight."""
        word = EDGE.sub("", word)
        weights = [self.terms[t] for t in _forms(word) if t in self.terms]
        if weights:
            return "insult", max(weights)
        for name, words in CLASSES.items():
            if word in words:
                return name, 0.0
        return "", 0.0

    def score(self, found: list[tuple[str, float]]) -> float:
        """Probability from the strongest reading; half the weight of each of the next two adds to it."""
        weights = sorted((w for _, w in found), reverse=True)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.prior + sum(weights[:1]) + sum(w / 2 for w in weights[1:3] if w > 0)))))


class Reader:
    """Reads texts with a grammar; only clauses that may hold an insult or a threat are parsed."""

    def __init__(self, grammar: Grammar) -> None:
        self.grammar, self.clauses, self.spotted = grammar, clause_grammar(grammar.readings), ahocorasick.Automaton()
        for term in {t.strip() for t in grammar.terms} | set(THREATS):
            self.spotted.add_word(term, True)
        self.spotted.make_automaton()

    def found(self, text: str | None) -> list[tuple[str, float]]:
        """Readings of all clauses with their weights."""
        lower, out = (text or "").lower(), []
        if next(self.spotted.iter(lower), None) is not None:
            for clause in CLAUSE.split(lower):
                if next(self.spotted.iter(clause), None) is not None:
                    symbols, weights = zip(*map(self.grammar.symbol, clause.split()), strict=True)
                    read = zip(self.clauses.written(symbols), weights, strict=True)
                    out += [(name, weight + own) for (name, weight), own in read if name in READINGS]
        return out


def _forms(word: str) -> list[str]:
    """A word and its stems, as terms of a grammar."""
    return [word + " ", *(word[:n] for n in STEMS if len(word) >= n)]


def _longest(terms: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Drop each stem that tells hardly more than one of its longer forms."""
    told = {}
    for term, (bad, _) in terms.items():
        for n in STEMS:
            if n < len(term):
                told[term[:n]] = max(told.get(term[:n], 0), bad)
    return {t: w for t, (bad, w) in terms.items() if bad > 1.2 * told.get(t, 0)}


def learn_grammar(
    documents: DataFrame, labels: DataFrame, most_rows: int = 4000, most_terms: int = 2000, least_contexts: int = 4, evidence: float = 24.0
) -> Grammar:
    """Learn insults and the weights of readings from ``documents`` (doc_id, text) with ``labels`` (doc_id, toxic).

    Uses at most ``most_rows`` labelled rows, a quarter of them toxic if there
    are as many, picked by a hash of the id, and keeps at most ``most_terms``
    insults, those with the largest weights.  A word or stem is an insult if
    it follows at least ``least_contexts`` different words in toxic texts, so
    that copies of one text count once, and if the labels differ with a
    likelihood ratio of ``evidence`` or more.  Without labels of both kinds
    the grammar knows no insult and every text scores low.
    """
    ids = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = ids.where("toxic = 1").limit(most_rows // 4).union(ids.where("toxic = 0").limit(most_rows - most_rows // 4)).distinct()
    sample = staged(documents.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id"), "labelled")
    totals = dict(sample.groupBy("toxic").count().collect())
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return Grammar({}, {}, -5.0)

    def heard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                words = WORD.findall(text.as_py().lower())
                pairs = list({(form, before) for before, word in zip(["", *words], words, strict=False) for form in _forms(word)})
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": pa.repeat(doc_id, len(pairs)), "term": [t for t, _ in pairs], "before": [b for _, b in pairs]}
                )

    contexts = (
        sample.where("toxic = 1").mapInArrow(heard, f"doc_id {sample.schema['doc_id'].dataType.simpleString()}, term string, before string")
        .groupBy("term")
        .agg(F.approx_count_distinct("before").alias("contexts"), F.approx_count_distinct("doc_id").alias("docs"))
        .where(F.col("contexts") >= least_contexts)
        .select("term", F.least("contexts", "docs", F.lit(bad)).alias("bad"))
        .orderBy(F.desc("bad"), "term")
        .limit(20 * most_terms)
    )
    candidates = dict(contexts.collect())

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                forms = {f for word in set(WORD.findall(text.lower())) for f in _forms(word)}
                counts.update(forms & candidates.keys())
        yield pa.RecordBatch.from_pydict({"term": pa.array(list(counts), pa.string()), "docs": pa.array(list(counts.values()), pa.int64())})

    fine = dict(sample.where("toxic = 0").mapInArrow(clean, "term string, docs long").groupBy("term").agg(F.sum("docs")).collect())
    insults = {}
    for term, b in candidates.items():
        g = fine.get(term, 0)
        rate = (b + g) / (bad + good)
        ratio = 2 * (b * math.log(b / (bad * rate)) + (g * math.log(g / (good * rate)) if g else 0))
        weight = math.log((b + 0.5) / (bad + 1)) - math.log((g + 0.5) / (good + 1))
        if ratio >= evidence and weight > 2:
            insults[term] = (b, weight)
    insults = dict(sorted(_longest(insults).items(), key=lambda x: (-x[1], x[0]))[:most_terms])
    prior = math.log((bad + 1) / (good + 1))
    draft = Grammar(insults, {}, prior)

    def readings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(draft)
        for batch in batches:
            best = [max((READINGS.index(k) for k, _ in reader.found(t.as_py())), default=None) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(best, pa.int32()), batch.column("toxic")], ["reading", "toxic"])

    seen = sample.select("text", "toxic").mapInArrow(readings, "reading int, toxic int").groupBy("reading").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")
    )
    counts = {r["reading"]: (r["bad"], r["good"]) for r in seen.collect()}
    weights = {name: math.log((counts.get(i, (0, 0))[0] + 1) / (counts.get(i, (0, 0))[1] + 1)) for i, name in enumerate(READINGS)}
    return Grammar(insults, weights, prior)


def score_toxicity(documents: DataFrame, grammar: Grammar) -> DataFrame:
    """Add ``score``, the probability that a text is toxic; a null or empty text scores as one without any match.

    Whole texts are read, however long, and repeated rows score alike.
    Other columns stay; a column ``score`` is replaced.
    """
    documents = documents.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(grammar)
        for batch in batches:
            scores = [grammar.score(reader.found(t.as_py())) for t in batch.column("text")]
            yield with_columns(batch, score=pa.array(scores, pa.float64()))

    return documents.mapInArrow(score, schema_with(documents, score="double"))
