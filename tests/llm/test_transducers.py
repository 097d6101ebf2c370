"""Each part of the toxicity grammar alone, and all of them composed; the clauses are made up for the tests."""

from __future__ import annotations

import itertools

import pytest

from cabflow.llm.toxicity import AIMED, NEGATED, READINGS, REPORTED, SYMBOLS, THREATENED, Grammar, Reader, clause_grammar
from cabflow.llm.transducers import Transducer, composed


def written(part: Transducer, clause: str) -> str:
    return " ".join(out or "-" for out, _ in part.written("" if s == "-" else s for s in clause.split()))


@pytest.mark.parametrize(
    ("part", "clause", "out"),
    [
        (REPORTED, "insult report - - insult insult", "insult report - - reported insult"),
        (REPORTED, "report report - - insult", "report report - - reported"),
        (NEGATED, "negation insult target - insult", "negation denied spared - insult"),
        (AIMED, "insult target - insult", "plain target - aimed"),
        (AIMED, "spared insult denied", "spared aimed denied"),
        (THREATENED, "target threat - target spared", "- - - threat denied"),
    ],
)
def test_parts(part, clause, out):
    assert written(part, clause) == out


def plain_readings(clause: tuple[str, ...]) -> list[str]:
    """Readings by looking back from each word."""
    out = []
    for at, symbol in enumerate(clause):
        near, before = clause[max(0, at - 3) : at], clause[:at]
        if symbol == "insult":
            out.append("reported" if "report" in near else "denied" if "negation" in near else "aimed" if "target" in before else "plain")
        elif symbol == "target" and "threat" in before:
            out.append("denied" if "negation" in near else "threat")
    return out


def test_composed_grammar_reads_every_short_clause():
    weights = {name: float(i) for i, name in enumerate(READINGS)}
    grammar = clause_grammar(weights)
    for clause in itertools.product(SYMBOLS, repeat=5):
        read = [(name, weight) for name, weight in grammar.written(clause) if name in READINGS]
        assert read == [(name, weights[name]) for name in plain_readings(clause)], clause


def test_composition_adds_weights():
    one = Transducer({(0, "a"): (1, "b", 1.0), (1, "a"): (0, "a", 2.0)}, (0, 1))
    two = Transducer({(0, "b"): (0, "c", 10.0)})
    assert list(composed(one, two, "a").written("aaa")) == [("c", 11.0), ("a", 2.0), ("c", 11.0)]


def test_reader_weighs_words_within_their_clause():
    reader = Reader(Grammar({"fool ": 3.0}, {"aimed": 1.0, "denied": -2.0}, -5.0))
    assert reader.found("You fool. He is not a fool! fool") == [("aimed", 4.0), ("denied", 1.0), ("plain", 3.0)]
    assert reader.found(None) == reader.found("") == reader.found("foolish " * 10_000) == []
