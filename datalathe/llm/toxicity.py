"""Toxic language as a weighted grammar over clauses.

Small transducers are composed into one machine. The first names the words of a
clause: insult, threat, target, negation or reported speech. The others rewrite
these names: a negated insult, a reported one, one aimed at somebody. What a
clause comes out as decides its weight, not the words alone.

Insults and all weights are learned from labelled texts. Insults are learned as
word beginnings, so inflected and compound forms count too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datalathe.llm.stored import stored

TRAINING_ROWS = 16_000
THRESHOLD = 0.3

_CLAUSE = re.compile(r"[.!?;:\n]+")
_WORD = re.compile(r"[^\W\d_]+")
_SHORTEST, _LONGEST = 4, 7

#: Words of the closed classes, in English, German, French and Spanish.
THREATS = frozenset("kill hurt destroy shoot stab strangle töten umbringen tuer frapper matar golpear".split())
TARGETS = frozenset("you your he him she her they them du dich ihr euch tu toi vous te usted ustedes".split())
NEGATIONS = frozenset("not never no nor without nicht kein keine nie pas jamais sans nunca sin".split())
REPORTS = frozenset("said says wrote called quoted sagte schrieb nannte dit écrit dijo escribió llamó".split())


@dataclass(frozen=True)
class Transducer:
    """``arcs`` maps (state, input) to (next state, output); other input passes
    unchanged, to the state in ``fall`` or else the same state."""

    arcs: dict[tuple[int, str], tuple[int, str]]
    fall: dict[int, int] = field(default_factory=dict)

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.arcs.get((state, symbol), (self.fall.get(state, state), symbol))


def compose(machines: list[Transducer], alphabet: list[str]) -> dict:
    """One table (states, input) -> (next states, output) in which each machine
    reads what the one before it writes."""
    start = (0,) * len(machines)
    table, waiting = {}, [start]
    while waiting:
        states = waiting.pop()
        for symbol in alphabet:
            out, after = symbol, []
            for machine, state in zip(machines, states, strict=True):
                state, out = machine.step(state, out)
                after.append(state)
            if (states, symbol) not in table:
                table[states, symbol] = (tuple(after), out)
                waiting.append(tuple(after))
    return table


_ATTACKS = ("insult", "threat")
#: A negation covers the next three words.
_NEGATED = Transducer({(s, "negation"): (1, "other") for s in range(4)}
                      | {(s, a): (0, f"negated {a}") for s in (1, 2, 3) for a in _ATTACKS}, {1: 2, 2: 3, 3: 0})
#: Reported speech lasts to the end of the clause.
_REPORTED = Transducer({(s, "report"): (1, "other") for s in (0, 1)} | {(1, a): (1, f"reported {a}") for a in _ATTACKS})
#: After a target, an attack is aimed.
_AIMED = Transducer({(s, "target"): (1, "other") for s in (0, 1)} | {(1, a): (1, f"aimed {a}") for a in _ATTACKS})
GRAMMAR = compose([_NEGATED, _REPORTED, _AIMED], ["insult", "threat", "target", "negation", "report", "other"])

#: Odds of a toxic text for each kind of clause before any label is seen.
PRIOR = {"aimed insult": 0.95, "insult": 0.8, "aimed threat": 0.9, "threat": 0.15, "reported insult": 0.4,
         "negated insult": 0.3, "reported threat": 0.1, "negated threat": 0.05}
_PRIOR_ROWS = 4
#: Fewest toxic texts that make a word beginning an insult.
_FEWEST = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Insult beginnings, the chance that a clause of each kind makes a text
    toxic, and the chance for a text without such clauses."""

    insults: frozenset[str]
    clauses: dict[str, float]
    otherwise: float

    def score(self, text: str | None) -> float:
        clean = 1.0 - self.otherwise
        for kind, n in matched_clauses(text, self.insults).items():
            clean *= (1.0 - self.clauses[kind]) ** n
        return 1.0 - clean


def _beginnings(word: str) -> list[str]:
    return [word[:n] for n in range(_SHORTEST, min(len(word), _LONGEST) + 1)]


def matched_clauses(text: str | None, insults: frozenset[str]) -> Counter:
    """How many clauses of ``text`` carry each kind of attack; a clause counts
    once, as its most serious kind."""
    found: Counter = Counter()
    text = (text or "").lower()
    heads = {i[:_SHORTEST] for i in insults} | {t[:_SHORTEST] for t in THREATS}
    if not any(w[:_SHORTEST] in heads for w in set(_WORD.findall(text))):
        return found
    for clause in _CLAUSE.split(text):
        states, worst = (0, 0, 0), None
        for word in _WORD.findall(clause):
            if word in NEGATIONS:
                symbol = "negation"
            elif word in TARGETS:
                symbol = "target"
            elif word in REPORTS:
                symbol = "report"
            elif word in THREATS:
                symbol = "threat"
            elif word[:_SHORTEST] in heads and not insults.isdisjoint(_beginnings(word)):
                symbol = "insult"
            else:
                symbol = "other"
            states, out = GRAMMAR[states, symbol]
            if out in PRIOR and (worst is None or PRIOR[out] > PRIOR[worst]):
                worst = out
        if worst:
            found[worst] += 1
    return found


def _text_beginnings(text: str | None) -> set[str]:
    return {b for w in set(_WORD.findall((text or "").lower())) for b in _beginnings(w)}


def _counted(texts: DataFrame, wanted: frozenset[str] | None, least: int = 1) -> Counter:
    """In how many of ``texts`` each word beginning occurs; only ``wanted`` ones if given."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                here = _text_beginnings(text)
                found.update(here if wanted is None else here & wanted)
        yield pd.DataFrame(found.items(), columns=["beginning", "n"])

    counts = texts.select("text").mapInPandas(count, "beginning string, n long").groupBy("beginning").agg(F.sum("n").alias("n"))
    return Counter({r.beginning: r.n for r in counts.where(F.col("n") >= least).collect()})


def learn_insults(sample: DataFrame) -> frozenset[str]:
    """Word beginnings that tell the toxic texts of ``sample`` from others.

    Takes the beginning found in most toxic texts that none taken before
    explains, as long as it occurs in hardly any other text. Copies of one text
    therefore cannot add all its words. Only counts and the few beginnings that
    qualify leave the tasks.
    """
    bad = sample.where("toxic = 1").select("text").distinct()
    count = _counted(bad, None, _FEWEST)
    clean = _counted(sample.where("toxic = 0"), frozenset(count))
    candidates = frozenset(b for b, n in count.items() if 20 * clean[b] <= n)

    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"beginnings": [sorted(_text_beginnings(t) & candidates) for t in batch["text"]]})

    held_by = bad.mapInPandas(held, "beginnings array<string>").groupBy("beginnings").agg(F.count("*").alias("n"))
    left = [(set(r.beginnings), r.n) for r in held_by.collect()]
    taken: set[str] = set()
    while True:
        count = Counter()
        for beginnings, n in left:
            count.update(dict.fromkeys(beginnings, n))
        best = max(count, key=lambda b: (count[b], -len(b), b), default=None)
        if best is None or count[best] < _FEWEST:
            return frozenset(taken)
        taken.add(best)
        left = [(beginnings, n) for beginnings, n in left if best not in beginnings]


def fit_toxicity(labelled: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from ``labelled`` (text, toxic 0/1), at most about ``rows`` of its
    rows, picked by a hash of the text. Rows without a label are passed over;
    without any labels only the closed word classes and prior weights remain."""
    labelled = labelled.select("text", "toxic").where("toxic IN (0, 1)")
    share = min(1.0, rows / max(1, labelled.count()))
    pick = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = stored(labelled.where(pick), "toxicity")
    insults = learn_insults(sample)

    def attacks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kinds = [list(matched_clauses(t, insults)) or ["none"] for t in batch["text"]]
            yield pd.DataFrame({"kind": kinds, "toxic": batch["toxic"]}).explode("kind")

    found = sample.mapInPandas(attacks, "kind string, toxic int").groupBy("kind").agg(
        F.count("*").alias("seen"), F.sum("toxic").alias("bad"))
    seen = {r.kind: (r.seen, r.bad) for r in found.collect()}
    none, none_bad = seen.pop("none", (0, 0))
    clauses = {k: (seen.get(k, (0, 0))[1] + _PRIOR_ROWS * p) / (seen.get(k, (0, 0))[0] + _PRIOR_ROWS) for k, p in PRIOR.items()}
    return ToxicityModel(insults, clauses, (1 + none_bad) / (50 + none))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more likely toxic) of every row
    of ``docs``, from its whole text alone. NULL, empty and blank texts score as
    texts without a matched clause; repeated rows score alike."""
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [model.score(t) for t in batch["text"]]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(scored, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text scores below ``threshold``."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(t) < threshold for t in batch["text"].to_pylist()], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
