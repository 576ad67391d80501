"""Find personal data with patterns and a character-level tagger.

Patterns find the plain forms. A bidirectional LSTM with CRF transitions, trained
in numpy from labelled spans, adds forms that they miss, such as phone numbers
without a country code. It reads overlapping windows; each character takes its
tag from the window in whose middle it lies, so spans run on across windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
TRAINING_TEXTS = 2_000
WINDOW, CORE = 96, 48

_PATTERNS = {"email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
             "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
             "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
             "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")}
_TRIGGERS = "0123456789@"
_TRIGGER = re.compile(f"[{_TRIGGERS}]")
_SIGNS = "@.-+() _:/\n"
_MARGIN = (WINDOW - CORE) // 2
_HIDDEN, _BATCH, _STEPS = 12, 64, 250
#: So many windows are tagged together.
_TOGETHER = 256

Span = tuple[str, int, int]


def _triggered(text: str) -> bool:
    """Whether ``text`` has a digit or an at sign, as every kind does. Most texts have
    none, and looking for one character after another is faster than a pattern."""
    return any(c in text for c in _TRIGGERS)


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _holds(kind: str, value: str) -> bool:
    """Whether a matched text is valid for its kind."""
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in value.split("."))
    digits = _digits(value)
    return {"email": True, "card": 14 <= len(digits) <= 19 and _luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def pattern_spans(text: str) -> list[Span]:
    """The spans that the patterns find, by start, then kind."""
    if not _triggered(text):
        return []
    kinds = [k for k in KINDS if (k != "email" or "@" in text) and (k != "phone" or "+" in text)]
    found = [(k, m.start(), m.end()) for k in kinds for m in _PATTERNS[k].finditer(text) if _holds(k, m.group())]
    return _ordered(found)


def _ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _encode(text: str) -> np.ndarray:
    """Character classes: digit, lower case, upper case, each sign, other, padding."""
    return np.array([0 if "0" <= c <= "9" else 1 if c.islower() else 2 if c.isupper()
                     else 3 + _SIGNS.index(c) if c in _SIGNS else 3 + len(_SIGNS) for c in text], np.int64)


_CLASSES = 5 + len(_SIGNS)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class SpanTagger:
    """A bidirectional LSTM over character classes with a CRF on top."""

    def __init__(self, seed: int = 3) -> None:
        rng, h, k = np.random.default_rng(seed), _HIDDEN, len(KINDS) + 1
        self.weights = {"out": rng.normal(0, 0.2, (2 * h, k)), "bias": np.zeros(k), "move": np.zeros((k, k))}
        for side in "fb":
            self.weights |= {f"{side}x": rng.normal(0, 0.3, (_CLASSES, 4 * h)), f"{side}h": rng.normal(0, 0.3, (h, 4 * h))}

    def _run(self, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        w_x, w_h, h = self.weights[f"{side}x"], self.weights[f"{side}h"], _HIDDEN
        out, cell = np.zeros((len(x), h)), np.zeros((len(x), h))
        outs, kept = np.zeros((*x.shape, h)), []
        for t in range(x.shape[1]):
            gates = w_x[x[:, t]] + out @ w_h
            i, f, o = (_sigmoid(gates[:, n * h:(n + 1) * h] + (n == 1)) for n in range(3))
            g, before, cell_before = np.tanh(gates[:, 3 * h:]), out, cell
            cell = f * cell + i * g
            out = o * np.tanh(cell)
            outs[:, t] = out
            kept.append((i, f, o, g, cell, cell_before, before))
        return outs, kept

    def _back(self, side: str, x: np.ndarray, kept: list, d_outs: np.ndarray, slopes: dict) -> None:
        w_h = self.weights[f"{side}h"]
        d_x, d_h = np.zeros_like(self.weights[f"{side}x"]), np.zeros_like(w_h)
        d_out, d_cell = np.zeros((len(x), _HIDDEN)), np.zeros((len(x), _HIDDEN))
        for t in range(x.shape[1] - 1, -1, -1):
            i, f, o, g, cell, cell_before, before = kept[t]
            d_out = d_out + d_outs[:, t]
            squashed = np.tanh(cell)
            d_cell = d_cell + d_out * o * (1 - squashed ** 2)
            d_gates = np.hstack([d_cell * g * i * (1 - i), d_cell * cell_before * f * (1 - f),
                                 d_out * squashed * o * (1 - o), d_cell * i * (1 - g ** 2)])
            np.add.at(d_x, x[:, t], d_gates)
            d_h += before.T @ d_gates
            d_out, d_cell = d_gates @ w_h.T, d_cell * f
        slopes[f"{side}x"], slopes[f"{side}h"] = d_x, d_h

    def _scores(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, kept_f = self._run("f", x)
        behind, kept_b = self._run("b", x[:, ::-1])
        states = np.concatenate([ahead, behind[:, ::-1]], axis=2)
        return states @ self.weights["out"] + self.weights["bias"], states, kept_f, kept_b

    def slopes(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean loss per window, minus log likelihood, and its gradient."""
        scores, states, kept_f, kept_b = self._scores(x)
        move, n, length = self.weights["move"], len(x), x.shape[1]
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, length):
            ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + move, axis=1)
        for t in range(length - 2, -1, -1):
            behind[:, t] = np.logaddexp.reduce(move + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        one = np.eye(len(move))[tags]
        d_scores = (np.exp(ahead + behind - total[:, None, None]) - one) / n
        pairs = np.exp(ahead[:, :-1, :, None] + move + (scores + behind)[:, 1:, None, :] - total[:, None, None, None])
        d_move = (pairs.sum((0, 1)) - np.einsum("btj,btk->jk", one[:, :-1], one[:, 1:])) / n
        loss = total.mean() - ((scores * one).sum() + move[tags[:, :-1], tags[:, 1:]].sum()) / n
        result = {"out": np.einsum("bth,btk->hk", states, d_scores), "bias": d_scores.sum((0, 1)), "move": d_move}
        d_states = d_scores @ self.weights["out"].T
        self._back("f", x, kept_f, d_states[:, :, :_HIDDEN], result)
        self._back("b", x[:, ::-1], kept_b, d_states[:, ::-1, _HIDDEN:], result)
        return float(loss), result

    def fit(self, x: np.ndarray, tags: np.ndarray, steps: int = _STEPS, seed: int = 4) -> None:
        """Train on windows of character classes and their tags, by Adam."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(x), _BATCH)
            for k, d in self.slopes(x[pick], tags[pick])[1].items():
                d = np.clip(d, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * d
                square[k] = 0.99 * square[k] + 0.01 * d * d
                self.weights[k] -= 0.03 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)

    def tag(self, x: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of each window."""
        scores, move = self._scores(x)[0], self.weights["move"]
        best, came = scores[:, 0], []
        for t in range(1, x.shape[1]):
            paths = best[:, :, None] + move
            came.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + scores[:, t]
        tags = [best.argmax(axis=1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(x)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def spans(self, texts: Iterable[str]) -> Iterator[list[Span]]:
        """Spans of each text. Every kind has a digit or an at sign, so only windows with
        one in reach are read, those of neighbouring texts together."""
        waiting, windows = [], 0
        for text in texts:
            cores = _cores(text)
            waiting.append((text, cores))
            windows += len(cores)
            if windows >= _TOGETHER:
                yield from self._read(waiting)
                waiting, windows = [], 0
        yield from self._read(waiting)

    def _read(self, texts: list[tuple[str, list[int]]]) -> list[list[Span]]:
        """Spans of each text from the windows around its ``cores``."""
        found: list[list[Span]] = [[] for _ in texts]
        places = [(text, core, spans) for (text, cores), spans in zip(texts, found, strict=True) for core in cores]
        for start in range(0, len(places), _TOGETHER):
            part = places[start:start + _TOGETHER]
            windows = np.full((len(part), WINDOW), _CLASSES - 1)
            for row, (text, core, _) in enumerate(part):
                left = core * CORE - _MARGIN
                codes = _encode(text[max(0, left):left + WINDOW])
                windows[row, max(0, -left):max(0, -left) + len(codes)] = codes
            for (text, core, spans), tags in zip(part, self.tag(windows)[:, _MARGIN:_MARGIN + CORE], strict=True):
                for at, tag in enumerate(tags.tolist(), core * CORE):
                    if not tag or at >= len(text):
                        continue
                    if spans and spans[-1][2] == at and spans[-1][0] == KINDS[tag - 1]:
                        spans[-1] = (spans[-1][0], spans[-1][1], at + 1)
                    else:
                        spans.append((KINDS[tag - 1], at, at + 1))
        return found


def _cores(text: str) -> list[int]:
    """Numbers of the stretches of CORE characters with a digit or an at sign in reach."""
    if not _triggered(text):
        return []
    return sorted({c for m in _TRIGGER.finditer(text) for c in range(
        max(0, m.start() - _MARGIN) // CORE, (m.start() + _MARGIN) // CORE + 1) if c * CORE < len(text)})


def _looser(kind: str, value: str, rng: np.random.Generator) -> str:
    """Another common way to write the same data."""
    digits = _digits(value)
    if kind == "phone" and len(digits) > 9:
        area, middle, last = digits[-10:-7], digits[-7:-4], digits[-4:]
        return [value, f"({area}) {middle}-{last}", f"{area}-{middle}-{last}", f"{area}.{middle}.{last}"][rng.integers(4)]
    if kind == "card" and rng.integers(2):
        return "- "[rng.integers(2)].join(digits[i:i + 4] for i in range(0, len(digits), 4))
    return value


def train_tagger(texts: list[str], spans: list[list[Span]], seed: int = 5) -> SpanTagger | None:
    """A tagger from texts and their labelled spans, rewritten in looser forms as
    well; None without spans. Numbers outside the spans serve as counterexamples."""
    rng, windows, tags = np.random.default_rng(seed), [], []

    def add(text: str, labels: np.ndarray, middle: int) -> None:
        left = max(0, middle - int(rng.integers(20, WINDOW - 20)))
        codes = _encode(text[left:left + WINDOW])
        windows.append(np.pad(codes, (0, WINDOW - len(codes)), constant_values=_CLASSES - 1))
        tags.append(np.pad(labels[left:left + WINDOW], (0, WINDOW - len(codes))))

    for text, known in zip(texts, spans, strict=True):
        taken = np.zeros(len(text) + 1, bool)
        for kind, start, end in known:
            taken[start:end] = True
            before, after = text[max(0, start - WINDOW):start], text[end:end + WINDOW]
            for value in (text[start:end], _looser(kind, text[start:end], rng)):
                labels = np.zeros(len(before) + len(value) + len(after), np.int64)
                labels[len(before):len(before) + len(value)] = KINDS.index(kind) + 1
                # Neighbours may hold spans of their own; blank their digits.
                add(re.sub(r"[0-9@]", "x", before) + value + re.sub(r"[0-9@]", "x", after), labels, len(before))
        free = [m.start() for m in _TRIGGER.finditer(text) if not taken[max(0, m.start() - WINDOW):m.start() + WINDOW].any()]
        for middle in free[::40]:
            add(text, np.zeros(len(text), np.int64), middle)
    if not any(map(len, spans)):
        return None
    tagger = SpanTagger()
    tagger.fit(np.array(windows), np.array(tags))
    return tagger


def fit_tagger(docs: DataFrame, texts: int = TRAINING_TEXTS) -> SpanTagger | None:
    """Train on at most about ``texts`` of the texts with a digit or an at sign,
    picked by a hash, with the spans of the patterns as labels."""
    docs, triggered = docs.select("text"), F.col("text").rlike("[0-9@]")
    share = min(1.0, texts / max(1, docs.where(triggered).count()))
    # The hash comes first: it is cheap and leaves few texts to search.
    picked = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = sorted(picked.where(triggered).toPandas()["text"])
    return train_tagger(sample, [pattern_spans(t) for t in sample])


def find_spans(text: str, tagger: SpanTagger | None) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and those with the tagger's added. An added span is valid for
    its kind, stands free of letters and digits and overlaps no other span."""
    return next(find_all_spans([text], tagger))


def find_all_spans(texts: list[str], tagger: SpanTagger | None) -> Iterator[tuple[list[Span], list[Span]]]:
    """What ``find_spans`` finds in each text, with far fewer runs of the tagger."""
    for text, tagged in zip(texts, tagger.spans(texts) if tagger else repeat([])):
        base = pattern_spans(text)
        spans = list(base)
        for kind, start, end in tagged:
            value = text[start:end]
            start, end = end - len(value.lstrip(" .-")), start + len(value.rstrip(" .-("))
            value = text[start:end]
            free = not (text[max(0, start - 1):start] + text[end:end + 1]).strip(" \t\r\n,;:.!?()\"'")
            fits = {"email": bool(_PATTERNS["email"].fullmatch(value)), "ip": bool(_PATTERNS["ip"].fullmatch(value)),
                    "card": bool(re.fullmatch(r"[0-9 -]+", value)),
                    "phone": bool(re.fullmatch(r"[+(]?[0-9][0-9 ().-]+[0-9]", value)) and len(re.findall("[0-9]+", value)) > 2}
            if free and value and fits[kind] and _holds(kind, value) and all(end <= s or start >= e for _, s, e in spans):
                spans.append((kind, start, end))
        yield base, _ordered(spans)


def personal_data(docs: DataFrame, tagger: SpanTagger | None) -> DataFrame:
    """doc_id, ``base`` (pattern spans) and ``spans`` (all) of every row of ``docs``,
    each a list written kind:start:end in characters. NULL and empty texts have none."""
    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(find_all_spans([t or "" for t in batch["text"]], tagger))
            yield pd.DataFrame({"doc_id": batch["doc_id"]} | {
                name: [[f"{k}:{s}:{e}" for k, s, e in pair[i]] for pair in found] for i, name in enumerate(("base", "spans"))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        scanned, "doc_id long, base array<string>, spans array<string>")


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in square brackets."""
    for kind, start, end in reversed(_ordered(spans)):
        text = f"{text[:start]}[{kind}]{text[end:]}"
    return text


