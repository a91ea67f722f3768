"""Personal data: fixed patterns plus a linear-chain conditional random field for what no pattern names.

The field labels every token of a text from the shapes of the token and its
neighbours ("Xx", "d-d", a cue word such as "mr" or "passport"). Its weights are
fitted by maximum likelihood on a small labelled table of sentences, and texts
are decoded by Viterbi's algorithm over numpy batches that hold one line per row.

Null and empty texts have no spans. Texts of any length are decoded whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from operator import eq
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tagstream.llm.spans import Span, digest, join_spans, overlaps

PATTERN_KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", "person", "account", "address")
KINDS = PATTERN_KINDS + LABELS[1:]
RESULT = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NON_DIGIT = re.compile(r"[^0-9]")


def luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[-1::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns; matches that fail their check are dropped and not tried again."""
    found: list[Span] = []
    if "@" in text:
        found += [(m.start(), "email", m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), "ip", m.end()) for m in IP.finditer(text) if all(len(p) <= 3 and int(p) <= 255 for p in _parts(m[0]))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := NON_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), "card", m.end()))
    if "+" in text:
        found += [(m.start(), "phone", m.end()) for m in PHONE.finditer(text) if 9 <= len(NON_DIGIT.sub("", m[0])) <= 15]
    return found


def _parts(address: str) -> list[str]:
    """The numbers of a dotted address without leading zeros."""
    return [p.lstrip("0") or "0" for p in address.split(".")]


# ---------------------------------------------------------------- features

# Words that announce personal data, in lower case, by what they announce.
CUES = {
    "title": "mr mrs ms miss dr prof sir madam herr frau monsieur madame señor señora",
    "name": "name named called signed regards sincerely contact attn customer patient employee",
    "account": "passport ssn iban account licence license insurance policy member id no number nr",
    "street": "street st road rd avenue ave lane ln drive boulevard blvd straße strasse rue calle platz",
    "lives": "lives lived address resides residing ship deliver",
}
CUE_OF = {word: cue for cue, words in CUES.items() for word in words.split()}
EDGE = "edge"
AGAIN = "again"  # a word that repeats the one before it; repeated numbers keep their shape


def token_feature(token: str) -> str:
    """The cue that a token gives, or else its shape: runs of capitals X, letters x, digits d, others as they are."""
    if token.islower() and token.isalpha():
        return CUE_OF.get(token) or ("x+" if len(token) > 7 else "x")
    core = token.strip(".,;:!?()[]{}\"'")
    cue = CUE_OF.get(core.lower())
    if cue:
        return cue
    shape = []
    for ch in core[:24]:
        kind = "X" if ch.isupper() else "x" if ch.isalpha() else "d" if ch.isdigit() else "'" if ch == "’" else ch if ch in "-/.'" else "o"
        if not shape or shape[-1] != kind:
            shape.append(kind)
    end = "," if token[-1:] in ",;:" else "." if token[-1:] in ".!?" else ""
    return "".join(shape[:6]) + ("+" if len(core) > 7 else "") + end


def coarse_feature(feature: str) -> str:
    """What a shape is made of: the feature of tokens whose own shape the labelled table lacks."""
    if feature == AGAIN or feature in CUES:
        return feature
    letters = "".join(sorted(set(feature) & set("Xx")))
    if "o" in feature or not letters and "d" not in feature:
        return "~o"
    if "d" in feature:
        return "~Xd" if "X" in letters else "~xd" if letters else "~d"
    return "~x" if feature[0] == "x" else "~" + letters


def repeats(words: list[str]) -> list[int]:
    """Positions of the words that repeat the one before them."""
    return [i for i, same in enumerate(map(eq, words[1:], words), 1) if same and words[i].strip(".,;:!?").isalpha()]


def feature_id(ids: dict, token: str) -> int:
    """Id of the token's feature, else of its coarser one; 0, where neighbours alone decide, if both are unseen."""
    feature = token_feature(token)
    return ids.get(feature) or ids.get(coarse_feature(feature), 0)


# ---------------------------------------------------------------- the field

@dataclass
class ChainField:
    """Weights of a linear-chain field over token features; row 0 of each table is for unseen features."""
    feature_ids: dict
    here: np.ndarray       # features x labels: weight of the token's own feature
    before: np.ndarray     # ... of the previous token's feature
    after: np.ndarray      # ... of the next token's feature
    step: np.ndarray       # labels x labels: weight of a label following another


def labelled_table() -> list[tuple[list[str], list[int]]]:
    """Tokens and labels of the sentences in ``labelled_sentences.txt``: ``[words](label)`` marks a span."""
    rows = []
    for line in Path(__file__).with_name("labelled_sentences.txt").read_text(encoding="utf-8").splitlines():
        if not line.strip() or line.startswith("#"):
            continue
        tokens, labels = [], []
        for marked, label, plain in re.findall(r"\[([^\]]+)\]\((\w+)\)|([^\[\s]+)", line):
            words = (marked or plain).split()
            if plain and tokens and plain in ".,;:":  # punctuation right after a span belongs to its last token
                tokens[-1] += plain
                continue
            tokens += words
            labels += [LABELS.index(label or "other")] * len(words)
        rows.append((tokens, labels))
    return rows


def fit_field(rows: list[tuple[list[str], list[int]]], steps: int = 300, rate: float = 0.1, decay: float = 0.01) -> ChainField:
    """Maximum-likelihood weights with an L2 penalty, by Adam over the whole labelled table.

    Every sentence counts three times: as it is, and with the shapes of its even or odd
    tokens made coarser, which fits the coarse shapes among neighbours of known shape.
    """
    exact = []
    for tokens, labels in rows:
        again = set(repeats(tokens))
        exact.append(([AGAIN if i in again else token_feature(t) for i, t in enumerate(tokens)], labels))
    rows = exact + [([coarse_feature(f) if i % 2 == odd else f for i, f in enumerate(found)], labels)
                    for odd in (0, 1) for found, labels in exact]
    features = sorted({f for found, _ in rows for f in found})
    ids = {EDGE: 1, AGAIN: 2} | {f: i + 3 for i, f in enumerate(f for f in features if f != AGAIN)}
    k, longest = len(LABELS), max(len(found) for found, _ in rows)
    x = np.ones((len(rows), longest + 2), np.int64)
    y = np.zeros((len(rows), longest), np.int64)
    mask = np.zeros((len(rows), longest), bool)
    for i, (found, labels) in enumerate(rows):
        x[i, 1:len(found) + 1] = [ids[f] for f in found]
        y[i, :len(found)], mask[i, :len(found)] = labels, True
    weights = [np.zeros((len(ids) + 1, k)) for _ in range(3)] + [np.zeros((k, k))]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    views = (x[:, 1:-1], x[:, :-2], x[:, 2:])
    truth = np.eye(k)[y] * mask[..., None]
    both = mask[:, 1:, None, None]
    pairs = (truth[:, :-1, :, None] * truth[:, 1:, None, :] * both).sum((0, 1))
    for n in range(1, steps + 1):
        emit = sum(w[v] for w, v in zip(weights, views))
        single, double = _marginals(emit, weights[3], mask)
        gradients = []
        for view in views:
            g = np.zeros_like(weights[0])
            np.add.at(g, view[mask], (single - truth)[mask])
            gradients.append(g)
        gradients.append(double - pairs)
        for w, g, (m, v) in zip(weights, gradients, moments):
            g = g + decay * len(rows) * w / 10
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** n)) / (np.sqrt(v / (1 - 0.99 ** n)) + 1e-8)
    return ChainField(ids, *weights)


def _logsum(a: np.ndarray, axis: int) -> np.ndarray:
    top = a.max(axis, keepdims=True)
    return (np.log(np.exp(a - top).sum(axis, keepdims=True)) + top).squeeze(axis)


def _marginals(emit: np.ndarray, step: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each token and expected counts of label pairs, by the forward-backward pass."""
    n, length, k = emit.shape
    forward, backward = np.zeros_like(emit), np.zeros_like(emit)
    forward[:, 0] = emit[:, 0]
    for t in range(1, length):
        forward[:, t] = np.where(mask[:, t, None], emit[:, t] + _logsum(forward[:, t - 1, :, None] + step, 1), forward[:, t - 1])
    total = _logsum(forward[:, -1], 1)
    for t in range(length - 2, -1, -1):
        onward = _logsum(step + (emit[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
        backward[:, t] = np.where(mask[:, t + 1, None], onward, 0)
    single = np.exp(forward + backward - total[:, None, None]) * mask[..., None]
    joint = forward[:, :-1, :, None] + step + (emit + backward)[:, 1:, None, :] - total[:, None, None, None]
    return single, np.where(mask[:, 1:, None, None], np.exp(np.minimum(joint, 0)), 0).sum((0, 1))


def viterbi(field: ChainField, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Best label of every token of many sequences at once.

    ``features`` holds the feature ids of all sequences end to end. The sequences
    are visited longest first, so that those still running at any position form a
    leading block of the batch.
    """
    labels = np.zeros(len(features), np.int8)
    lengths = np.asarray(lengths)
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), side="right")
    left, right = np.ones_like(features), np.ones_like(features)
    left[1:], right[:-1] = features[:-1], features[1:]
    left[starts[lengths > 0]] = 1
    right[(starts + lengths - 1)[lengths > 0]] = 1
    emit = (field.here[features] + field.before[left] + field.after[right]).astype(np.float32)
    step = field.step.T.astype(np.float32)  # to x from
    back = np.zeros((len(features), len(LABELS)), np.int8)
    score = None
    for t, n in enumerate(running):
        at = starts[:n] + t
        if t:
            paths = score[:n, None, :] + step
            back[at] = paths.argmax(2)
            score = paths.max(2) + emit[at]
        else:
            score = emit[at]
        last = np.flatnonzero(lengths[:n] == t + 1)
        labels[starts[last] + t] = score[last].argmax(1)
    for t in range(len(running) - 1, 0, -1):
        at = starts[:running[t]] + t
        labels[at - 1] = back[at, labels[at]]
    return labels


@lru_cache(maxsize=1)
def default_field() -> ChainField:
    return fit_field(labelled_table())


# ---------------------------------------------------------------- texts

TOKEN = re.compile(r"\S+")
# A token that ends with one of these is the last of its span: the next name of a list starts a new one.
SEPARATORS = ",;:!?|"


class FeatureIds(dict):
    """Feature id of a token, computed at first sight; the memory of tokens is emptied when it grows large."""

    def __init__(self, ids: dict):
        super().__init__()
        self.ids = ids

    def __missing__(self, token: str) -> int:
        if len(self) > 200_000:
            self.clear()
        self[token] = found = feature_id(self.ids, token)
        return found


def labelled_spans(text: str, labels: np.ndarray, known: list[Span]) -> list[Span]:
    """Runs of equally labelled tokens as spans without outer punctuation, where no known span lies.

    Runs end at line breaks and separating punctuation, and may have any length.
    """
    found, run = [], None
    for m, label in zip(TOKEN.finditer(text), labels):
        if run and label == run[1] and text[run[2] - 1] not in SEPARATORS and "\n" not in text[run[2]:m.start()]:
            run = (run[0], label, m.end())
            continue
        found += [run] if run else []
        run = (m.start(), label, m.end()) if label else None
    spans = []
    for start, label, end in found + ([run] if run else []):
        raw = text[start:end]
        start, end = end - len(raw.lstrip(".,;:!?()[]{}\"'")), start + len(raw.rstrip(".,;:!?()[]{}\"'"))
        if start < end and not overlaps(start, end, known):
            spans.append((start, LABELS[label], end))
    return spans


def personal_spans(texts: list[str], field: ChainField, memory: FeatureIds) -> list[tuple[list[Span], list[Span]]]:
    """For each text its pattern spans and the spans that the field adds."""
    features, lengths, tokens_of = [], [], []
    for text in texts:
        before = len(features)
        for line in text.split("\n"):
            words = line.split()
            if words:
                start = len(features)
                features += map(memory.__getitem__, words)
                for i in repeats(words):
                    features[start + i] = field.feature_ids[AGAIN]
                lengths.append(len(words))
        tokens_of.append(len(features) - before)
    labels = viterbi(field, np.array(features, np.int64), np.array(lengths, np.int64)) if features else np.zeros(0, np.int8)
    rows, at = [], 0
    for text, n in zip(texts, tokens_of):
        known, own = pattern_spans(text), labels[at:at + n]
        rows.append((known, labelled_spans(text, own, known) if own.any() else []))
        at += n
    return rows


def _batches(texts: pd.Series, max_chars: int = 1_000_000):
    """Texts in groups of bounded total length, nulls as empty texts."""
    group, chars = [], 0
    for text in texts:
        group.append(text or "")
        chars += len(group[-1])
        if chars >= max_chars:
            yield group
            group, chars = [], 0
    if group:
        yield group


def find_personal_data(text: Column, field: ChainField | None = None) -> Column:
    """Struct column: counts of the fixed kinds, their digest, and all spans of a text."""
    field = field or default_field()

    def scan(texts: pd.Series) -> pd.DataFrame:
        memory, rows = FeatureIds(field.feature_ids), []
        for group in _batches(texts):
            for known, added in personal_spans(group, field, memory):
                count = [sum(s[1] == kind for s in known) for kind in PATTERN_KINDS]
                rows.append((*count, digest(join_spans(known, KINDS)), join_spans(known + added, KINDS)))
        return pd.DataFrame(rows, columns=[part.split()[0] for part in RESULT.split(", ")])

    return F.pandas_udf(scan, RESULT)(text)


def mask_personal_data(text: Column, field: ChainField | None = None) -> Column:
    """The text with every span of personal data replaced by its kind, as in ``<email>``; null stays null."""
    field = field or default_field()

    def mask(texts: pd.Series) -> pd.Series:
        memory, out = FeatureIds(field.feature_ids), []
        for group in _batches(texts):
            for text, (known, added) in zip(group, personal_spans(group, field, memory)):
                parts, at = [], 0
                for start, kind, end in sorted(known + added):
                    if end > at:  # spans of two patterns may overlap: the later one's rest goes too
                        parts += [text[at:max(at, start)], f"<{kind}>" if start >= at else ""]
                        at = end
                out.append("".join(parts) + text[at:])
        return pd.Series(out, dtype=object).where(texts.notna().to_numpy(), None)

    return F.pandas_udf(mask, "string")(text)
