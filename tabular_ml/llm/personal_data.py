"""Find personal data with patterns and a semi-Markov conditional random field.

Patterns find well-formed e-mail and IP addresses, card numbers and international phone numbers.
The random field finds what patterns miss: spelled-out e-mail addresses, national phone numbers,
identity numbers, bank accounts and access keys.  It scores whole spans of up to MAX_TOKENS tokens
by features of the span and its surroundings, and dynamic programming chooses boundaries and kinds
jointly.  It is trained here, on sentences that are made up from templates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PATTERN_KINDS = ("email", "ip", "card", "phone")
MODEL_KINDS = ("email_words", "phone_national", "identity", "account", "key")
SPANS = "array<struct<kind: string, start: int, end: int>>"
MAX_TOKENS = 12


class Span(NamedTuple):
    kind: str
    start: int
    end: int


_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC = re.compile(r"[0-9][0-9 .-]*+")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Well-formed e-mail, IP, card and phone spans: leftmost and non-overlapping within each kind."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            spans.append(Span("email", start, found.end()))
        done = found.end() if found else at + 1
        at = text.find("@", done)
    for run in _NUMERIC.finditer(text):
        if run.end() - run.start() < 7:
            continue
        for m in _IP.finditer(text, *run.span()):
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split(".")):
                spans.append(Span("ip", *m.span()))
        for m in _CARD.finditer(text, *run.span()):
            if m.end() - m.start() >= 14:
                digits = m.group().replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and luhn(digits):
                    spans.append(Span("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m.group()) <= 15:
                spans.append(Span("phone", *m.span()))
    return sorted(spans, key=lambda s: (s.start, PATTERN_KINDS.index(s.kind)))


_TOKEN = re.compile(r"\w+|[^\w\s]")
# Only text near a longer number, a key or a spelled-out dot can hold a span.
_ANCHOR = re.compile(r"[0-9][0-9A-Za-z]*(?:[ ()/.-]{1,2}[0-9]+)+|[0-9A-Za-z]*[0-9][0-9A-Za-z]{6,}|\b[Dd][Oo][Tt]\b"
                     r"|\b(?=\w{16})[^\W0-9]*+[0-9]\w*")
_REACH = 48
_CUES = {"call": "phone", "phone": "phone", "tel": "phone", "telephone": "phone", "mobile": "phone", "fax": "phone",
         "ssn": "identity", "identity": "identity", "passport": "identity", "security": "identity",
         "iban": "account", "account": "account", "bank": "account", "transfer": "account",
         "key": "key", "token": "key", "secret": "key", "password": "key", "api_key": "key", "apikey": "key",
         "mail": "email", "email": "email", "write": "email", "contact": "email",
         "order": "other", "date": "other", "page": "other", "version": "other", "invoice": "other", "price": "other"}


class _Tokens:
    def __init__(self, text: str, start: int = 0, end: int | None = None):
        self.text = text
        self.spans = [m.span() for m in _TOKEN.finditer(text, start, len(text) if end is None else end)]
        self.words = [text[a:b] for a, b in self.spans]


def _iban(value: str) -> bool:
    if not re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", value):
        return False
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


_KEY_PREFIXES = ("AKIA", "ASIA", "sk_", "pk_", "ghp_", "gho_")


def _key_shape(token: str) -> str | None:
    """How a long token of letters and a few digits is built; None for all other tokens."""
    letters = [c for c in token if c.isalpha()]
    if len(token) < 16 or not letters or not any(c.isdigit() for c in token):
        return None
    case = "upper" if token.isupper() else "lower" if token.islower() else "mixed"
    changes = sum((a.isdigit(), a.isupper()) != (b.isdigit(), b.isupper()) for a, b in pairwise(token))
    # Random letters have few vowels and long runs without any.
    spoken = (sum(c in "aeiouAEIOU" for c in letters) >= 0.3 * len(letters)
              and not re.search("[b-df-hj-np-tv-z]{5}", token, re.IGNORECASE))
    inside = any(c.isdigit() for c in token.strip("0123456789"))
    return f"case={case},inside={inside},restless={changes * 5 > len(token) * 2},spoken={spoken},joined={'_' in token[4:]}"


def span_features(tokens: _Tokens, i: int, j: int) -> list[str] | None:
    """Features of tokens i to j - 1 as one span; None if no personal data looks like it."""
    words = tokens.words[i:j]
    first, last = words[0], words[-1]
    if not (first[0].isalnum() or first == "(") or not last[-1].isalnum():
        return None
    lower = [w.lower() for w in words]
    digits = sum(c.isdigit() for w in words for c in w)
    spelled = "dot" in lower and "at" in lower
    shape = _key_shape(first) if digits < 7 and j - i == 1 else None
    if digits < 7 and not spelled and not shape:
        return None
    text = tokens.text[tokens.spans[i][0]:tokens.spans[j - 1][1]]
    groups = [len(w) for w in words if w.isdigit()]
    marks = "".join(sorted({c for c in text if not c.isalnum()}))
    letters = sum(c.isalpha() for c in text)
    before = next((_CUES[w.lower()] for w in reversed(tokens.words[max(0, i - 4):i]) if w.lower() in _CUES), "none")
    out = ["bias", f"groups={groups if len(groups) < 6 else 'many'}", f"marks={marks[:6]}", f"before={before}",
           f"digits={min(digits, 20)}", f"letters={min(letters, 3)}", f"tokens={j - i}",
           f"groups={groups if len(groups) < 6 else 'many'},before={before}"]
    if spelled:
        bare = [w for w in lower if w[0].isalnum()]
        joints, at = bare[1::2], bare.index("at")
        out.append(f"spelled,chain={len(bare) % 2 == 1 and all(w in ('at', 'dot') for w in joints)},"
                   f"ends={bare[-2] == 'dot' and 'dot' in bare[at:]},one={bare.count('at') == 1}")
    if _iban(text.replace(" ", "")):
        out.append("iban")
    if j - i == 1 and letters and digits:
        out.append(f"mixed,long={len(text) >= 16}")
    if shape:
        out += [f"few_digits,prefix={first.startswith(_KEY_PREFIXES)}", shape]
    for side, k in (("left", tokens.spans[i][0] - 1), ("right", tokens.spans[j - 1][1])):
        near = tokens.text[k] if 0 <= k < len(tokens.text) else " "
        out.append(f"{side}={'space' if near.isspace() else near if near in '.,;:=\"-/(+' else 'other'}")
    more = next((w for w in tokens.words[j:j + 2] if w[0].isalnum()), "")
    out.append(f"goes_on={more.isdigit() or more.lower() in ('dot', 'at')}")
    return out


class SpanModel:
    """Semi-Markov conditional random field over MODEL_KINDS; kind 0 is a single token outside."""

    def __init__(self):
        self.names: dict[str, int] = {}
        self.weights = np.zeros((0, len(MODEL_KINDS)))
        self.moves = np.zeros((len(MODEL_KINDS) + 1,) * 2)

    def candidates(self, tokens: _Tokens, learn: bool = False) -> list[list[tuple[int, np.ndarray]]]:
        """For each end, the (start, feature numbers) of spans that may end there."""
        out: list[list[tuple[int, np.ndarray]]] = [[] for _ in range(len(tokens.words) + 1)]
        for i in range(len(tokens.words)):
            for j in range(i + 1, min(i + MAX_TOKENS, len(tokens.words)) + 1):
                if names := span_features(tokens, i, j):
                    if learn:
                        for name in names:
                            self.names.setdefault(name, len(self.names))
                    out[j].append((i, np.array([self.names[n] for n in names if n in self.names], int)))
        return out

    def _forward(self, ends: list, reduce) -> np.ndarray:
        score = np.full((len(ends), len(MODEL_KINDS) + 1), -np.inf)
        score[0, 0] = 0
        for j in range(1, len(ends)):
            score[j, 0] = reduce(score[j - 1] + self.moves[:, 0])
            for i, features in ends[j]:
                own = self.weights[features].sum(0) + reduce((score[i][:, None] + self.moves[:, 1:]).T)
                score[j, 1:] = np.logaddexp(score[j, 1:], own) if reduce is _log_sum else np.maximum(score[j, 1:], own)
        return score

    def decode(self, tokens: _Tokens) -> list[Span]:
        """The best segmentation's spans."""
        ends = self.candidates(tokens)
        if not any(ends):
            return []
        best = self._forward(ends, lambda x: x.max(-1))
        j, kind, spans = len(ends) - 1, int(best[-1].argmax()), []
        while j:
            if kind == 0:
                j -= 1
                kind = int((best[j] + self.moves[:, 0]).argmax())
                continue
            totals = [(self.weights[f][:, kind - 1].sum() + (best[i] + self.moves[:, kind]).max(), i) for i, f in ends[j]]
            i = max(totals)[1]
            spans.append(Span(MODEL_KINDS[kind - 1], tokens.spans[i][0], tokens.spans[j - 1][1]))
            j, kind = i, int((best[i] + self.moves[:, kind]).argmax())
        return spans[::-1]

    def fit(self, sentences: list[tuple[str, list[Span]]], epochs: int = 6, rate: float = 0.4) -> SpanModel:
        """Raise the likelihood of the labelled segmentations by AdaGrad steps, one sentence at a time."""
        data = []
        for text, spans in sentences:
            tokens = _Tokens(text)
            data.append((self.candidates(tokens, learn=True), {(s.start, s.end): MODEL_KINDS.index(s.kind) for s in spans}, tokens))
        self.weights = np.zeros((len(self.names), len(MODEL_KINDS)))
        seen = np.full(self.weights.shape, 1e-3)
        for _ in range(epochs):
            for ends, truth, tokens in data:
                for features, slope in self._slopes(ends, truth, tokens):
                    seen[features] += slope ** 2
                    self.weights[features] += rate * slope / np.sqrt(seen[features])
        return self

    def _slopes(self, ends: list, truth: dict, tokens: _Tokens) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each candidate, observed minus expected count by kind (forward and backward sums)."""
        ahead = self._forward(ends, _log_sum)
        behind = np.full(ahead.shape, -np.inf)
        behind[-1] = 0
        starts: list[list] = [[] for _ in ends]
        for j, row in enumerate(ends):
            for i, features in row:
                starts[i].append((j, features))
        for i in range(len(ends) - 2, -1, -1):
            behind[i] = self.moves[:, 0] + behind[i + 1, 0]
            for j, features in starts[i]:
                behind[i] = np.logaddexp(behind[i], _log_sum(self.moves[:, 1:] + self.weights[features].sum(0) + behind[j, 1:]))
        whole, out = _log_sum(ahead[-1]), []
        for j, row in enumerate(ends):
            for i, features in row:
                inward = _log_sum((ahead[i][:, None] + self.moves[:, 1:]).T)
                slope = -np.exp(inward + self.weights[features].sum(0) + behind[j, 1:] - whole)
                kind = truth.get((tokens.spans[i][0], tokens.spans[j - 1][1]))
                if kind is not None:
                    slope[kind] += 1
                out.append((features, slope))
        return out


def _log_sum(x: np.ndarray) -> np.ndarray:
    top = x.max(-1, keepdims=True)
    top = np.where(np.isfinite(top), top, 0)
    with np.errstate(divide="ignore"):
        return np.log(np.exp(x - top).sum(-1)) + top[..., 0]


# Templates of made-up training values: # is a digit, ? a small letter, * a digit or letter of a key.
_VALUES = {
    "email_words": ["???? dot ????? at ???? dot com", "????? at ???? dot org", "??? (at) ????? (dot) net",
                    "???? [at] ???? [dot] com", "???? at mail dot ????? dot com"],
    "phone_national": ["(###) ###-####", "###-###-####", "### ### ####", "###.###.####", "0## #######", "0### ######",
                       "0## ### ## ##"],
    "identity": ["###-##-####", "### ## ####"],
    "account": ["DE## #### #### #### #### ##", "ES## #### #### #### #### ####", "FR## #### #### #### #### #### ###"],
    "key": ["********************", "********************************", "sk_****************", "****************"],
    "": ["##/##/20##", "20##-##-##", "20##-##-## ##:##", "#,###,###", "## ### ###", "########", "#### #### ## #", "##.##.20##",
         "we met at the dot of noon", "#######", "#.#.## build ####", "20##, 20## and 20##", "## ## ## ##", "################"],
}
_BEFORE = {"email_words": ["write to", "my email is", "contact", ""], "phone_national": ["call", "phone", "tel", "fax:", "", "or"],
           "identity": ["ssn", "social security", "identity number", ""], "account": ["iban", "transfer to", "account", ""],
           "key": ["api_key =", "token:", "secret", "key", ""], "": ["order", "date", "on", "page", "invoice", "version", "", "about"]}
_FILL = "the and was here then over there with all of them said before noon river house".split()


def made_up_sentences(count: int = 300, seed: int = 3) -> list[tuple[str, list[Span]]]:
    """Labelled training sentences from the templates above."""
    draw = np.random.default_rng(seed)
    pick = lambda items: items[int(draw.integers(len(items)))]
    fill = {"#": "0123456789", "?": "abcdefghijklmnoprstuvw", "*": "0123456789abcdef0123456789ghkmnpqrstwxyz"}
    out = []
    for _ in range(count):
        text, spans = " ".join(pick(_FILL) for _ in range(int(draw.integers(0, 4)))), []
        for _ in range(int(draw.integers(1, 3))):
            kind = pick([*MODEL_KINDS, "", "", ""])
            value = "".join(pick(fill[c]) if c in fill else c for c in pick(_VALUES[kind]))
            text += f" {pick(_BEFORE[kind])} " if text else ""
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + pick(["", ".", ",", ""]) + " " + " ".join(pick(_FILL) for _ in range(int(draw.integers(1, 4))))
        out.append((text, spans))
    return out


_LONG_WORDS = "international chapter introduction variable parser test video player report version number widget of".split()


def made_up_long_tokens(count: int = 300, seed: int = 5) -> list[tuple[str, list[Span]]]:
    """Labelled sentences with access keys of few digits, and with long words and names that have a number."""
    draw = np.random.default_rng(seed)
    pick = lambda items: items[int(draw.integers(len(items)))]
    lower, upper = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    out = []
    for n in range(count):
        is_key = n % 3 == 0
        if is_key:
            letters = pick([lower, upper, lower + upper])
            value = [pick(letters) for _ in range(pick([16, 20, 24, 32, 40]))]
            for _ in range(int(draw.integers(1, 6))):
                value[int(draw.integers(len(value)))] = pick("0123456789")
            value = pick(["AKIA", ""] if letters == upper else ["sk_", "ghp_", "", ""]) + "".join(value)
        else:
            words = [pick(_LONG_WORDS) for _ in range(int(draw.integers(2, 5)))]
            words.insert(pick([len(words), 1]), pick(["2", "19", "2024", "5"]))
            value = pick([str.lower, str.title, str.upper])(pick(["_", "", ""]).join(words))
        before = pick(["key", "token:", "order", "about", "use", "see", "on", ""])
        text = f"{pick(_FILL)} {pick(_FILL)} {before} "
        out.append((f"{text}{value}{pick(['', '.', ','])} {pick(_FILL)} {pick(_FILL)}",
                    [Span("key", len(text), len(text) + len(value))] if is_key else []))
    return out


@lru_cache(maxsize=1)
def trained_model() -> SpanModel:
    return SpanModel().fit(made_up_sentences() + made_up_long_tokens())


def model_spans(text: str, model: SpanModel, taken: list[Span]) -> list[Span]:
    """Spans that the random field finds outside the spans already ``taken``."""
    areas: list[list[int]] = []
    for m in _ANCHOR.finditer(text):
        start, end = max(0, m.start() - _REACH), min(len(text), m.end() + _REACH)
        if areas and start <= areas[-1][1]:
            areas[-1][1] = end
        else:
            areas.append([start, end])
    found = []
    for start, end in areas:
        while 0 < start < len(text) and text[start - 1].isalnum() and text[start].isalnum():
            start += 1
        while end < len(text) and text[end - 1].isalnum() and text[end].isalnum():
            end += 1
        at = start
        for a, b in [(s.start, s.end) for s in taken if s.end > start and s.start < end] + [(end, end)]:
            if a > at:
                found += model.decode(_Tokens(text, at, a))
            at = max(at, b)
    return found


def find_spans(text: str, model: SpanModel) -> list[Span]:
    """All personal data of a text by start, then kind; positions are code points, ends exclusive."""
    fixed = pattern_spans(text)
    kinds = PATTERN_KINDS + MODEL_KINDS
    return sorted(fixed + model_spans(text, model, fixed), key=lambda s: (s.start, kinds.index(s.kind)))


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans share one."""
    out, at = [], 0
    for span in spans:
        if span.start >= at:
            out += [text[at:span.start], f"<{span.kind}>"]
        at = max(at, span.end)
    return "".join([*out, text[at:]])


def find_personal_data(docs: DataFrame, redacted: bool = False) -> DataFrame:
    """Add ``spans`` to ``docs``, which has a text column; null text counts as empty.

    With ``redacted`` the text comes back with its spans replaced (null stays null); else it is
    dropped.  The kinds are PATTERN_KINDS and MODEL_KINDS.
    """
    model = trained_model()
    others = [c for c in docs.columns if c != "text" or redacted]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            spans = [find_spans(text, model) if text else [] for text in texts]
            out = batch.select(others)
            if redacted:
                clean = [redact(t, s) if s else t for t, s in zip(texts, spans, strict=True)]
                out = out.set_column(others.index("text"), "text", pa.array(clean, pa.string()))
            yield out.append_column("spans", pa.array([[s._asdict() for s in row] for row in spans], kind))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema)
    return docs.mapInArrow(find, f"{fields}, spans {SPANS}")
