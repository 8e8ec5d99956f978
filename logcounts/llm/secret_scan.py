"""Secrets in text: known forms, and tokens that pass a battery of randomness tests.

A token of 20 or more key characters is read in the smallest encoding that fits it
(hex, base32, lower-case letters and digits, base64), and so are its parts between
separators, as a key may stand in a path or behind a prefix. Chi-squared uniformity, runs
about the middle and lag-1 serial correlation give one combined p-value for
"random in this encoding". Random tokens spread evenly over 0 to 1 while ordinary
ones crowd near 0, so the upper half of the p-values tells how many random tokens a
class of encoding and length holds, and where to cut so that ordinary tokens stay a
small share of what is reported. These counts cover the whole table, each distinct
token once, so that one in many copies doesn't stand for its class.
"""

from __future__ import annotations

import hashlib
import math
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logcounts.llm import texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
# An equals sign pads a key or stands between it and its name, but is never inside.
KEY_CHARACTERS = re.compile(r"[A-Za-z0-9+/_-]+")
# Parts of a token: between the signs of one base64 alphabet, of the other, and of both.
PARTS = tuple(map(re.compile, (r"[A-Za-z0-9_-]+", r"[A-Za-z0-9+/]+", r"[A-Za-z0-9]+")))
KINDS = ("assign", "access", "hex", "random")

# Every assignment holds one of these, whatever the case of its letters.
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")

SHORTEST = 20
P_BINS = 20
FALSE_SHARE = 0.05

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = {
    "hex": _DIGITS + "abcdef",
    "HEX": _DIGITS + "ABCDEF",
    "base32": _UPPER + "234567",
    "base36": _DIGITS + _LOWER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64url": _UPPER + _LOWER + _DIGITS + "-_",
}
_VALUES = {name: {c: i for i, c in enumerate(letters)} for name, letters in ENCODINGS.items()}


class Span(NamedTuple):
    start: int
    kind: int
    end: int
    value: int  # where the secret part starts


def encoding_of(token: str) -> str | None:
    """The smallest encoding that has every character of ``token``; None for plain words and numbers."""
    letters = set(token)
    if letters.isdisjoint(_DIGITS) or not any(c.isalpha() for c in letters):
        return None
    for name, values in _VALUES.items():
        if letters <= values.keys():
            mixed = name[:6] != "base64" or not (letters.isdisjoint(_LOWER) or letters.isdisjoint(_UPPER))
            return name if mixed else None
    return None


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(token: str, encoding: str) -> float:
    """Combined p-value of the tests that ``token`` is random in ``encoding``, 0 to 1."""
    size, n = len(ENCODINGS[encoding]), len(token)
    values = np.array([_VALUES[encoding][c] for c in token], float)
    counts = np.unique(values, return_counts=True)[1]
    chi = size / n * float((counts**2).sum()) - n
    uniform = 0.5 * math.erfc((chi - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n) / math.sqrt(2))
    high = values >= size / 2
    above = int(high.sum())
    below = n - above
    if above and below:
        expected = 1 + 2 * above * below / n
        spread = (expected - 1) * (expected - 2) / (n - 1)
        runs = _two_sided((1 + int((high[1:] != high[:-1]).sum()) - expected) / math.sqrt(spread)) if spread > 0 else 1.0
    else:
        runs = 2.0 ** (1 - n)
    centred = values - values.mean()
    power = float((centred**2).sum())
    serial = _two_sided((float((centred[1:] * centred[:-1]).sum()) / power + 1 / n) * math.sqrt(n)) if power else 0.0
    ps = [min(max(p, 1e-12), 1 - 1e-12) for p in (uniform, runs, serial)]
    return 0.5 - math.atan(sum(math.tan((0.5 - p) * math.pi) for p in ps) / 3) / math.pi


def _candidates(text: str) -> list[tuple[int, int, str, int, float]]:
    """(start, end, encoding, length class, p-value) of each token or part of one that
    may be random, a token before its parts and longer parts first."""
    found = []
    for m in KEY_CHARACTERS.finditer(text):
        if m.end() - m.start() < SHORTEST:
            continue
        places = {m.span()}
        if not m.group().isalnum():
            places.update(part.span() for parts in PARTS for part in parts.finditer(text, *m.span()))
        for start, end in sorted(places, key=lambda p: (p[0] - p[1], p)):
            encoding = encoding_of(text[start:end]) if end - start >= SHORTEST else None
            if encoding:
                found.append((start, end, encoding, (end - start).bit_length(), randomness(text[start:end], encoding)))
    return found


_KEY_TABLE = np.zeros(256, bool)
_KEY_TABLE[list(texts.ASCII_WORD + b"+/_-")] = True


def _with_long_tokens(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text has ``SHORTEST`` key characters in a row."""
    found = np.zeros(len(offsets) - 1, bool)
    for low, high in texts.blocks(offsets):
        start = offsets[low]
        gaps = np.flatnonzero(~_KEY_TABLE[data[start:offsets[high]]]) + start
        edges = np.unique(np.concatenate([gaps + 1, offsets[low:high + 1]]))
        long = edges[:-1][np.diff(edges) >= SHORTEST]
        found[np.searchsorted(offsets, long, "right") - 1] = True
    return found


def random_token_cuts(docs: DataFrame) -> dict[tuple[str, int], float]:
    """For each encoding and length class, the p-value above which tokens are reported.

    Above the cut at most ``FALSE_SHARE`` of the tokens are estimated to be ordinary.
    One random token per bin is assumed beforehand, which decides where a class is rare.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        data, offsets = texts.flat(column)
        seen = [[] for _ in range(len(column))]
        for row in np.flatnonzero(_with_long_tokens(data, offsets)).tolist():
            text = column[row].as_py()
            seen[row] = [{"token": hashlib.blake2b(text[start:end].encode(), digest_size=16).digest(),
                          "encoding": e, "length": n, "bin": min(int(p * P_BINS), P_BINS - 1)}
                         for start, end, e, n, p in _candidates(text)]
        return [pa.array(seen, pa.list_(pa.struct({"token": pa.binary(), "encoding": pa.string(), "length": pa.int32(),
                                                   "bin": pa.int32()})))]

    fields = "seen array<struct<token:binary,encoding:string,length:int,bin:int>>"
    seen = texts.map_texts(docs, [], fields, compute).select(F.inline("seen")).distinct()
    counts: dict[tuple[str, int], np.ndarray] = {}
    for r in seen.groupBy("encoding", "length", "bin").count().collect():  # a few hundred rows at most
        counts.setdefault((r.encoding, r.length), np.ones(P_BINS))[r.bin] += r["count"]
    cuts = {}
    for key, bins in counts.items():
        random = 2 * bins[P_BINS // 2:].sum()
        for cut in range(1, P_BINS // 2 + 1):
            if bins[cut:].sum() * (1 - FALSE_SHARE) <= random * (1 - cut / P_BINS):
                cuts[key] = cut / P_BINS
                break
    return cuts


def find_secrets(text: str, cuts: dict[tuple[str, int], float], long_tokens: bool = True) -> list[Span]:
    """All spans by start, then kind. Random tokens inside another span are not repeated."""
    spans = []
    raw = text.encode().lower()
    if any(word in raw for word in ASSIGN_WORDS):
        spans += [Span(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 6]
    if long_tokens:
        spans += [Span(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
        spans += [Span(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text) if m.end() - m.start() >= 24]
        for start, end, encoding, length, p in _candidates(text):
            if p > cuts.get((encoding, length), 1.0) and not any(s.start < end and start < s.end for s in spans):
                spans.append(Span(start, 3, end, start))
    return sorted(spans)


def redacted(text: str, spans: list[Span], mask: str = "[secret]") -> str:
    """``text`` with the secret part of each span replaced by ``mask``."""
    parts, at = [], 0
    for start, end in sorted((s.value, s.end) for s in spans):
        if end > at:
            if start >= at:
                parts += [text[at:start], mask]
            at = end
    return "".join([*parts, text[at:]])


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def scan_secrets(docs: DataFrame, keep: list[str] | None = None, clean_text: str | None = None) -> DataFrame:
    """Find the secrets in each ``text``.

    Keeps the columns ``keep`` (default ``doc_id``) and adds ``n_assign``,
    ``n_access`` and ``n_hex`` (assignments to names such as ``password``, access
    key ids, long hex strings), ``base_sha256`` (of these spans as
    ``kind:start:end``, comma-joined) and ``spans`` (these and the ``random`` ones),
    and, if ``clean_text`` names a column, the text with secrets masked. Places
    count characters from 0, ends excluded.

    Null and empty texts have no spans; a null text stays null when masked. Rows
    are judged one by one, repeated ones alike. An empty table gives no rows.
    """
    cuts = random_token_cuts(docs)

    def compute(column: pa.Array) -> list[pa.Array]:
        data, offsets = texts.flat(column)
        made: list[list] = [[] for _ in range(6)]
        for text, long_tokens in zip(column, _with_long_tokens(data, offsets).tolist()):
            text = text.as_py()
            spans = find_secrets(text or "", cuts, long_tokens)
            base = [s for s in spans if s.kind < 3]
            for k in range(3):
                made[k].append(sum(s.kind == k for s in base))
            made[3].append(hashlib.sha256(_listed(base).encode()).hexdigest())
            made[4].append(_listed(spans))
            if clean_text:
                made[5].append(redacted(text, spans) if spans else text)
        kinds = [pa.int64()] * 3 + [pa.string()] * 3
        return [pa.array(m, k) for m, k in zip(made, kinds)][:6 if clean_text else 5]

    fields = "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    if clean_text:
        fields += f", `{clean_text}` string"
    return texts.map_texts(docs, ["doc_id"] if keep is None else keep, fields, compute)
