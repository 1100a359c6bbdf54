"""Secret scan: a keyword automaton finds where a secret may start, and only there
an anchored regular expression decides; tokens with a built-in checksum must pass it.

Kinds of spans (offsets count code points, the end is exclusive):

- ``assign``: a credential name, an assignment sign and a value of 6+ characters
- ``access``: an access key id, ``AKIA`` and capitals or digits, 20+ characters
- ``hex``: a run of 24+ lower-case hexadecimal digits
- ``github``, ``npm``: service tokens whose last six characters are the base-62
  CRC-32 of the thirty before them

Spans of one kind never overlap; the leftmost wins. A null text counts as empty.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from martlens.llm.frames import add_columns

KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = 3

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
GITHUB = re.compile(r"gh[opsur]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
NPM = re.compile(r"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
KEYWORDS = {**dict.fromkeys(ASSIGN_WORDS, 0), "akia": 1,
            **dict.fromkeys(("gho_", "ghp_", "ghs_", "ghu_", "ghr_"), 3), "npm_": 4}

HEX_DIGITS = "0123456789abcdef"
HEX_DIGIT, HEX_RUN = re.compile("[0-9a-f]"), re.compile("[0-9a-f]+")
MIN_ASSIGN, MIN_ACCESS, MIN_HEX = 6, 20, 24
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def checksum62(body: str) -> str:
    """CRC-32 of ``body`` as six base-62 digits, the checksum inside service tokens."""
    n, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        n, digit = divmod(n, 62)
        out = BASE62[digit] + out
    return out


def _valid(kind: int, match: re.Match) -> bool:
    if kind == 0:
        return len(match[2]) >= MIN_ASSIGN
    if kind == 1:
        return len(match[0]) >= MIN_ACCESS
    return checksum62(match[1]) == match[2]


def _hex_runs(text: str) -> list[tuple[int, int, int]]:
    """Runs of MIN_HEX+ digits. Every such run covers a probed position."""
    found, end = [], 0
    for probe in HEX_DIGIT.finditer(text[::MIN_HEX]):
        at = probe.start() * MIN_HEX
        if at < end:
            continue
        end = HEX_RUN.match(text, at).end()
        before = text[max(0, at - MIN_HEX + 1):at]
        start = at - len(before) + len(before.rstrip(HEX_DIGITS))
        if end - start >= MIN_HEX:
            found.append((start, 2, end))
    return found


def secret_finder() -> Callable[[str], list[tuple[int, int, int]]]:
    """A function from a text to its spans ``(start, kind, end)`` in order."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    patterns = (ASSIGN, ACCESS, None, GITHUB, NPM)

    def find(text: str) -> list[tuple[int, int, int]]:
        low = text.lower()
        if len(low) != len(text):  # a few capitals grow in lower case and would shift offsets
            low = text.translate(ASCII_LOWER)
        hits = sorted((end - n + 1, kind) for end, (kind, n) in automaton.iter(low))
        found, ends = _hex_runs(text), [0] * len(KINDS)
        for start, kind in hits:
            if start >= ends[kind] and (match := patterns[kind].match(text, start)):
                ends[kind] = match.end()
                if _valid(kind, match):
                    found.append((start, kind, match.end()))
        return sorted(found)

    return find


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (digest of the
    spans of these three kinds) and ``spans``: every span as ``kind:start:end``."""

    def make():
        find = secret_finder()

        def compute(batch):
            counts, digests, spans = ([], [], []), [], []
            for text in batch.column(text_col).to_pylist():
                found = find(text or "")
                base = [s for s in found if s[1] < BASE_KINDS]
                for kind, column in enumerate(counts):
                    column.append(sum(s[1] == kind for s in base))
                digests.append(hashlib.sha256(_joined(base).encode()).hexdigest())
                spans.append(_joined(found))
            n_assign, n_access, n_hex = (pa.array(c, pa.int64()) for c in counts)
            return {"n_assign": n_assign, "n_access": n_access, "n_hex": n_hex,
                    "base_sha256": pa.array(digests), "spans": pa.array(spans)}

        return compute

    return add_columns(docs, make, "n_assign bigint, n_access bigint, n_hex bigint, "
                                   "base_sha256 string, spans string")


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found span replaced by ``mark`` (overlapping spans by one).
    A null text stays null, and a text without secrets stays as it is."""

    def make():
        find = secret_finder()

        def clean(text):
            parts, at = [], 0
            for start, _, end in find(text or ""):
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, end)
            return text if not parts else "".join([*parts, text[at:]])

        return lambda batch: {text_col: pa.array([clean(t) for t in
                                                  batch.column(text_col).to_pylist()], pa.string())}

    return add_columns(docs, make, f"`{text_col}` string")
