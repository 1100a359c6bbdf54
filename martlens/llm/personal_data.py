"""Personal data in texts: exact patterns, and a character network for other spellings.

Kinds of spans (offsets count code points, the end is exclusive):

- ``email``, ``ip``, ``card``, ``phone``: exact patterns, leftmost first, checked by the parts
  of an address, the Luhn sum or the number of digits
- ``email_like``, ``ip_like``, ``card_like``, ``phone_like``: found by a bidirectional LSTM with
  CRF transitions where no pattern matches, such as ``jo (at) mail dot example dot com``

The network reads every text in overlapping windows. Each window is decoded by itself, and
each character takes its tag from the window in which it lies farther from an edge, so a span
across windows comes out whole.
"""

from __future__ import annotations

import hashlib
import ipaddress
import random
import re
import zlib
from collections.abc import Iterator
from string import ascii_letters, ascii_lowercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm.char_tagger import CharTagger, train
from martlens.llm.frames import add_columns, bound_arrow_batches, text_chunks

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, *(f"{kind}_like" for kind in BASE))

LOCAL = ascii_letters + digits + "._%+-"
HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The look-behind lets a match start only where a run of digits starts.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
AROUND = 40
#: Training windows of each text that get invented data.
PLANTED = 3
NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]  # kind, start, end


def luhn(number: str) -> bool:
    """True if the digits pass the check sum of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> list[Span]:
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        before = text[end:at]
        start = end + len(before.rstrip(LOCAL))
        match = HOST.match(text, at) if start < at else None
        if match:
            found.append((0, start, match.end()))
        end = match.end() if match else at + 1
        at = text.find("@", end)
    return found


def base_spans(text: str) -> list[Span]:
    """Every span of the exact patterns, by kind and start."""
    found = _emails(text)
    for m in IP.finditer(text):
        parts = (p.lstrip("0") for p in m[0].split("."))
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append((1, *m.span()))
    for kind, pattern, least, most in ((2, CARD, 16, 19), (3, PHONE, 8, 15)):
        for m in pattern.finditer(text):
            if m.end() - m.start() >= least:
                number = NOT_DIGIT.sub("", m[0])
                if least <= len(number) <= most and (kind == 3 or luhn(number)):
                    found.append((kind, *m.span()))
    return found


#: What the network may find, looked for only within AROUND characters of where it points.
LIKE = (re.compile(r"[A-Za-z0-9._%+-]+ ?(?:@|[(\[]at[)\]]| at ) ?"
                   r"[A-Za-z0-9-]+(?:(?:\.| ?[(\[]dot[)\]] ?| dot )[A-Za-z0-9-]+)+"),
        re.compile(r"[0-9A-Fa-f:]{6,}"),
        re.compile(r"[0-9](?:[\x20./-]{0,2}[0-9]){15,18}"),
        re.compile(r"[+(]?[0-9][\x20()./0-9-]{7,}[0-9]"))


def refine(kind: int, text: str, start: int, end: int) -> Iterator[Span]:
    """The data of a kind of ``BASE`` that touches the part of ``text`` which the network took for it."""
    first = max(0, start - AROUND)
    for match in LIKE[kind].finditer(text[first:end + AROUND]):
        if match.start() + first >= end or match.end() + first <= start:
            continue
        number = NOT_DIGIT.sub("", match[0])
        if kind == 0 or (kind == 1 and is_ipv6(match[0])) or (kind == 2 and luhn(number)) \
                or (kind == 3 and 10 <= len(number) <= 15):
            yield len(BASE) + kind, match.start() + first, match.end() + first


def is_ipv6(text: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(text))
    except ValueError:
        return False


def made_up(kind: int, rng: random.Random) -> str:
    """Invented personal data of one kind in a spelling that may not match the exact patterns."""
    some = lambda n: "".join(rng.choice(digits) for _ in range(n))
    name = lambda: "".join(rng.choice(ascii_lowercase) for _ in range(rng.randint(2, 8)))
    if kind == 0:
        at, dot = rng.choice([("@", "."), (" @ ", "."), (" at ", " dot "), (" (at) ", " dot "), ("(at)", "."),
                              (" [at] ", " [dot] "), (" (at) ", " (dot) ")])
        user = name() + rng.choice(["", ".", "_"]) + rng.choice(["", name(), some(2)])
        return user + at + dot.join([name() + rng.choice(["", some(1)]), rng.choice(["example", name()]),
                                     rng.choice(["com", "org", "net", "de", "fr"])][rng.randint(0, 1):])
    if kind == 1:
        if rng.random() < 0.3:
            return ".".join(str(rng.randrange(256)) for _ in range(4))
        groups = [f"{rng.randrange(65536):x}" for _ in range(8)]
        return ":".join(groups) if rng.random() < 0.5 else ":".join(groups[:rng.randint(2, 5)]) + "::" + groups[7]
    if kind == 2:
        body = some(15)
        number = next(body + d for d in digits if luhn(body + d))
        return rng.choice(["", " ", "-", ".", "/", "  "]).join(number[i:i + 4] for i in range(0, 16, 4))
    area, start, end = some(3), some(3), some(4)
    return rng.choice([f"({area}) {start}-{end}", f"{area}-{start}-{end}", f"{area}.{start}.{end}",
                       f"{area} {start} {end}", f"0{area} / {start}{end}", f"+1 ({area}) {start}-{end}",
                       f"+{some(2)} {area} {start}{end}"])


def labelled_windows(text: str, size: int) -> list[tuple[str, bytes]]:
    """Up to twelve windows of ``text`` with the tag of every character: 0, or 1 + a kind of ``BASE``.

    One window is as it is, ``PLANTED`` hold invented data after a word, and the others lie around
    the first exact spans. Exact spans are labelled everywhere. The choice follows from the text.
    """
    rng, found = random.Random(zlib.crc32(text.encode("utf-8", "replace"))), []
    cuts = [rng.randrange(max(1, len(text) - size)) for _ in range(PLANTED + 1)]
    cuts += [max(0, start - rng.randrange(size // 2)) for _, start, _ in base_spans(text)[:8]]
    for number, cut in enumerate(cuts):
        window, planted = text[cut:cut + size], []
        if number < PLANTED:
            kind, at = rng.randrange(len(BASE)), window.find(" ", rng.randrange(max(1, len(window) - 40))) + 1
            new = made_up(kind, rng)
            planted = [(kind, at, at + len(new))]
            window = (window[:at] + new + rng.choice([" ", ", ", ". ", "\n"]) + window[at:])[:size]
        tags = np.zeros(size, np.uint8)
        for kind, start, end in base_spans(window) + planted:
            tags[start:end] = kind + 1
        found.append((window, tags.tobytes()))
    return found


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 1200,
        window: int = 96) -> CharTagger | None:
    """A network trained on windows of ``sample`` documents, chosen by a hash of their id.
    Only the windows reach the driver. None without documents."""
    bound_arrow_batches(docs.sparkSession)
    filled = docs.where(F.length(text_col) > 0)
    chosen = filled.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(sample)

    def cut(batches):
        for batch in batches:
            found = [w for text in batch.column(0).to_pylist() for w in labelled_windows(text, window)]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()),
                                              pa.array([t for _, t in found], pa.binary())],
                                             names=["window", "tags"])

    rows = sorted(filled.join(F.broadcast(chosen), id_col, "left_semi").select(text_col)
                  .mapInArrow(cut, "window string, tags binary").limit(12 * sample).collect())
    if not rows:
        return None
    tags = np.frombuffer(b"".join(r.tags for r in rows), np.uint8).reshape(-1, window)
    return train([r.window for r in rows], tags, 1 + len(BASE))


def merged_spans(text: str, tags: np.ndarray) -> list[Span]:
    """The exact spans of ``text``, and what the ``tags`` point at where no exact span lies."""
    base, found = base_spans(text), []
    if not tags.any():
        return base
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0)).tolist()
    for start, end in zip(edges, edges[1:]):
        if start < len(tags) and tags[start]:
            for span in refine(int(tags[start]) - 1, text, start, end):
                if not any(s < span[2] and span[1] < e for _, s, e in base + found):
                    found.append(span)
    return base + sorted(found)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def scan_personal_data(docs: DataFrame, tagger: CharTagger | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` (digest of the
    exact spans) and ``spans``: every span as ``kind:start:end``, by kind and start.

    A null text counts as empty. Without a tagger only the exact patterns are searched.
    """

    def make():
        def compute(batch):
            counts, digests, spans = [[] for _ in BASE], [], []
            for texts in text_chunks(batch.column(text_col), 1_000_000):
                tagged = tagger.tag(texts) if tagger else [np.zeros(len(t), np.int8) for t in texts]
                for text, tags in zip(texts, tagged):
                    found = merged_spans(text, tags)
                    base = [s for s in found if s[0] < len(BASE)]
                    for kind, column in enumerate(counts):
                        column.append(sum(s[0] == kind for s in base))
                    digests.append(hashlib.sha256(_joined(base).encode()).hexdigest())
                    spans.append(_joined(found))
            return {**{f"n_{kind}": pa.array(c, pa.int64()) for kind, c in zip(BASE, counts)},
                    "base_sha256": pa.array(digests, pa.string()), "spans": pa.array(spans, pa.string())}

        return compute

    return add_columns(docs, make, ", ".join(f"n_{kind} bigint" for kind in BASE)
                       + ", base_sha256 string, spans string")
