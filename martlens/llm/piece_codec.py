"""SentencePiece BPE encoding without running merges over the text.

A token sequence is what the merges would give exactly if every two neighbours stay
apart when their joined text is merged afresh. So the encoder takes the longest
vocabulary match at each position (found by an Aho-Corasick automaton), checks it
against the token before, tries shorter matches where the check fails, and steps
back where none fits. A bit per position remembers those that lead nowhere.

Pieces never continue across a space that follows other text, so a text is encoded
as separate words, and each distinct word is encoded once per task while the word
table has room.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import math
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martlens.llm.frames import add_columns

SPACE = "▁"
WORD = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
#: Distinct words and word pairs kept per task; beyond it the table starts anew.
TABLE_ROOM = 400_000


class PieceCodec:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback, an
    identity normalizer and a leading space added to each text."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bos, self.eos = lib.bos_id(), lib.eos_id()
        self.ids, self.rank, self.byte_ids = {}, {}, {}
        self.raw, self.pieces = [b""] * len(lib), [lib.id_to_piece(i) for i in range(len(lib))]
        for i, piece in enumerate(self.pieces):
            if lib.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.raw[i] = bytes([int(piece[3:5], 16)])
            elif not (lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i)):
                self.ids[piece], self.rank[piece] = i, -lib.get_score(i)
                self.raw[i] = piece.replace(SPACE, " ").encode()
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError("the model has pieces that span words")
        self.packed = [np.array([i], "<u4").tobytes() for i in range(len(lib))]
        # Pieces that merging can form, each with the halves of its last merge.
        self.halves = {p: h for p in self.ids if (h := self._halves(p))}
        self.automaton = ahocorasick.Automaton()
        for piece in self.halves:
            self.automaton.add_word(piece, self.ids[piece])
        self.automaton.make_automaton()
        self.length = [len(p) for p in self.pieces]
        self.shorter = [self._next_prefix(p) for p in self.pieces]
        self.edges = [[self._edge(p, side) for p in self.pieces] for side in (0, 1)]
        self.words: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}

    def merged(self, text: str) -> tuple[list[str], tuple[str, str]]:
        """The pieces that merging gives (best rank first, then leftmost), and the halves
        of the last merge."""
        parts, after = list(text), list(range(1, len(text) + 1))
        before = list(range(-1, len(text) - 1))
        queue, last = [], ("", "")

        def offer(i):
            j = after[i]
            if j < len(parts) and (rank := self.rank.get(parts[i] + parts[j])) is not None:
                heapq.heappush(queue, (rank, i, parts[i], parts[j]))

        for i in range(len(parts)):
            offer(i)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue
            last = (left, right)
            parts[i], parts[j], after[i] = left + right, "", after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [p for p in parts if p], last

    def _halves(self, piece: str) -> tuple[str, str] | None:
        parts, last = self.merged(piece)
        return last if parts == [piece] else None

    def _next_prefix(self, piece: str) -> int:
        """Id of the longest shorter piece that ``piece`` starts with, or -1."""
        return next((self.ids[piece[:n]] for n in range(len(piece) - 1, 0, -1)
                     if piece[:n] in self.halves), -1)

    def _edge(self, piece: str, side: int) -> list[tuple[str, float, float]]:
        """The symbols that stand at the left (0) or right (1) edge of ``piece`` while it is
        merged: each with the rank that formed it and the rank that merges it away."""
        found, gone = [], math.inf
        while piece in self.halves:
            born = self.rank[piece] if len(piece) > 1 else -math.inf
            found.append((piece, born, gone))
            gone, piece = born, self.halves[piece][side]
        return found

    def _apart(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two pieces gives these two again: no merge
        across their border comes before the merges that use up its two symbols."""
        get = self.rank.get
        for a, a_born, a_gone in self.edges[1][left]:
            for b, b_born, b_gone in self.edges[0][right]:
                rank = get(a + b)
                if (rank is not None and rank < a_gone and rank <= b_gone
                        and a_born < b_gone and b_born < a_gone):
                    return False
        return True

    def _known(self, text: str) -> list[int]:
        """Ids of a text whose characters are all in the vocabulary."""
        longest, pairs, length, shorter = (self.automaton.iter_long, self.pairs, self.length,
                                           self.shorter)
        out, at, size, failed = [], 0, len(text), None
        _, piece = next(longest(text))
        while True:
            while piece >= 0:
                end = at + length[piece]
                if failed is None or not failed[end >> 3] >> (end & 7) & 1:
                    if not out:
                        break
                    pair = out[-1] << 20 | piece
                    apart = pairs.get(pair)
                    if apart is None:
                        if len(pairs) >= TABLE_ROOM:
                            pairs.clear()
                        apart = pairs[pair] = self._apart(out[-1], piece)
                    if apart:
                        break
                piece = shorter[piece]
            if piece >= 0:
                out.append(piece)
                at = end
                if at == size:
                    return out
                _, piece = next(longest(text, at))
            else:  # nothing fits here after the piece before: shorten that one
                failed = failed or bytearray(size // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                piece = out.pop()
                at -= length[piece]
                piece = shorter[piece]

    def _word(self, word: str) -> bytes:
        if word.startswith(SPACE * 2):
            # Runs of spaces all have one rank, where only merging itself breaks the ties.
            ids = [self.ids.get(p, p) for p in self.merged(word)[0]]
        elif all(map(self.ids.__contains__, word)):
            ids = self._known(word)
        else:
            ids = []
            for known, run in itertools.groupby(word, self.ids.__contains__):
                ids += self._known("".join(run)) if known else run
        return b"".join([self.packed[i] if isinstance(i, int) else
                         b"".join([self.packed[self.byte_ids[b]] for b in i.encode()])
                         for i in ids])

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` with begin and end ids, as little-endian 32-bit integers."""
        words, out = self.words, [self.packed[self.bos]]
        if text:
            for word in WORD.findall(SPACE + text.replace(" ", SPACE)):
                ids = words.get(word)
                if ids is None:
                    ids = self._word(word)
                    if len(word) <= 32:
                        if len(words) >= TABLE_ROOM:
                            words.clear()
                        words[word] = ids
                out.append(ids)
        out.append(self.packed[self.eos])
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, without the leading space that encoding added.
        Bytes that are not UTF-8 become replacement characters, one each."""
        raw = b"".join(map(self.raw.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return raw.decode("utf-8", "replace").removeprefix(" ")


def round_trip(docs: DataFrame, model_path: str | None = None,
               text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``: the length and
    digest of each text's ids, and the digest of the text decoded from them. A null
    text counts as empty and has the begin and end ids only.

    The model file (by default that of ``TOKENIZER_DIR``) is read once by the driver
    and travels with the tasks.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as handle:
        model = handle.read()

    codec = PieceCodec(model)

    def make():
        def compute(batch):
            counts, digests, decoded = [], [], []
            for text in batch.column(text_col).to_pylist():
                ids = codec.encode(text or "")
                counts.append(len(ids) // 4)
                digests.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            return {"n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(digests),
                    "decoded_sha256": pa.array(decoded)}

        return compute

    return add_columns(docs, make, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")
