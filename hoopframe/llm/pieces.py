"""The pieces of a SentencePiece model and the rules by which they may follow each other.

Models write ``▁`` for a blank.  Here both are a blank, so that most texts and
pieces take one byte a character.  A text gets one more blank in front, and is
cut into chunks at whose borders every segmentation has a border too: before a
blank that follows another character, around line breaks, and between words and the
signs after them.  Chunks repeat, so callers keep what they have found out
about one.

Within a chunk the two kinds of model differ only in what they ask of a piece
that follows another:

* unigram models allow every sequence and take the one with the best sum of scores;
* in BPE models one sequence is right: the one that merging leaves.  Each prefix
  of it is right for its own text, so a piece may follow another exactly if
  merging their joint text gives the two back.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import pairwise

BLANK = " "
#: How models write a blank.
BLANK_SIGN = "▁"
UNIGRAM, BPE = 1, 2
#: Chunks, and pairs of pieces, whose results a task keeps at a time.
MEMORY = 600_000


class PieceModel:
    """Pieces, ids and scores of a model with byte pieces and without text normalisation."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            data = f.read()
        proto.ParseFromString(data)
        self.kind = proto.trainer_spec.model_type
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("the model must be a unigram or BPE model")
        if SentencePieceProcessor(model_proto=data).normalize("ﬁ  a ") != "▁ﬁ▁▁a▁":
            raise ValueError("the model must keep texts as they are and put a blank in front")
        normal = [(k, p) for k, p in enumerate(proto.pieces) if p.type == p.NORMAL]
        self.ids = {p.piece.replace(BLANK_SIGN, BLANK): k for k, p in normal}
        self.ranks = {k: p.score for k, p in normal}
        # Only one sequence is allowed in a BPE model, so its scores have nothing to decide.
        self.scores = self.ranks if self.kind == UNIGRAM else dict.fromkeys(self.ranks, 0.0)
        self.texts = {k: piece for piece, k in self.ids.items()}
        self.bytes = {int(p.piece[3:5], 16): k for k, p in enumerate(proto.pieces) if p.type == p.BYTE}
        if len(self.bytes) != 256:
            raise ValueError("the model must have a piece for every byte")
        if any(c not in self.ids for piece in self.ids for c in piece):
            raise ValueError("every character of a piece must be a piece itself")
        if any(BLANK in p.lstrip(BLANK) or ("\n" in p and p != "\n") for p in self.ids):
            raise ValueError("no piece may span two words or lines")
        self._chunk = self._chunk_pattern()
        self.longest = max(map(len, self.ids))
        self.many = len(proto.pieces)
        self.pairs: dict[int, bool] = {}
        self._edges = {k: self._edge(p) for p, k in self.ids.items()} if self.kind == BPE else {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"pairs": {}}

    def _chunk_pattern(self) -> re.Pattern:
        """Cuts texts at blanks, at line breaks, and after letters that no piece continues with a sign."""
        pairs = {p[k : k + 2] for p in self.ids for k in range(len(p) - 1)}
        # Letters that do go on with a sign count as signs, and so do letters that go on with those.
        signs = {"_"}
        while more := {a for a, b in pairs if a.isalnum() and a not in signs and (b in signs or not b.isalnum())}:
            signs |= more
        odd = re.escape("".join(sorted(signs)))
        sign, letter = rf"(?:[^\w \n]|[{odd}])", rf"[^\W{odd}]"
        # Most chunks are plain words, which the first form finds without trying signs.
        return re.compile(rf" *{letter}+| *{sign}*{letter}+| *{sign}+| +|\n")

    def chunks(self, text: str) -> list[str]:
        """Joined, they are the text with a blank in front."""
        return self._chunk.findall(BLANK + text.replace(BLANK_SIGN, BLANK)) if text else []

    def _merges(self, text: str) -> Iterator[list[str]]:
        """The parts of a text after each merge: the best-ranked pair first, the left one of equals."""
        parts = list(text)
        while True:
            yield parts
            best, at = None, -1
            for k in range(len(parts) - 1):
                piece = self.ids.get(parts[k] + parts[k + 1])
                if piece is not None and (best is None or self.ranks[piece] > best):
                    best, at = self.ranks[piece], k
            if best is None:
                return
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def merged(self, text: str) -> list[int]:
        """The pieces that merging leaves of known characters.

        Merges wait in a heap, so that long runs of blanks take little more time
        for each character than short ones.
        """
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            right = after[left] if left >= 0 else len(parts)
            piece = parts[left] + parts[right] if right < len(parts) else None
            if piece in self.ids:
                heappush(waiting, (-self.ranks[self.ids[piece]], left, piece))

        for k in range(len(parts) - 1):
            offer(k)
        while waiting:
            _, left, piece = heappop(waiting)
            right = after[left]
            # Either part may have been merged with another one meanwhile.
            if parts[left] is None or right >= len(parts) or parts[left] + parts[right] != piece:
                continue
            parts[left], parts[right] = piece, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(left)
            offer(before[left])
        return [self.ids[p] for p in parts if p is not None]

    def _edge(self, piece: str) -> tuple[bool, list[tuple[str, float]], list[tuple[str, float]]]:
        """Whether merging builds a piece, and what stands at its left and right edge meanwhile.

        Each entry has the rank of the merge that replaces it, which is below
        all earlier ones at that edge.
        """
        left: list[str] = []
        right: list[str] = []
        for parts in self._merges(piece):
            left += parts[:1] if left[-1:] != parts[:1] else []
            right += parts[-1:] if right[-1:] != parts[-1:] else []
        until = [[(t, self.ranks[self.ids[n]]) for t, n in pairwise(side)] + [(side[-1], float("-inf"))] for side in (left, right)]
        return len(parts) == 1, *until

    def follows(self, before: int, piece: int) -> bool:
        """Whether ``piece`` may come after ``before`` (-1: stand first)."""
        if self.kind == UNIGRAM:
            return True
        key = before * self.many + piece
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) >= MEMORY:
                self.pairs.clear()
            known = self.pairs[key] = self._stay_apart(before, piece)
        return known

    def _stay_apart(self, before: int, piece: int) -> bool:
        """Whether merging the joint text of two pieces never joins what meets at their border."""
        whole, right_side, _ = self._edges[piece]
        if before < 0 or not whole:
            return whole
        left_side = self._edges[before][2]
        i = j = 0
        while True:
            (left, left_until), (right, right_until) = left_side[i], right_side[j]
            across = self.ids.get(left + right)
            # Of equal ranks the leftmost merge comes first.
            if across is not None and self.ranks[across] > left_until and self.ranks[across] >= right_until:
                return False
            if left_until == right_until == float("-inf"):
                return True
            if left_until >= right_until:
                i += 1
            else:
                j += 1

    def merges_blanks(self, chunk: str) -> bool:
        """Pieces of several blanks have equal scores in BPE models, so only merging itself tells their order."""
        return self.kind == BPE and chunk.startswith(BLANK * 2)

    def split_known(self, chunk: str) -> list[str]:
        """Runs of characters that pieces can spell, and single ones that only bytes can."""
        out: list[str] = []
        run = ""
        for c in chunk:
            if c in self.ids:
                run += c
                continue
            out += [run, c] if run else [c]
            run = ""
        return [*out, run] if run else out

    def byte_ids(self, char: str) -> list[int]:
        return [self.bytes[b] for b in char.encode("utf-8", "surrogatepass")]


def model_path(path: str | None = None) -> str:
    """``path``, or the SentencePiece model in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
