"""SentencePiece encoding and decoding of texts of any length.

A byte-pair vocabulary splits a text into the one sequence of pieces in which
every two neighbours would also stay apart on their own. That makes encoding a
search for a path over piece occurrences, where a step between neighbours costs
nothing if they are stable side by side and minus infinity if not: a max-plus
scan. Ordinary texts are scanned word by word, with frequent words remembered.

Texts longer than a chunk are cut anywhere, in the middle of words too. Each
chunk yields a matrix from the pieces that may cross its left edge to those that
may cross its right edge. Matrices combine associatively, the only feasible
piece at every edge follows, and each chunk is then traced back by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.llm.common import materialize, whole_text

#: Characters a task scans at a time; longer texts are spread over tasks.
CHUNK = 1 << 16

State = tuple[int, int]


class Vocabulary(dict):
    """Pieces of a byte-pair SentencePiece model, and the ids of strings without inner spaces.

    Strings and neighbours are remembered, ``limit`` of each at most: some 250 MB together.
    """

    limit = 500_000

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        model = SentencePieceProcessor(model_file=model_file)
        self.scores, self.ids, self.surface, self.byte_ids = {}, {}, [], {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.surface.append(b"")
            else:
                self.ids[piece], self.scores[piece] = i, model.get_score(i)
                self.surface.append(piece.replace("▁", " ").encode())
        self.unknown = model.unk_id()
        self.longest = max(map(len, self.ids), default=1)
        self._stable: dict[tuple[str, str], bool] = {}
        # Length of the longest piece by its first three characters; others have two at most.
        self._reach: dict[str, int] = {}
        for piece in self.ids:
            self._reach[piece[:3]] = max(len(piece), self._reach.get(piece[:3], 2))

    def _merged(self, text: str) -> list[str]:
        """Merge neighbours by best score until no merge is left."""
        parts, scores = list(text), self.scores
        while True:
            best, at = None, 0
            for k in range(len(parts) - 1):
                score = scores.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def stable(self, left: str, right: str) -> bool:
        """Whether the two pieces stay as they are when they stand side by side."""
        known = self._stable.get((left, right))
        if known is None:
            if len(self._stable) >= self.limit:
                self._stable.clear()
            known = self._stable[left, right] = self._merged(left + right) == [left, right]
        return known

    def last_end(self, text: str, start: int) -> int:
        """The furthest place where a piece of ``text`` that begins at ``start`` may end."""
        return min(len(text), start + self._reach.get(text[start : start + 3], 2))

    def is_piece(self, text: str) -> bool:
        return len(text) == 1 or text in self.ids

    def pieces(self, text: str) -> list[str]:
        """The only path of stable neighbours from one end of ``text`` to the other.

        The longest piece is tried first. No place is reached by two paths, so going
        back costs no more than trying every piece once.
        """
        ids, known, size, reach = self.ids, self._stable, len(text), self._reach
        path, before, start = [], None, 0
        end = min(size, reach.get(text[:3], 2))
        while start < size:
            piece = text[start:end]
            if piece in ids or end - start == 1:
                stable = before is None or known.get((before, piece))
                if stable or stable is None and self.stable(before, piece):
                    path.append(piece)
                    before, start = piece, end
                    end = min(size, start + reach.get(text[start : start + 3], 2))
                    continue
            elif end == start:
                start -= len(path.pop())
                before = path[-1] if path else None
            end -= 1
        return path

    def piece_ids(self, pieces: list[str]) -> list[int]:
        """Ids of pieces; a character the vocabulary lacks becomes its UTF-8 bytes."""
        found: list[int] = []
        for piece in pieces:
            own = self.ids.get(piece)
            if own is not None:
                found.append(own)
            else:
                found += [self.byte_ids.get(b, self.unknown) for b in piece.encode("utf-8", "surrogatepass")]
        return found

    def __missing__(self, unit: str) -> list[int]:
        found = self.piece_ids(self.pieces(unit))
        if len(unit) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[unit] = found
        return found


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> Vocabulary:
    return Vocabulary(model_file)


#: No piece continues past a word into white space, so each of these is encoded by itself.
_UNIT = re.compile("▁*[^▁\n]+|▁+|\n")


def escaped(text: str) -> str:
    """The text as the vocabulary sees it: a space in front, and spaces made visible."""
    return f"▁{text}".replace(" ", "▁") if text else ""


def encode_text(text: str, vocab: Vocabulary) -> list[int]:
    return list(chain.from_iterable(map(vocab.__getitem__, _UNIT.findall(escaped(text)))))


def decode_ids(ids, vocab: Vocabulary) -> str:
    """The text of ``ids``, without the space that encoding puts in front."""
    text = b"".join(map(vocab.surface.__getitem__, ids)).decode("utf-8", "replace")
    return text[1:] if text.startswith(" ") else text


# ---- chunks of a long text ------------------------------------------------------------------


def crossing(text: str, edge: int, vocab: Vocabulary) -> list[State]:
    """Places where a piece may lie that starts before ``edge`` and ends at or after it."""
    if edge == 0:
        return [(0, 0)]
    return [
        (start, end)
        for start in range(max(0, edge - vocab.longest), edge)
        for end in range(edge, min(len(text), start + vocab.longest) + 1)
        if vocab.is_piece(text[start:end])
    ]


def _reach(text: str, entries: list[State], right: int, vocab: Vocabulary) -> dict[State, int]:
    """For each piece place, the entries from which it can be reached, as bits of a number."""
    reached = {state: 1 << k for k, state in enumerate(entries)}
    ending: dict[int, list[State]] = {}
    for state in entries:
        ending.setdefault(state[1], []).append(state)
    for start in range(min((e for _, e in entries), default=right), right):
        if start not in ending:
            continue
        for end in range(start + 1, vocab.last_end(text, start) + 1):
            piece = text[start:end]
            if not vocab.is_piece(piece):
                continue
            bits = 0
            for before in ending[start]:
                if before[0] == before[1] or vocab.stable(text[before[0] : before[1]], piece):
                    bits |= reached[before]
            if bits:
                reached[start, end] = bits
                ending.setdefault(end, []).append((start, end))
    return reached


def transfer_matrix(text: str, left: int, right: int, vocab: Vocabulary) -> np.ndarray:
    """Max-plus matrix between the pieces crossing ``left`` and those crossing ``right``."""
    entries, exits = crossing(text, left, vocab), crossing(text, right, vocab)
    reached = _reach(text, entries, right, vocab)
    ways = [[0.0 if reached.get(x, 0) >> k & 1 else -np.inf for x in exits] for k in range(len(entries))]
    return np.array(ways).reshape(len(entries), len(exits))


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The associative product of two transfer matrices."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def edge_states(matrices: list[np.ndarray]) -> list[int]:
    """For every edge, first to last, the number of the piece that the whole text's path has there."""
    ahead = [np.zeros((1, 1))]
    for matrix in matrices:
        ahead.append(max_plus(ahead[-1], matrix))
    states = [int(ahead[-1][0].argmax())]
    for before, matrix in zip(ahead[-2::-1], matrices[::-1]):
        states.append(int((before[0] + matrix[:, states[-1]]).argmax()))
    return states[::-1]


def trace_chunk(text: str, left: int, right: int, entry: int, exit_: int, vocab: Vocabulary) -> list[str]:
    """Pieces after the one crossing ``left``, up to and with the one crossing ``right``."""
    first, last = crossing(text, left, vocab)[entry], crossing(text, right, vocab)[exit_]
    if first == last:
        return []
    places = _reach(text, [first], right, vocab)
    ending: dict[int, list[State]] = {}
    for place in places:
        ending.setdefault(place[1], []).append(place)
    path = [last]
    while path[-1][0] != first[1]:
        start, end = path[-1]
        path.append(
            next(p for p in ending[start] if p != first and vocab.stable(text[p[0] : p[1]], text[start:end]))
        )
    return [text[start:end] for start, end in path[::-1]]


def _encode_long(rows: DataFrame, model_file: str, chunk: int) -> DataFrame:
    """(row, ids) for (row, text): chunks become matrices, then edge pieces, then ids."""
    reach = vocabulary(model_file).longest  # so that a chunk sees all pieces that may cross its edges
    # A chunk takes about half a second, so each few get a task.
    tasks = 1 + int(rows.select(F.sum(F.char_length("text"))).first()[0] or 0) // (4 * chunk)
    cuts = F.posexplode(F.expr(f"sequence(0, char_length(t) - 1, {chunk})")).alias("part", "at")
    spaced = rows.select("row", F.concat(F.lit("▁"), F.translate("text", " ", "▁")).alias("t"))
    parts = spaced.select("row", "t", cuts).selectExpr(
        "row", "part", f"least(at, {reach}) AS left", f"least(char_length(t) - at, {chunk}) AS size",
        f"substring(t, at - least(at, {reach}) + 1, least(at, {reach}) + {chunk + reach}) AS t",
    )
    parts = materialize(parts.repartition(tasks, "row", "part"), "pieces-chunks")

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocab = vocabulary(model_file)
        for b in batches:
            found = [transfer_matrix(t, x, x + n, vocab) for t, x, n in zip(b["t"], b["left"], b["size"])]
            shape, ways = [m.shape[0] for m in found], [(m == 0).tobytes() for m in found]
            yield pd.DataFrame({"row": b["row"], "part": b["part"], "entries": shape, "ways": ways})

    def edges(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        ways = [np.frombuffer(w, dtype=bool).reshape(n, -1) for w, n in zip(group["ways"], group["entries"])]
        states = edge_states([np.where(w, 0.0, -np.inf) for w in ways])
        return pd.DataFrame({"row": group["row"], "part": group["part"], "first": states[:-1], "last": states[1:]})

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocab = vocabulary(model_file)
        for b in batches:
            ids = [
                vocab.piece_ids(trace_chunk(t, x, x + n, i, j, vocab))
                for t, x, n, i, j in zip(b["t"], b["left"], b["size"], b["first"], b["last"])
            ]
            yield pd.DataFrame({"row": b["row"], "part": b["part"], "ids": ids})

    ways = parts.mapInPandas(matrices, "row bigint, part int, entries int, ways binary")
    crossed = ways.groupBy("row").applyInPandas(edges, "row bigint, part int, first int, last int")
    known = parts.join(crossed, ["row", "part"]).repartition(tasks, "row", "part")
    traced = known.mapInPandas(trace, "row bigint, part int, ids array<int>")
    in_order = F.array_sort(F.collect_list(F.struct("part", "ids")))
    return traced.groupBy("row").agg(F.flatten(F.transform(in_order, lambda p: p["ids"])).alias("ids"))


def encode(docs: DataFrame, model_file: str, chunk: int = CHUNK) -> DataFrame:
    """(doc_id, text, ids, restored) for every row of ``docs``, with the ids that the SentencePiece library would give.

    ``model_file`` is a byte-pair model without text normalisation. ``restored``
    tells whether decoding the ids gives the text back. Null texts come back as
    empty ones, which have no ids. Rows that repeat are encoded again; an empty
    table gives an empty result.
    """

    @F.pandas_udf("ids array<int>, restored boolean")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocab = vocabulary(model_file)
        for batch in batches:
            # Small results, because ids take more memory than their text.
            for start in range(0, len(batch), 250):
                texts = batch.iloc[start : start + 250]
                ids = [encode_text(t, vocab) for t in texts]
                restored = [decode_ids(i, vocab) == t for i, t in zip(ids, texts)]
                yield pd.DataFrame({"ids": [np.array(i, dtype=np.int32) for i in ids], "restored": restored})

    texts = docs.select("doc_id", whole_text().alias("text"))
    short = texts.filter(F.char_length("text") <= chunk).withColumn("found", encoded("text")).select("doc_id", "text", "found.*")
    giant = texts.filter(F.char_length("text") > chunk).withColumn("row", F.monotonically_increasing_id())
    giant = materialize(giant, "pieces-giant")
    joined = giant.join(_encode_long(giant, model_file, chunk), "row").drop("row")
    return short.unionByName(joined.withColumn("restored", decoded("ids", model_file) == F.col("text")))


def decoded(ids: str, model_file: str) -> Column:
    """The text of a column of piece ids; null for null."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocab = vocabulary(model_file)
        for rows in batches:
            yield pd.Series([None if r is None else decode_ids(r.tolist(), vocab) for r in rows], dtype=object)

    return text(F.col(ids))
