"""An n-gram language model in compact trie levels, trained and applied by Spark.

Words are numbered by their place among the hashes of all words, which are kept
in Elias-Fano coding. The n-grams lie in sections, one for each range of first
words; a word with very many occurrences has several, among which its successors
are dealt. Every level of a section is a list of successors, context after
context, with a rising sequence of pointers from contexts to their successors.
Looking up a word after a context searches the successors of that context alone.
Beside them lie probabilities and back-off weights in 16 bits each.

One task counts and writes a section. N-grams travel to it as packed arrays, and
tasks that use the model map its files in the shared folder into memory.

Probabilities are interpolated with absolute discounting down to the add-one
word distribution, so every text has one. All n-grams are kept, also those seen
once, which are most of them. Up to two billion different words fit.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.llm.common import LOWER_AZ, materialize, whole_text
from grantlake.llm.elias_fano import EliasFano, encode
from grantlake.llm.shared_files import map_arrays, write_arrays
from grantlake.session import new_run_folder

#: Stands for the end of a text, which is also the context of its first word. No word has white space.
END = b"\n"

DISCOUNT = 0.75

#: Words in one file of the vocabulary, and tokens of the training texts whose n-grams make up one section.
WORDS_PER_FILE, TOKENS_PER_SECTION = 2_000_000, 1_000_000

#: Quantised values are powers of ten in steps of 1 / STEPS; the highest code means nothing is left.
STEPS, NOTHING = 4096, 65535

_VALUES = np.append(10.0 ** (np.arange(NOTHING) / -STEPS), 0.0)


def quantised(values: np.ndarray) -> np.ndarray:
    """16-bit codes of numbers in [0, 1]; exact to about 0.03 percent above 1e-15."""
    with np.errstate(divide="ignore"):
        codes = np.rint(-np.log10(np.maximum(values, 0)) * STEPS)
    return np.where(values > 0, np.clip(codes, 0, NOTHING - 1), NOTHING).astype(np.uint16)


@dataclass(frozen=True)
class WordFiles:
    """The files of the vocabulary in the order of their hashes, with the tokens counted in each."""

    first_hashes: tuple[int, ...] = ()
    sizes: tuple[int, ...] = ()
    tokens: tuple[int, ...] = ()
    files: tuple[str, ...] = ()


@dataclass(frozen=True)
class NgramModel:
    """``sections`` holds the start of each section's file names; a level's number follows.

    ``split`` lists the words whose successors lie in several sections, with their number.
    """

    order: int
    words: WordFiles
    section_tokens: int
    sections: tuple[str, ...] = ()
    split: tuple[tuple[int, int], ...] = ()

    @property
    def tokens(self) -> int:
        return sum(self.words.tokens)

    @property
    def vocabulary(self) -> int:
        return sum(self.words.sizes)


class Words(dict):
    """The number of each word, -1 if it is unknown."""

    limit = 400_000

    def __init__(self, words: WordFiles):
        super().__init__()
        self._firsts = np.array(words.first_hashes, dtype=np.int64)
        self._places = np.concatenate(([0], np.cumsum(words.sizes))).astype(np.int64)
        self._tokens = np.concatenate(([0], np.cumsum(words.tokens))).astype(np.int64)
        self._arrays = [map_arrays(f) for f in words.files]
        self._hashes = [EliasFano(a) for a in self._arrays]

    def numbers(self, texts: list[list[bytes]]) -> np.ndarray:
        """Numbers of all words of ``texts``, one after the other."""
        if len(self) > self.limit:
            self.clear()
        new = list(set(chain.from_iterable(texts)).difference(self))
        if new:
            self.update(zip(new, self._find(hashed(new)).tolist()))
        return np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.int64, sum(map(len, texts)))

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        out = np.full(len(hashes), -1, np.int64)
        file = np.searchsorted(self._firsts, hashes, side="right") - 1
        for k in np.unique(file[file >= 0]):
            here = np.flatnonzero(file == k)
            place = self._hashes[k].find(hashes[here])
            out[here] = np.where(place >= 0, place + self._places[k], -1)
        return out

    def spans(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words before each known word, and of that word itself."""
        before, counts = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
        file = np.searchsorted(self._places, numbers, side="right") - 1
        for k in range(len(self._arrays)):
            here = np.flatnonzero(file == k)
            place, ends = numbers[here] - self._places[k], self._arrays[k]["before"]
            before[here] = ends[place] + self._tokens[k]
            counts[here] = ends[place + 1] - ends[place]
        return before, counts

    def sections(self, first: np.ndarray, second: np.ndarray, tokens: int) -> np.ndarray:
        """The section of each pair of words. Numbers follow hashes, so they deal successors evenly."""
        before, counts = self.spans(first)
        section = before // tokens
        return section + second % ((before + counts - 1) // tokens - section + 1)


def hashed(words: list[bytes]) -> np.ndarray:
    """63-bit hashes, so that they are positive in Spark's long columns too."""
    return np.fromiter((xxhash.xxh64_intdigest(w) >> 1 for w in words), np.int64, len(words))


def tokens_of(text: str) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, then the end of the text."""
    return [*text.encode("utf-8", "surrogatepass").translate(LOWER_AZ).split(), END]


def _blocks(batches: Iterator[pd.DataFrame], size: int = 4_000_000) -> Iterator[tuple[pd.DataFrame, list[list[bytes]]]]:
    """The rows of ``batches`` with their tokens, in parts of about ``size`` characters."""
    for batch in batches:
        part = np.cumsum([len(t) for t in batch["text"]], dtype=np.int64) // size
        for _, rows in batch.groupby(part, sort=False):
            yield rows, [tokens_of(t) for t in rows["text"]]


def _starts(texts: list[list[bytes]]) -> np.ndarray:
    return np.concatenate(([0], np.cumsum([len(t) for t in texts])[:-1])).astype(np.int64)


def _shifted(values: np.ndarray, starts: np.ndarray, first) -> np.ndarray:
    """What stands one token earlier; ``first`` at the start of a text."""
    before = np.concatenate(([first], values[:-1]))
    before[starts] = first
    return before


def _count_words(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for _, block in _blocks(batches):
            seen.update(chain.from_iterable(block))
            if len(seen) > 1_000_000:
                yield pd.DataFrame({"hash": hashed(list(seen)), "n": list(seen.values())})
                seen.clear()
        yield pd.DataFrame({"hash": hashed(list(seen)), "n": np.array(list(seen.values()), dtype=np.int64)})

    return texts.mapInPandas(count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))


def _write_words(texts: DataFrame, folder: str) -> WordFiles:
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if parts:
            hashes, n = (np.concatenate([p[c].to_numpy(np.int64) for p in parts]) for c in ("hash", "n"))
            file = f"{folder}/{uuid.uuid4().hex}"
            write_arrays(file, encode(hashes) | {"before": np.concatenate(([0], np.cumsum(n)))})
            yield pd.DataFrame({"first": hashes[:1], "size": [len(hashes)], "tokens": [n.sum()], "file": [file]})

    counts = materialize(_count_words(texts), "word-counts")
    files = max(1, math.ceil(counts.count() / WORDS_PER_FILE))
    ordered = counts.repartitionByRange(files, "hash").sortWithinPartitions("hash")
    found = ordered.mapInPandas(write, "first long, size long, tokens long, file string").collect()
    return WordFiles(*(tuple(column) for column in zip(*sorted(tuple(r) for r in found))))


def _distinct(grams: np.ndarray, n: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The different columns of ``grams`` in order, with the sums of ``n``."""
    place = grams[0]
    for row in grams[1:]:
        _, first, place = np.unique(place << width | row, return_index=True, return_inverse=True)
    return grams[:, first], np.bincount(place, n, len(first)).astype(np.int64)


def _packed_grams(texts: DataFrame, model: NgramModel, width: int) -> DataFrame:
    """(section, grams): different n-grams and their counts, each as a matrix with one n-gram per column.

    An n-gram starts before every token. Where the text ends earlier, the number after the last word's fills it up.
    """
    none = model.vocabulary

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Words(model.words)
        end = words.numbers([[END]])[0]
        for _, block in _blocks(batches):
            ids, starts = words.numbers(block), _starts(block)
            rows = [_shifted(ids, starts, end), ids]
            for _ in range(model.order - 2):
                later = np.append(rows[-1][1:], none)
                later[np.append(starts[1:], len(ids)) - 1] = none
                rows.append(later)
            grams, n = _distinct(np.stack(rows), np.ones(len(ids)), width)
            section = words.sections(grams[0], grams[1], model.section_tokens)
            by_section = np.argsort(section, kind="stable")
            packed = np.vstack((grams, n)).astype(np.uint32)[:, by_section]
            found, cuts = np.unique(section[by_section], return_index=True)
            yield pd.DataFrame({"section": found, "grams": [p.tobytes() for p in np.split(packed, cuts[1:], axis=1)]})

    return texts.mapInPandas(pack, "section bigint, grams binary")


def _write_levels(words: Words, grams: np.ndarray, n: np.ndarray, width: int, none: int, file: str) -> np.ndarray:
    """Write every level of a section; returns how many successors each of its first words has here."""
    place, first = grams[0], int(grams[0].min())
    context_counts = words.spans(np.arange(first, int(place.max()) + 1))[1]
    for level in range(len(grams) - 1):
        keys, at = np.unique(place << width | grams[level + 1], return_inverse=True)
        counts = np.bincount(at, n, len(keys)).astype(np.int64)
        contexts = (keys >> width) - first
        successors = np.bincount(contexts, minlength=len(context_counts))
        weights = np.where(successors > 0, DISCOUNT * successors / context_counts, 1.0)
        shares = (counts - DISCOUNT) / context_counts[contexts]
        write_arrays(f"{file}-{level}", encode(keys, width) | {"shares": quantised(shares), "weights": quantised(weights)})
        if level == 0:
            first_successors = successors
        more = np.flatnonzero(grams[level + 2] < none) if level + 2 < len(grams) else []
        grams, n, place, first, context_counts = grams[:, more], n[more], at[more], 0, counts
    return first_successors


def train(docs: DataFrame, order: int = 2, section_tokens: int = TOKENS_PER_SECTION) -> NgramModel:
    """Learn from every text of ``docs``; the driver handles only the list of files."""
    texts, folder = docs.select(whole_text().alias("text")), new_run_folder(docs.sparkSession, "ngrams")
    model = NgramModel(order, _write_words(texts, folder), section_tokens)
    none, width = model.vocabulary, model.vocabulary.bit_length()
    if order < 2 or not none:
        return model

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        packed = [np.frombuffer(g, np.uint32).reshape(order + 1, -1) for g in rows["grams"]]
        *grams, n = np.concatenate(packed, axis=1).astype(np.int64)
        words, file = Words(model.words), f"{folder}/{uuid.uuid4().hex}"
        successors = _write_levels(words, np.stack(grams), n, width, none, file)
        numbers = np.arange(len(successors)) + grams[0].min()
        before, counts = words.spans(numbers)
        split = before // section_tokens < (before + counts - 1) // section_tokens
        return pd.DataFrame(
            {
                "section": rows["section"][:1],
                "file": [file],
                "split": [numbers[split].tolist()],
                "successors": [successors[split].tolist()],
            }
        )

    kind = "section bigint, file string, split array<bigint>, successors array<bigint>"
    found = _packed_grams(texts, model, width).groupBy("section").applyInPandas(write, kind).collect()
    files, split = {r["section"]: r["file"] for r in found}, Counter()
    for r in found:  # a section has at most two such words, its first and its last
        split.update(dict(zip(r["split"], r["successors"])))
    sections = tuple(files.get(k, "") for k in range(model.tokens // section_tokens + 1))
    return replace(model, sections=sections, split=tuple(sorted(split.items())))


@lru_cache(maxsize=4096)
def _level(file: str) -> tuple[dict[str, np.ndarray], EliasFano]:
    arrays = map_arrays(file)
    return arrays, EliasFano(arrays)


class Scorer:
    """Applies a model to blocks of tokenized texts."""

    def __init__(self, model: NgramModel):
        self._model, self._words = model, Words(model.words)
        self._end = int(self._words.numbers([[END]])[0])
        self._width = model.vocabulary.bit_length()
        self._split = np.array(model.split, dtype=np.int64).reshape(-1, 2).T

    def _successors(self, level: int, section: np.ndarray, contexts: np.ndarray, ids: np.ndarray):
        """Place of each word among the successors of its context (-1: none), its share, and the context's weight."""
        places = np.full(len(ids), -1, np.int64)
        shares, weights = np.zeros(len(ids)), np.ones(len(ids))
        known = np.flatnonzero(contexts >= 0)
        known = known[np.argsort(section[known], kind="stable")]
        found, cuts = np.unique(section[known], return_index=True)
        for k, rows in zip(found.tolist(), np.split(known, cuts[1:])):
            if not self._model.sections[k]:
                continue
            arrays, successors = _level(f"{self._model.sections[k]}-{level}")
            first = int(arrays["head"][3]) >> self._width if level == 0 else 0
            rows = rows[(contexts[rows] >= first) & (contexts[rows] < first + len(arrays["weights"]))]
            weights[rows] = _VALUES[arrays["weights"][contexts[rows] - first]]
            rows = rows[ids[rows] >= 0]
            asked, back = np.unique(contexts[rows] << self._width | ids[rows], return_inverse=True)
            place = successors.find(asked)
            share = np.where(place >= 0, _VALUES[arrays["shares"][place]], 0.0) if len(place) else np.zeros(0)
            places[rows], shares[rows] = place[back], share[back]
        return places, shares, weights

    def _split_weights(self, contexts: np.ndarray, weights: np.ndarray) -> None:
        """Put in the weights of words whose successors lie in several sections."""
        numbers, successors = self._split
        if len(numbers):
            at = np.minimum(np.searchsorted(numbers, contexts), len(numbers) - 1)
            here = np.flatnonzero(numbers[at] == contexts)
            weights[here] = DISCOUNT * successors[at[here]] / self._words.spans(contexts[here])[1]

    def log_probabilities(self, block: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: its count in training, the add-one log10 probability and the model's."""
        ids, starts = self._words.numbers(block), _starts(block)
        counts, known = np.zeros(len(ids), np.int64), np.flatnonzero(ids >= 0)
        counts[known] = self._words.spans(ids[known])[1]
        base = (counts + 1) / (self._model.tokens + self._model.vocabulary + 1)
        p = base
        if self._model.sections:
            contexts = _shifted(ids, starts, self._end)
            section, inside = np.zeros(len(ids), np.int64), np.flatnonzero(contexts >= 0)
            section[inside] = self._words.sections(contexts[inside], ids[inside], self._model.section_tokens)
            for level in range(self._model.order - 1):
                places, shares, weights = self._successors(level, section, contexts, ids)
                if level == 0:
                    self._split_weights(contexts, weights)
                p = shares + weights * p
                contexts, section = _shifted(places, starts, -1), _shifted(section, starts, 0)
        return counts, np.log10(base), np.log10(p)


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for every row of ``docs``.

    ``score`` is the log10 probability of the whole text and its end,
    ``base_score`` the same under add-one word frequencies alone, and
    ``n_known`` the number of tokens seen in training. Null texts count as
    empty, which leaves the end of the text to score.
    """

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model)
        for rows, block in _blocks(batches):
            starts, (counts, base, p) = _starts(block), scorer.log_probabilities(block)
            yield pd.DataFrame(
                {
                    "doc_id": rows["doc_id"].reset_index(drop=True),
                    "n_tokens": [len(t) for t in block],
                    "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
                    "base_score": np.add.reduceat(base, starts),
                    "score": np.add.reduceat(p, starts),
                }
            )

    texts = docs.select("doc_id", whole_text().alias("text"))
    kind = dict(texts.dtypes)["doc_id"]
    return texts.mapInPandas(of, f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
