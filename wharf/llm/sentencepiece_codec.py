"""SentencePiece BPE encoding and decoding of text columns by vectorised merge rounds.

Texts are cut into words at the places where no vocabulary piece can cross, so each distinct
word is encoded once per batch.  All new words of a batch form one flat array of symbols.  A
round looks up the rank of every adjacent pair, takes each word's smallest rank, merges its
leftmost occurrences at the same time, and drops finished words from the array; rounds end when
no pair is left.  A very long word, such as a file in base64, would take many rounds over all of
its symbols; its pairs wait in a queue instead, and a merge renews only those beside it.

Ids are packed as little-endian unsigned 32-bit integers, the layout that training loaders map
from disk.  A null text encodes like an empty one; null ids decode to an empty text.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
NO_RANK = np.int64(1) << 40
#: Words that one worker remembers; beyond it the memory starts afresh, which costs time only.
REMEMBERED_WORDS = 200_000
#: Longer words are not remembered, and words beyond the second length are merged by a queue.
REMEMBERED_CHARS, LONG_WORD = 64, 2000
#: Characters whose words are looked up together.
CHUNK_CHARS = 1 << 18


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    """One replacement character for each byte that belongs to no valid character."""
    return "�" * (error.end - error.start), error.end


class PieceCodec:
    """Encoder and decoder of one BPE model with byte fallback.

    ``model`` is the content of a model file.  Models that normalise more than the space sign
    are refused, because their texts would encode differently.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        if library.normalize(" Éa  b\n") != f"{SPACE * 2}Éa{SPACE * 2}b\n":
            raise ValueError("only models with identity normalisation and a leading space are supported")
        size = library.vocab_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))
                 for i in range(size)]
        if not all(library.is_byte(i) for i in byte_ids):
            raise ValueError("only models with byte fallback are supported")
        self.begin, self.end, self.size = library.bos_id(), library.eos_id(), size
        self.byte_ids = np.array(byte_ids, np.int64)
        self._read_pairs(library, pieces, plain)
        self._read_surfaces(library, pieces, plain, byte_ids)
        joined = {c for p, ok in zip(pieces, plain) if ok and len(p) > 1 for c in p}
        crossing = any(SPACE in p.lstrip(SPACE) for p, ok in zip(pieces, plain) if ok)
        alone = "\n" if "\n" not in joined else ""
        self.words = re.compile(".+" if crossing else f"{alone or '(?!)'}|{SPACE}*[^{SPACE}{alone}]+|{SPACE}+", re.DOTALL)
        self.known: dict[str, bytes] = {}

    def _read_pairs(self, library, pieces: list[str], plain: list[bool]) -> None:
        """Tables of the pairs that merge: sorted pair keys, the piece each makes, ranks of pieces."""
        size = self.size
        symbols = {p: i for i, p in enumerate(pieces) if plain[i]}
        for piece in [p for p in symbols if len(p) > 1]:
            for char in piece:
                symbols.setdefault(char, size + ord(char))
        self.symbol_of_char = np.arange(0x110000, dtype=np.int64) + size
        for piece, i in symbols.items():
            if len(piece) == 1:
                self.symbol_of_char[ord(piece)] = i
        scores = np.array([library.get_score(i) for i in range(size)])
        distinct, counts = np.unique(-scores[plain], return_counts=True)
        self.rank = np.searchsorted(distinct, -scores)
        self.width = size + 0x110000
        pairs = {}
        for piece, i in symbols.items():
            if i < size:
                for cut in range(1, len(piece)):
                    left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                    if left is not None and right is not None:
                        pairs[left * self.width + right] = i
        self.keys = np.array(sorted(pairs), np.int64)
        self.made = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.merges = {k: (int(self.rank[m]), m) for k, m in zip(self.keys.tolist(), self.made.tolist())}
        # Equal pairs of a word may merge together unless that could make a pair that goes first.
        tied = counts[np.minimum(self.rank, len(counts) - 1)] > 1
        self.one_by_one = tied.copy()
        for part in (self.keys // self.width, self.keys % self.width):
            own = part < size
            early = self.rank[self.made[own]] <= self.rank[part[own]]
            self.one_by_one[part[own][early]] = True

    def _read_surfaces(self, library, pieces: list[str], plain: list[bool], byte_ids: list[int]) -> None:
        """The bytes that each id adds to a decoded text."""
        self.surface = [p.replace(SPACE, " ").encode() if ok else b"" for p, ok in zip(pieces, plain)]
        self.surface[library.unk_id()] = " ⁇ ".encode()
        for value, i in enumerate(byte_ids):
            self.surface[i] = bytes([value])
        self.leading_space = np.array([ok and p.startswith(SPACE) for p, ok in zip(pieces, plain)])
        self.silent = np.array([library.is_control(i) for i in range(self.size)])

    def merge(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word."""
        if not words:
            return []
        symbols = self.symbol_of_char[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        finished = []
        while symbols.size:
            key = symbols[:-1] * self.width + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            merges = (self.keys[at] == key) & (word[1:] == word[:-1])
            rank = np.full(symbols.size, NO_RANK)
            rank[:-1][merges] = self.rank[self.made[at[merges]]]
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, symbols.size]))
            hits = np.flatnonzero((rank == best) & (best < NO_RANK))
            made = self.made[at[hits]]
            first = np.r_[True, word[hits[1:]] != word[hits[:-1]]][: hits.size]
            run = np.r_[True, np.diff(hits) != 1][: hits.size] | first
            run_start = hits[np.maximum.accumulate(np.where(run, np.arange(hits.size), 0))]
            chosen = np.where(self.one_by_one[made], first, (hits - run_start) % 2 == 0)
            symbols[hits[chosen]] = made[chosen]
            live = best < NO_RANK
            finished.append((word[~live], symbols[~live]))
            live[hits[chosen] + 1] = False
            symbols, word = symbols[live], word[live]
        word, symbols = (np.concatenate(x) for x in zip(*finished))
        order = np.argsort(word, kind="stable")
        return self._pack(word[order], symbols[order], len(words))

    def merge_long(self, word: str) -> bytes:
        """Packed ids of one word, merged pair by pair: the smallest rank first, of equal ones the leftmost."""
        symbols = self.symbol_of_char[np.frombuffer(word.encode("utf-32-le"), np.uint32)].tolist()
        n, width, merges = len(symbols), self.width, self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        found = (merges.get(a * width + b) for a, b in zip(symbols, symbols[1:]))
        queue = [(pair[0], at) for at, pair in enumerate(found) if pair]
        heapq.heapify(queue)
        while queue:
            rank, at = heapq.heappop(queue)
            right = after[at]
            # Merged symbols are -1, which is in no pair.
            pair = merges.get(symbols[at] * width + symbols[right]) if symbols[at] >= 0 and right < n else None
            if pair is None or pair[0] != rank:
                continue
            symbols[at], symbols[right], after[at] = pair[1], -1, after[right]
            if after[at] < n:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < n:
                    new = merges.get(symbols[left] * width + symbols[after[left]])
                    if new:
                        heapq.heappush(queue, (new[0], left))
        left = np.array([s for s in symbols if s >= 0], np.int64)
        return self._pack(np.zeros(left.size, np.int64), left, 1)[0]

    def _pack(self, word: np.ndarray, symbols: np.ndarray, n_words: int) -> list[bytes]:
        """Replace characters without a piece by their bytes, then cut the ids by word."""
        missing = np.flatnonzero(symbols >= self.size)
        if missing.size:
            code = symbols[missing] - self.size
            length = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
            repeat = np.ones(symbols.size, np.int64)
            repeat[missing] = length
            place = (np.cumsum(repeat) - repeat)[missing]
            symbols, word = np.repeat(symbols, repeat), np.repeat(word, repeat)
            for char in np.unique(code):
                where = place[code == char]
                for k, value in enumerate(chr(char).encode()):
                    symbols[where + k] = self.byte_ids[value]
        packed = symbols.astype("<u4").tobytes()
        cuts = (np.searchsorted(word, np.arange(n_words + 1)) * 4).tolist()
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text, with the begin and end ids."""
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.begin, self.end))
        out, waiting, chars = [], [], 0
        for k, text in enumerate(texts):
            waiting.append(self.words.findall(SPACE + text.replace(" ", SPACE)) if text else [])
            chars += len(text or "")
            if chars >= CHUNK_CHARS or k == len(texts) - 1:
                if len(self.known) > REMEMBERED_WORDS:
                    self.known.clear()
                new = set().union(*waiting).difference(self.known)
                short = [w for w in new if len(w) <= LONG_WORD]
                self.known.update(zip(short, self.merge(short)))
                self.known.update((w, self.merge_long(w)) for w in new if len(w) > LONG_WORD)
                out += [b"".join([begin, *map(self.known.__getitem__, words), end]) for words in waiting]
                for word in [w for w in new if len(w) > REMEMBERED_CHARS]:
                    del self.known[word]
                waiting, chars = [], 0
        return out

    def decode(self, packed: bytes | None) -> str:
        """The text of packed ids: one leading space goes, control ids are silent."""
        ids = np.frombuffer(packed or b"", "<u4").astype(np.int64)
        text = b"".join(map(self.surface.__getitem__, ids.tolist()))
        spoken = np.flatnonzero(~self.silent[ids[:16]]) if ids.size else ids
        if not spoken.size and ids.size > 16:
            spoken = np.flatnonzero(~self.silent[ids])
        if spoken.size and self.leading_space[ids[spoken[0]]]:
            text = text[1:]
        codecs.register_error("each_byte", _each_byte)
        return text.decode("utf-8", "each_byte")


@lru_cache(maxsize=2)
def codec_of(model: bytes) -> PieceCodec:
    """The codec of a model, built once in each Python process."""
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    """Content of a model file, under a megabyte for common vocabularies; tasks carry it along."""
    with open(path, "rb") as file:
        return file.read()


def use_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send ``rows`` texts at a time to Python workers, which hold a whole batch and its results in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def encoder(model: bytes) -> Callable[[Column], Column]:
    """A column function from text to packed ids."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = codec_of(model)
        for texts in batches:
            yield pd.Series(codec.encode(texts.tolist()), dtype=object)

    return encode


def decoder(model: bytes) -> Callable[[Column], Column]:
    """A column function from packed ids to text."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = codec_of(model)
        for ids in batches:
            yield pd.Series([codec.decode(x) for x in ids], dtype=object)

    return decode


def encode_documents(docs: DataFrame, model: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the packed ids of ``text`` in column ``ids``, which replaces one of that name."""
    return docs.withColumn(ids, encoder(model)(F.col(text)))


def decode_documents(docs: DataFrame, model: bytes, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of packed ``ids`` in column ``text``, which replaces one of that name."""
    return docs.withColumn(text, decoder(model)(F.col(ids)))
