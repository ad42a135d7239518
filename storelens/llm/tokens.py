"""Byte-level BPE: texts to token ids and back, with the vocabulary of a tokenizer file."""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.texts import Shared, ship_package, with_result

#: How byte-level tokenizers split a text into words before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Words of more bytes are merged with a heap, since scanning them would take quadratic time.
SHORT = 64
#: Words, and as many stretches between spaces, whose ids a Python worker keeps; a full store starts anew.
KEPT = 150_000
#: Characters of text whose new words are merged together.
TOGETHER = 500_000
#: White space that belongs to more than one stretch between spaces.
_LOOSE_SPACE = regex.compile(r" (?:\s|$)")
_NONE = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec:
    """Encoder and decoder for one vocabulary; ids are handled as packed 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        self.words: dict[str, bytes] = {}
        self.stretches: dict[str, bytes] = {}
        spec = json.loads(tokenizer_json)
        model, split = spec["model"], spec["pre_tokenizer"]
        if (model["type"], split["type"], split["add_prefix_space"], spec["normalizer"]) != ("BPE", "ByteLevel", False, None):
            raise ValueError("only byte-level BPE without normalizer or prefix space is supported")
        letters = byte_letters()
        raw = {token: bytes(letters[c] for c in token) for token in model["vocab"]}
        self.bytes_of = {i: raw[token] for token, i in model["vocab"].items()}
        self.id_of_byte = np.array([model["vocab"][c] for c, _ in sorted(letters.items(), key=lambda x: x[1])])
        self.rank: dict[tuple[int, int], int] = {}
        self.made: list[int] = []
        for pair in model["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[model["vocab"][left], model["vocab"][right]] = len(self.made)
            self.made.append(model["vocab"][left + right])
        self.size = max(self.bytes_of) + 1
        self.results = np.array([*self.made, -1])
        pairs = np.array([a * self.size + b for a, b in self.rank])
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours, or a large number where they cannot be merged."""
        pairs = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.order[at], _NONE)

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of words of one length, merged side by side: a row of parts and a row of ranks for each.

        Each step scans every row for its least rank (leftmost first), deletes the boundary there and
        refreshes the neighbouring ranks. Rows without a possible merge are done.
        """
        done: list[bytes] = [b""] * len(words)
        parts = self.id_of_byte[np.frombuffer(b"".join(words), np.uint8)].reshape(len(words), -1)
        ranks, names = self._ranks(parts[:, :-1], parts[:, 1:]), np.arange(len(words))
        while len(names):
            least = ranks.min(axis=1, initial=_NONE)
            for name, ids in zip(names[least == _NONE], parts[least == _NONE].astype("<u4")):
                done[name] = ids.tobytes()
            names, parts, ranks, least = (x[least < _NONE] for x in (names, parts, ranks, least))
            if not len(names):
                break
            rows, i = np.arange(len(names)), ranks.argmin(axis=1)
            parts[rows, i] = self.results[least]
            keep = np.ones(parts.shape, bool)
            keep[rows, i + 1] = False
            parts = parts[keep].reshape(len(names), -1)
            keep = np.ones(ranks.shape, bool)
            keep[rows, i] = False
            ranks = ranks[keep].reshape(len(names), -1)
            for first in (i - 1, i):
                some = (first >= 0) & (first < ranks.shape[1])
                r, c = rows[some], first[some]
                ranks[r, c] = self._ranks(parts[r, c], parts[r, c + 1])
        return done

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges, with the ranks in a heap and the parts in a linked list."""
        n = len(parts)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := self.rank.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            least, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j >= n or self.rank.get((parts[i], parts[j])) != least:
                continue
            parts[i], parts[j], after[i] = self.made[least], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < n and (r := self.rank.get((parts[a], parts[after[a]]))) is not None:
                    heapq.heappush(heap, (r, a))
        return [p for p in parts if p >= 0]

    def _learn(self, words: set[str]) -> None:
        """Store the ids of new words."""
        by_length = defaultdict(list)
        for word in words.difference(self.words):
            by_length[len(raw := word.encode("utf-8", "replace"))].append((word, raw))
        for length, new in by_length.items():
            if length <= SHORT:
                self.words.update(zip((w for w, _ in new), self._merge([raw for _, raw in new]), strict=True))
            else:
                for word, raw in new:
                    self.words[word] = np.array(self._merge_long(self.id_of_byte[[*raw]].tolist()), "<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The token ids of each text; the names of special tokens become those tokens."""
        at = 0
        while at < len(texts):
            end, size = at + 1, len(texts[at])
            while end < len(texts) and size + len(texts[end]) <= TOGETHER:
                size += len(texts[end])
                end += 1
            yield from self._encode(texts[at:end])
            at = end

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        if len(self.words) > KEPT or len(self.stretches) > KEPT:
            self.words, self.stretches = {}, {}
        split, words, stretches = [], set(), set()
        for text in texts:
            pieces = self.specials.split(text) if self.specials else [text]
            for k, piece in enumerate(pieces):
                if k % 2:
                    pieces[k] = [], [], self.special[piece].to_bytes(4, "little")
                    continue
                # Unless white space runs on, a word begins at every space.
                first, *rest = [piece] if _LOOSE_SPACE.search(piece) else piece.split(" ")
                pieces[k] = WORDS.findall(first), rest, b""
                words.update(pieces[k][0])
                stretches.update(rest)
            split.append(pieces)
        new = [(stretch, WORDS.findall(" " + stretch)) for stretch in stretches.difference(self.stretches)]
        self._learn(words.union(*(parts for _, parts in new)))
        word, stretch = self.words.__getitem__, self.stretches.__getitem__
        self.stretches.update((text, b"".join(map(word, parts))) for text, parts in new)
        for pieces in split:
            packed = [ids for first, rest, special in pieces for ids in (*map(word, first), *map(stretch, rest), special)]
            yield np.frombuffer(b"".join(packed), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _shared(documents: DataFrame, tokenizer_file: str) -> Shared:
    with open(tokenizer_file, encoding="utf-8") as file:
        return Shared(documents.sparkSession, file.read(), Codec)


def encode(documents: DataFrame, tokenizer_file: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """Add array ``out`` with the token ids of each whole text; null and empty texts have none.

    ``tokenizer_file`` is a local tokenizer.json that the driver reads and sends to the executors.
    """
    shared = _shared(documents, tokenizer_file)

    def work(texts):
        return ((ids.astype(np.int32),) for ids in shared.get().encode(texts))

    return with_result(documents, out, text, "ids array<int>", work, free=True).withColumn(out, F.col(f"{out}.ids"))


def decode(documents: DataFrame, tokenizer_file: str, ids: str = "token_ids", out: str = "text") -> DataFrame:
    """Add ``out``, the text of each array of token ids; a column of that name is replaced, and null stays null."""
    shared = _shared(documents, tokenizer_file)
    ship_package(documents.sparkSession)

    @F.pandas_udf("string")
    def run(rows: pd.Series) -> pd.Series:
        codec = shared.get()
        return pd.Series([None if row is None else codec.decode(row) for row in rows], dtype=object)

    return documents.withColumn(out, run(F.col(ids).cast("array<int>")))


def round_trip(documents: DataFrame, tokenizer_file: str, text: str = "text", out: str = "tokens") -> DataFrame:
    """Encode each text, decode the ids again, and add struct ``out`` with digests of both.

    Fields: ``n_tokens``, ``ids_sha256`` (ids as little-endian 32-bit integers) and ``decoded_sha256``
    (UTF-8). They show whether two runs or two libraries agree, without storing the tokens.
    """
    shared = _shared(documents, tokenizer_file)

    def work(texts):
        codec = shared.get()
        for ids in codec.encode(texts):
            yield len(ids), sha256(ids.tobytes()).hexdigest(), sha256(codec.decode(ids).encode()).hexdigest()

    return with_result(documents, out, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", work)
