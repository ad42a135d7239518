"""Find and remove benchmark passages in training texts.

The words of the benchmark items form a generalised suffix automaton. Training words are streamed
through it; the length of the longest match that ends at each word shows where a text repeats an item.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.texts import Shared, cut, free_name, with_result, with_text

WINDOW = 10
#: Words of benchmark text in one automaton; a larger benchmark gets several, used one after another.
BLOCK_WORDS = 300_000
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_IS_WORD = rb"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
# Upper-case letters become lower-case ones, and every byte outside words a space.
_NORMAL = bytes(b if b in _IS_WORD else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words(text: str) -> list[bytes]:
    """Runs of letters and digits, A-Z in lower case; characters beyond ASCII belong to words."""
    return text.encode("utf-8", "surrogatepass").translate(_NORMAL).split()


class Automaton:
    """All word sequences of the items, with the items that hold each window."""

    def __init__(self, items: list[tuple[str, list[bytes]]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, item in items:
            last = 0
            for word in item:
                last = self._extend(last, word)
        self.windows: dict[int, set[str]] = {}
        self.short: dict[int, dict[int, set[str]]] = {}
        for name, item in items:
            size = min(WINDOW, len(item))
            for _, state in self._ends(item, size):
                if size == WINDOW:
                    self.windows.setdefault(state, set()).add(name)
                else:
                    self.short.setdefault(state, {}).setdefault(size, set()).add(name)

    def _new(self, length: int, follow: dict[bytes, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        state = None if known is not None else self._new(self.length[last] + 1, {}, 0)
        at = last
        while state is not None and at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at < 0:
            return state
        target = self.next[at][word]
        if self.length[target] != self.length[at] + 1:
            copy = self._new(self.length[at] + 1, dict(self.next[target]), self.link[target])
            self.link[target] = copy
            while at >= 0 and self.next[at].get(word) == target:
                self.next[at][word] = copy
                at = self.link[at]
            target = copy
        if state is None:
            return target
        self.link[state] = target
        return state

    def matches(self, text: list[bytes], least: int) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) of the longest match at each word, where it has ``least`` words or more."""
        follow, link, length = self.next, self.link, self.length
        state = size = 0
        for end, word in enumerate(text, 1):
            to = follow[state].get(word)
            while to is None and state:
                state = link[state]
                size = length[state]
                to = follow[state].get(word)
            if to is None:
                continue
            state = to
            size += 1
            if size >= least:
                yield end, size, state

    def _ends(self, text: list[bytes], size: int) -> Iterator[tuple[int, int]]:
        """(end, state) of each occurrence of a string of ``size`` words."""
        for end, _, state in self.matches(text, size):
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            yield end, state

    def hits(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges that repeat a window, and the items that hold those windows."""
        ranges, items, seen = [], set(), set()
        for end, state in self._ends(text, WINDOW):
            ranges.append((end - WINDOW, end))
            if state not in seen:
                seen.add(state)
                items |= self.windows[state]
        if self.short:
            for end, size, state in self.matches(text, 1):
                while state > 0:
                    for n, names in self.short.get(state, {}).items():
                        if n <= size:
                            ranges.append((end - n, end))
                            items |= names
                    state = self.link[state]
        return ranges, items


def _automaton(items: list[tuple[str, str]]) -> Automaton:
    return Automaton([(name, words(text)) for name, text in items])


def _blocks(benchmark: DataFrame, item: str, text: str) -> list[Shared]:
    """The items with words in automata of about BLOCK_WORDS words each."""
    block, size, done = [], 0, []
    share = partial(Shared, benchmark.sparkSession, build=_automaton)
    rows = benchmark.select(F.col(item).cast("string"), F.col(text).cast("string")).where(F.col(text).isNotNull())
    for name, content in rows.toLocalIterator():
        block.append((name or "", content))
        size += len(content) // 4
        if size >= BLOCK_WORDS:
            done, block, size = [*done, share(block)], [], 0
    return [*done, share(block)] if block else done


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _finder(benchmark: DataFrame, item: str, text: str):
    """A function from a text to its number of words, the merged word ranges that leak, and their items."""
    blocks = _blocks(benchmark, item, text)

    def find(t: str) -> tuple[int, list[tuple[int, int]], set[str]]:
        mine, ranges, items = words(t), [], set()
        for block in blocks:
            more, names = block.get().hits(mine)
            ranges += more
            items |= names
        return len(mine), _merged(ranges), items

    return find


def find_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
               item_text: str = "text", out: str = "leaks") -> DataFrame:
    """Add struct ``out`` to every row: what the text repeats of the benchmark.

    Fields: ``n_words``, ``n_hit`` (words inside repeated windows of ten words, or inside a whole item
    of fewer), ``n_items``, and ``items_sha256`` over the sorted item ids. Null texts, and items
    without words, match nothing; rows with the same item id count as one item.
    """
    find = _finder(benchmark, item, item_text)

    def one(t):
        n, ranges, items = find(t)
        return n, sum(b - a for a, b in ranges), len(items), sha256(",".join(sorted(items)).encode()).hexdigest()

    return with_result(documents, out, text, "n_words long, n_hit long, n_items long, items_sha256 string", lambda texts: map(one, texts))


def remove_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                 item_text: str = "text", max_share: float = 0.5) -> DataFrame:
    """Cut repeated benchmark passages out of the texts.

    Rows where more than ``max_share`` of the words are repeated are dropped, since what would be
    left of them is no text. All other rows stay, and those without a match stay as they are, null
    and empty texts among them.
    """
    find = _finder(benchmark, item, item_text)

    def one(t):
        n, ranges, _ = find(t)
        if not ranges:
            return t, 0.0
        at = [m.span() for m in _WORD.finditer(re.sub("[A-Z]", "a", t))]
        return cut(t, [(at[a][0], at[b - 1][1]) for a, b in ranges]), sum(b - a for a, b in ranges) / n

    left = free_name(documents, "left")
    found = with_result(documents, left, text, "text string, share double", lambda texts: map(one, texts))
    found = found.where(F.col(left)["share"] <= max_share)
    found = found.withColumn(left, F.when(F.col(text).isNotNull(), F.col(left)["text"]))
    return with_text(found, text, left).drop(left)
