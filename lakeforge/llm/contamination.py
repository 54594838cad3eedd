"""Benchmark passages in documents, found by pieces and verified by edit distance.

An item with an error budget of ``k`` characters is cut into ``k + 1`` pieces. Whatever
edits a copy has suffered, at least one piece survives unchanged, so looking up all pieces
at once in a document finds every copy. The places found are verified with Myers'
bit-parallel edit distance over the surrounding text.

Benchmarks go to the tasks in blocks of bounded size, one pass over the documents each.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.graph import materialize
from lakeforge.sources.tables import read_table

#: Edits allowed per character of an item.
ERROR_RATE = 0.05
#: Characters of benchmark text that a task holds at once.
BLOCK_CHARS = 4_000_000
MATCHES = "array<struct<item_id:long,start:int,end:int,distance:int>>"

_ASCII_WORDS = bytes(i if re.match(r"\w", chr(i)) else 32 for i in range(128)) + bytes(128)


def normalised(text: str | None) -> str:
    """Lower-case words with one space around each; what lies between them does not count."""
    text = (text or "").lower()
    if text.isascii():  # the same result, faster
        words = text.encode().translate(_ASCII_WORDS).decode().split()
    else:
        words = re.findall(r"\w+", text)
    return f" {' '.join(words)} " if words else ""


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of the pattern to any part of the text, and that part's end.

    Bit-parallel over the pattern: one column of the distance table is two integers.
    """
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        places[c] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, distance = full, 0, len(pattern)
    best, end = distance, 0
    for i, c in enumerate(text):
        same = places.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(right_up & top) - bool(right_down & top)
        # The first row stays 0: a match may begin anywhere.
        right_up, right_down = (right_up << 1) & full, (right_down << 1) & full
        up, down = right_down | (full & ~(diagonal | right_up)), right_up & diagonal
        if distance < best:
            best, end = distance, i + 1
    return best, end


class Benchmark:
    """The pieces of a block of items, ready for lookup."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float = ERROR_RATE):
        self.items = [(i, text, int(error_rate * len(text))) for i, text in items]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, text, budget) in enumerate(self.items):
            edges = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(edges, edges[1:]):
                pieces[text[a:b]].append((n, b))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def matches(self, text: str | None) -> list[dict[str, int]]:
        """The best match of each item that the text holds; places are in normalised text."""
        text = normalised(text)
        starts: dict[int, set[int]] = defaultdict(set)
        if text and len(self.pieces):
            for last, places in self.pieces.iter(text):
                for n, piece_end in places:
                    starts[n].add(last + 1 - piece_end)
        found = []
        for n, at in sorted(starts.items()):
            item_id, item, budget = self.items[n]
            best = None
            for a, b in _joined(sorted(at), len(item), budget):
                window = text[a:b]
                distance, end = best_match(item, window)
                if distance <= budget and (best is None or distance < best["distance"]):
                    length = best_match(item[::-1], window[:end][::-1])[1]
                    best = {"item_id": item_id, "start": a + end - length, "end": a + end,
                            "distance": distance}
            if best:
                found.append(best)
        return found


def _joined(starts: list[int], length: int, budget: int) -> Iterator[tuple[int, int]]:
    """Stretches of text around possible starts, overlapping ones joined."""
    low = high = None
    for start in starts:
        a, b = max(0, start - budget), start + length + budget
        if high is not None and a <= high:
            high = b
            continue
        if high is not None:
            yield low, high
        low, high = a, b
    if high is not None:
        yield low, high


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item_id, text in items.select(id_col, text_col).toLocalIterator():
        if text := normalised(text):
            block.append((item_id, text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _matcher(spark: SparkSession, block: list[tuple[int, str]], error_rate: float):
    shared = spark.sparkContext.broadcast(block)

    @F.pandas_udf(MATCHES)
    def matches(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        benchmark = Benchmark(shared.value, error_rate)
        for texts in parts:
            yield pd.Series([benchmark.matches(t) for t in texts], dtype=object)

    return matches


def find_contamination(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE,
                       id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and item it holds: ids, ``start`` and ``end`` in the document's
    normalised text, and the edit ``distance`` of the best match.

    Items and documents without words match nothing. Items too short for an error must
    appear exactly. Repeated documents and items are reported as often as they come.
    """
    spark = docs.sparkSession
    found = [docs.select(F.col(id_col), F.explode(_matcher(spark, block, error_rate)(
        F.col(text_col))).alias("match")).select(id_col, "match.*")
        for block in _blocks(items, item_id_col, item_text_col)]
    return reduce(DataFrame.union, found) if found else docs.select(
        F.col(id_col), F.expr(f"explode(cast(array() as {MATCHES})) match")).select(
            id_col, "match.*")


def without_contamination(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE,
                          text_col: str = "text", item_id_col: str = "item_id",
                          item_text_col: str = "text") -> DataFrame:
    """The documents that hold no item; columns and other rows stay as they are."""
    for n, block in enumerate(_blocks(items, item_id_col, item_text_col)):
        if n:  # one block at a time in a task's memory
            docs = materialize(docs, "uncontaminated")
        docs = docs.where(F.size(_matcher(docs.sparkSession, block, error_rate)(
            F.col(text_col))) == 0)
    return docs


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_contamination(read_table(spark, tables_dir, "documents"),
                              read_table(spark, tables_dir, "benchmark"))
