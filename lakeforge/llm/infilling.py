"""Fill-in-middle training texts: a document's middle moved behind what surrounds it.

A text is cut twice, between words, into prefix, middle and suffix. Marks say which part
follows, and ``restore`` puts the document together again. Words are found in the text's
UTF-8 bytes, while lengths are reported in code points. A sparse index of the characters
longer than one byte converts between the two; the rest of the text is plain arithmetic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
RESULT = "n long, form string, prefix_chars long, middle_chars long, text string"


class ExceptionIndex:
    """Where a UTF-8 text's multibyte characters are, and how many extra bytes they bring."""

    def __init__(self, data: np.ndarray):
        self.byte_at = np.flatnonzero(data >= 0xC0)
        lead = data[self.byte_at]
        extra = 1 + (lead >= 0xE0) + (lead >= 0xF0).astype(np.int64)
        #: Extra bytes before each of these characters, and in the whole text.
        self.excess = np.concatenate(([0], np.cumsum(extra)))
        self.char_at = self.byte_at - self.excess[:-1]

    def to_chars(self, at: int) -> int:
        """The code point offset of a byte offset that lies between two characters."""
        return int(at - self.excess[np.searchsorted(self.byte_at, at)])

    def to_bytes(self, at: int) -> int:
        """The byte offset of a code point offset."""
        return int(at + self.excess[np.searchsorted(self.char_at, at)])


def token_ends(data: np.ndarray) -> np.ndarray:
    """Byte offsets where tokens end: after every word, and after blanks that end the text."""
    blank = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    return np.append(ends, len(data)) if len(data) else ends


def infill(text: str, draws: Sequence[int], unit: str, plain_percent: int,
           spm_percent: int) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, code points of prefix and middle, and the rearranged text."""
    raw = text.encode("utf-8")
    data = np.frombuffer(raw, np.uint8)
    index = None
    if unit == "char":
        index = ExceptionIndex(data)
        n = index.to_chars(len(data))
    else:
        ends = token_ends(data)
        n = len(ends)
    if not text or draws[2] % 100 >= plain_percent or any(
            mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    cuts = sorted(draw % (n + 1) for draw in draws[:2])
    index = index or ExceptionIndex(data)
    first, second = (index.to_bytes(c) if unit == "char" else int(ends[c - 1]) if c else 0
                     for c in cuts)
    prefix, middle, suffix = (raw[a:b].decode("utf-8") for a, b in (
        (0, first), (first, second), (second, len(raw))))
    if draws[3] % 100 < spm_percent:
        form, out = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, out = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return n, form, index.to_chars(first), index.to_chars(second) - index.to_chars(first), out


def fill_in_middle(docs: DataFrame, unit: str = "token", infill_percent: int = 50,
                   spm_percent: int = 80, seed: int = 42, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Each document's id, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars``, ``text``.

    A unit is a ``token`` (a word with the blanks before it; blanks that end the text are one
    more) or a ``char`` (a code point). About ``infill_percent`` of the documents are
    rearranged, ``spm_percent`` of them with the suffix first. Empty texts, and texts that hold
    a mark, stay ``plain``; their lengths are null. Null texts count as empty.

    Cuts and form follow from ``seed`` and the id, so reruns agree, and rows with equal ids
    draw alike; a null id draws like an empty one. Other columns are left behind.
    """
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))

    @F.pandas_udf(RESULT)
    def build(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = []
        for text, key in zip(texts, keys):
            digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
            draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
            rows.append(infill(text, draws, unit, infill_percent, spm_percent))
        made = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "text"])
        return made.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return (docs.select(F.col(id_col), build(F.coalesce(text_col, F.lit("")), key).alias("made"))
            .select(id_col, "made.*"))


def restore(text: Column, form: Column) -> Column:
    """The document that a text of ``fill_in_middle`` was made from."""
    middle = F.substring_index(text, MIDDLE, -1)
    around = F.substring_index(text, MIDDLE, 1)
    after = {"psm": F.substring_index(around, SUFFIX, -1), "spm": F.substring_index(around, PREFIX, 1)}
    before = {"psm": F.substring_index(around, SUFFIX, 1), "spm": F.substring_index(around, PREFIX, -1)}
    skip = len(PREFIX) + 1
    return (F.when(form == "plain", text)
            .when(form == "psm", F.concat(F.substr(before["psm"], F.lit(skip)), middle, after["psm"]))
            .otherwise(F.concat(before["spm"], middle, F.substr(after["spm"], F.lit(skip)))))


def fill_in_middle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was rearranged, with digests of the result and of the text restored."""
    return fill_in_middle(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
