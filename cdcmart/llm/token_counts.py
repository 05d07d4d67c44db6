"""Exact token counts of every prefix of a text.

A byte-level BPE tokenizer counts the tokens of all prefixes in one pass, by
dynamic programming over the last token of each. The stored counts then tell
where to truncate a text, or whether it fits a budget, without encoding again.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcmart.llm.bpe import Merges

#: White space and the word, number or symbols that follow it. Byte-level BPE splits texts so, and
#: gives a last space to what follows. A short form like 're stands alone, but not after a space.
UNIT = regex.compile(
    r"\p{White_Space}+\Z|\p{White_Space}*(?:(?<! )'(?:s|t|re|ve|m|ll|d)|\p{L}+|\p{N}+|[^\p{White_Space}\p{L}\p{N}]+)")
WHITE_SPACE = regex.compile(r"\p{White_Space}*")
#: The characters with the Unicode property White_Space.
SPACES = " \t\n\v\f\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: ASCII characters that are neither letters, digits, white space nor control characters.
SYMBOLS = r"!-/:-@\[-`{-~"
#: A text is first cut where units always end: before white space, and between ASCII symbols and letters or
#: digits, unless an apostrophe before them may begin a short form. So most chunks are single units.
CHUNK = re.compile(
    rf"[{SPACES}]*(?:[^\W_]++(?=[{SYMBOLS}{SPACES}]|\Z)|[{SYMBOLS}]++(?<!')(?=[^\W_])|[^{SPACES}]+)|[{SPACES}]+")
SHORT_FORM = regex.compile(r"'(?:s|t|re|ve|m|ll|d)")
#: Chunks kept with their counts by a worker, and their longest length.
KEPT, KEPT_LENGTH = 600_000, 64
#: Rows returned at once, which bounds the memory their counts take.
ROWS = 256


def _byte_letters() -> dict[int, int]:
    """Letters that byte-level vocabularies write bytes as, to the bytes: printable ones as they are, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {256 + i: b for i, b in enumerate(others)}


class PrefixCounter(dict):
    """Maps a chunk of text to the changes in token count along it, as 16-bit integers."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        as_byte = _byte_letters()
        pairs = [tuple(part.translate(as_byte) for part in (m.split(" ") if isinstance(m, str) else m))
                 for m in spec["model"]["merges"]]
        self.merges = Merges({a + b: i for i, (a, b) in enumerate(pairs)}, map(chr, range(256)),
                             {a + b: (a, b) for a, b in pairs})
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None

    def _run(self, text: str) -> list[int]:
        """Tokens in each prefix of a text that is not split further, from the empty one on."""
        if text.isascii():
            return self.merges.prefix_counts(text)
        data = text.encode().decode("latin-1")
        # Only prefixes that end with a character count: those before a byte that begins one, and the whole.
        return [n for n, after in zip(self.merges.prefix_counts(data), data + " ", strict=True) if not "\x80" <= after < "\xc0"]

    def _unit(self, unit: str) -> list[int]:
        """Tokens in each prefix of a unit, from the empty one on."""
        start = WHITE_SPACE.match(unit).end()
        space, word = unit[:start], unit[start:]
        short = SHORT_FORM.fullmatch(word)
        if not word or space in ("", " ") and not short:
            return self._run(unit)
        counts = self._run(space)
        if space.endswith(" "):
            before, lead = counts[-2], " "
        else:  # other white space before a word stands apart from the rest of its run
            before, lead = (counts[-2] + self._run(space[-1])[-1] if space else 0), ""
        inside = self._run(lead + word)[len(lead) + 1:]
        if short:  # cut short, it is an apostrophe and a letter
            inside = [*range(1, len(word)), inside[-1]]
        return counts + [before + n for n in inside]

    def __missing__(self, chunk: str) -> bytes:
        is_word = chunk.removeprefix(" ").isalpha()
        units = [chunk] if is_word else UNIT.findall(chunk)
        if len(units) > 1:
            steps = b"".join([self[unit] for unit in units])
        else:
            counts = self._run(chunk) if is_word else self._unit(chunk)
            steps = array("h", map(sub, counts[1:], counts)).tobytes()
        if len(chunk) <= KEPT_LENGTH:
            if len(self) >= KEPT:
                self.clear()
            self[chunk] = steps
        return steps

    def _plain(self, text: str) -> np.ndarray:
        return np.cumsum(np.frombuffer(b"".join(map(self.__getitem__, CHUNK.findall(text))), np.int16), dtype=np.int64)

    def counts(self, text: str | None) -> np.ndarray:
        """Tokens in the prefix of each length, from one code point on. An added token's string counts as one."""
        text = text or ""
        done, total, parts = 0, 0, []
        for m in self.added.finditer(text) if self.added else ():
            # Until its last character, the string is read as ordinary text.
            part = self._plain(text[done:m.end() - 1])
            before = part[m.start() - done - 1] if m.start() > done else 0
            parts += [part + total, [total + before + 1]]
            done, total = m.end(), total + before + 1
        return np.concatenate([*parts, self._plain(text[done:]) + total]).astype(np.int64)


@lru_cache(maxsize=2)
def prefix_counter(tokenizer_file: str) -> PrefixCounter:
    """The counter of a tokenizer file, loaded once by each worker."""
    return PrefixCounter(tokenizer_file)


def with_prefix_counts(docs: DataFrame, tokenizer_file: str, budget: int) -> DataFrame:
    """doc_id with the token counts of the text and all its prefixes.

    ``tokenizer_file`` is a byte-level BPE tokenizer in JSON, readable under
    this path by every worker. Adds n_bytes (UTF-8), n_tokens, budget_chars
    (length of the longest prefix of at most ``budget`` tokens) and
    prefix_tokens (for ``tokens_within``). Null and empty texts have 0 tokens.
    Every input row gives one row; other columns are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer_file)
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                part = batch.slice(i, ROWS)
                tables = [counter.counts(t) for t in part.column("text").to_pylist()]
                fitting = [np.flatnonzero(t <= budget) for t in tables]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("n_bytes"),
                    pa.array([int(t[-1]) if len(t) else 0 for t in tables], pa.int64()),
                    pa.array([int(t[-1]) + 1 if len(t) else 0 for t in fitting], pa.int64()),
                    pa.array([t.astype(">u4").tobytes() for t in tables], pa.binary()),
                ], ["doc_id", "n_bytes", "n_tokens", "budget_chars", "prefix_tokens"])

    source = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    doc_id = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(
        count, f"doc_id {doc_id}, n_bytes long, n_tokens long, budget_chars long, prefix_tokens binary")


def tokens_within(prefix_tokens: str | Column, n_chars: int | Column) -> Column:
    """Tokens in the first ``n_chars`` code points of a text, read from its stored counts."""
    table = F.col(prefix_tokens) if isinstance(prefix_tokens, str) else prefix_tokens
    at = (F.least(F.lit(n_chars) if isinstance(n_chars, int) else n_chars, F.octet_length(table) / 4) * 4).cast("int")
    return F.when(at > 0, F.conv(F.hex(F.substring(table, at - 3, F.lit(4))), 16, 10).cast("long")).otherwise(0)
