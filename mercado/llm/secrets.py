"""Secrets in texts, found by one automaton for all rules.

All rules are compiled into one transition array, which is sent to the tasks, and every
byte of every text is read once.  The automaton cannot carry anything across certain byte
pairs (most ends of words), so texts are cut there and all pieces move on together, a byte
at a time.  Only pieces in which a rule's end was reached are looked at again, for the exact
spans: read backward to mark where matches begin, then forward from there.  So the time grows
with the length of a text and no faster, whatever it holds.

Texts that are null or empty have no secrets.  Repeated rows give repeated results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.llm.automaton import Automaton, compile_rules
from mercado.llm.word_arrays import text_blocks
from mercado.sources.tables import read_table, table_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and how long its match must be.

    With ``value_only`` the length is that of what follows the first ``:`` or ``=``,
    spaces and a quote.
    """

    kind: str
    pattern: str
    at_least: int
    fold_case: bool = False
    value_only: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, True, True),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]{24,}", 24),
    Rule("github", "gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("google", "AIza[A-Za-z0-9_-]+", 39),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    Rule("private_key", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY-----", 27),
)
BASE_KINDS = ("assign", "access", "hex")


# Below so many pieces at once, each is read by itself.
FEW_PIECES = 16


@dataclass(frozen=True)
class Scanner:
    """The rules' common automaton, and for each rule those that find where its matches begin and end."""

    combined: Automaton
    boundary: np.ndarray
    begins: list[Automaton]
    ends: list[Automaton]

    def flagged_pieces(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
        """(start, end, rules) of the pieces of many texts in which rules reach their end."""
        moves, accepts = self.combined.moves, self.combined.accepts
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[2:] = self.boundary[data[:-1], data[1:]] if len(data) > 1 else False
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        starts, sizes = edges[:-1], np.diff(edges)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        together = int(sizes[FEW_PIECES]) if len(sizes) > FEW_PIECES else 0
        active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(together), side="right")
        states = np.zeros(len(starts), dtype=np.int32)
        seen = np.zeros(len(starts), dtype=np.int64)
        for step, n in enumerate(active.tolist()):
            states[:n] = moves[(states[:n] << 8) + data[starts[:n] + step]]
            ended = accepts[states[:n]]
            if ended.any():
                seen[:n] |= ended
        for i in range(min(FEW_PIECES, len(starts))):
            passed = _states(self.combined, data[starts[i] + together : starts[i] + sizes[i]].tobytes(), int(states[i]))
            seen[i] |= np.bitwise_or.reduce(accepts[np.unique(passed)])
        found = np.flatnonzero(seen)
        return list(zip(starts[found].tolist(), (starts + sizes)[found].tolist(), seen[found].tolist(), strict=True))

    def matches(self, number: int, piece: bytes) -> Iterator[tuple[int, int]]:
        """Leftmost longest matches of a rule that do not overlap; short ones are used up, then dropped."""
        rule, automaton = RULES[number], self.ends[number]
        backward = _states(self.begins[number], piece[::-1], 0)[::-1]
        moves, accepts = memoryview(automaton.moves), automaton.accepts.tolist()
        dead = (automaton.moves.reshape(-1, 256) == np.arange(len(accepts))[:, None]).all(axis=1).tolist()
        end = 0
        for begin in np.flatnonzero(self.begins[number].accepts[backward]).tolist():
            if begin < end:
                continue
            state = 0
            for at in range(begin, len(piece)):
                state = moves[(state << 8) + piece[at]]
                if accepts[state]:
                    end = at + 1
                elif dead[state]:
                    break  # nothing leads on from here
            value = piece[begin:end]
            if rule.value_only:
                value = value[min(i for i in map(value.find, b":=") if i >= 0) + 1 :].lstrip(b" ").lstrip(b"\"'")
            if len(value) >= rule.at_least:
                yield begin, end


def _states(automaton: Automaton, text: bytes, state: int) -> np.ndarray:
    """The state after each byte of a text."""
    moves = memoryview(automaton.moves)
    return np.fromiter((state := moves[(state << 8) + byte] for byte in text), np.int32, len(text))


@cache
def compiled_scanner() -> Scanner:
    patterns = [(rule.pattern, rule.fold_case) for rule in RULES]
    combined = compile_rules(patterns, anywhere=True)
    begins = [compile_rules([p], anywhere=True, backward=True) for p in patterns]
    return Scanner(combined, combined.boundaries(), begins, [compile_rules([p], anywhere=False) for p in patterns])


def find_secrets(texts: pa.Array, scanner: Scanner) -> Iterator[list[tuple[int, int, int]]]:
    """(start, rule, end) of each text's secrets in code points, in order."""
    for lo, hi, data, offsets in text_blocks(texts):
        spans: list[list[tuple[int, int, int]]] = [[] for _ in range(hi - lo)]
        for start, end, rules in scanner.flagged_pieces(data, offsets):
            row = int(np.searchsorted(offsets, start, side="right")) - 1
            piece = data[start:end].tobytes()
            for rule in range(len(RULES)):
                if rules >> rule & 1:
                    spans[row] += [(start + a, rule, start + b) for a, b in scanner.matches(rule, piece)]
        for row, found in enumerate(spans):
            if found:
                points = np.concatenate([[0], np.cumsum((data[offsets[row] : offsets[row + 1]] & 0xC0) != 0x80)])
                found = sorted((int(points[a - offsets[row]]), rule, int(points[b - offsets[row]])) for a, rule, b in found)
            yield found


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` (kind, start, end in code points; end exclusive) of each document."""

    scanner = compiled_scanner()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"kind": RULES[rule].kind, "start": a, "end": b} for a, rule, b in found] for found in find_secrets(batch["text"], scanner)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([batch["doc_id"], pa.array(rows, kind)], ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of the three basic kinds, and all spans."""
    found = scan_secrets(read_table(spark, table_path(sf_dir, "documents")))
    of = lambda kind: F.filter("secrets", lambda s: s["kind"] == kind)
    joined = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(joined(base), 256).alias("base_sha256"), joined("secrets").alias("spans"),
    )
