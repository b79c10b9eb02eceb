"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of a sample of
labelled text.  A text is cut greedily into the longest phrases that the
automaton knows; a language that fits needs few, long phrases.  The phrase
counts, weighted by the logarithm of the sample's length, are compared and the
smallest wins.

The automata are fitted on a bounded sample of labelled rows (excerpts of
``excerpts`` documents a language).  Every text is then parsed whole: batches of
texts lie end to end and all their blocks step through the automata together.
Phrases that run on into the next block are then followed there, until they end
where that block's own phrases do, so that counts depend on the text alone.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.common import groups
from halfstar.session import send_code

UNDETERMINED = "und"
BLOCK = 256
# A language's sample has at most so many bytes: its automaton then has fewer
# than 65,536 states. All languages together share TOTAL_BYTES.
SAMPLE_BYTES, TOTAL_BYTES = 30_000, 600_000


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts all substrings of
    ``data``, by state; state 0 is the start, and nothing leads to it."""
    nexts: list[dict[int, int]] = [{}]
    links, lengths, last = [-1], [0], 0
    for byte in data:
        new = len(nexts)
        nexts.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        state = last
        while state >= 0 and byte not in nexts[state]:
            nexts[state][byte] = new
            state = links[state]
        if state >= 0:
            target = nexts[state][byte]
            if lengths[target] == lengths[state] + 1:
                links[new] = target
            else:
                copy = len(nexts)
                nexts.append(dict(nexts[target]))
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                while state >= 0 and nexts[state].get(byte) == target:
                    nexts[state][byte] = copy
                    state = links[state]
                links[target] = links[new] = copy
        last = new
    return nexts


class LanguageParser:
    """Automata of several languages over one common alphabet of bytes."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        used = sorted(set(b"".join(samples.values())))
        # Number 0 is any byte that no sample holds; it fits nowhere.
        self.numbers = np.zeros(256, np.uint8)
        self.numbers[used] = np.arange(1, len(used) + 1)
        self.width = len(used) + 1
        automata = [suffix_automaton(samples[name]) for name in self.languages]
        self.states = max(map(len, automata), default=1)
        self.table = np.zeros((len(automata), self.states, self.width), np.uint16)
        for table, automaton in zip(self.table, automata):
            for state, moves in enumerate(automaton):
                for byte, target in moves.items():
                    table[state, self.numbers[byte]] = target
        self.weights = np.array([np.log2(len(samples[name]) + 2) for name in self.languages])

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrase counts by language (rows) and text (columns), weighted."""
        raw = [t.lower().encode() + b"\0" for t in texts]
        data = self.numbers[np.frombuffer(b"".join(raw), np.uint8)]
        ends = np.cumsum([len(r) for r in raw])
        data[ends - 1] = 0  # between texts every phrase ends
        lanes = -(-len(data) // BLOCK)
        grid = np.zeros(lanes * BLOCK, np.uint8)
        grid[:len(data)] = data
        grid = np.ascontiguousarray(grid.reshape(lanes, BLOCK).T)
        counts = np.empty((len(self.languages), len(texts)))
        for i, table in enumerate(self.table):
            flat, first = table.ravel(), table[0]
            cut = np.empty((BLOCK, lanes), bool)
            states = np.empty((BLOCK, lanes), np.uint16)
            state = np.zeros(lanes, np.uint16)
            for t in range(BLOCK):
                byte = grid[t]
                state = flat[state * np.int64(self.width) + byte]
                np.equal(state, 0, out=cut[t])
                state += first[byte] * cut[t]
                states[t] = state
            self._join_blocks(flat, grid, cut, states)
            upto = np.concatenate([[0], np.cumsum(cut.T.ravel()[:len(data)], dtype=np.int64)])
            counts[i] = np.diff(upto[ends], prepend=0)
        return counts * self.weights[:, None]

    def _join_blocks(self, flat: np.ndarray, grid: np.ndarray, cut: np.ndarray, states: np.ndarray) -> None:
        """Correct ``cut`` and ``states``, found with every block (column) parsed
        from the start state, to those of one parse through all blocks."""
        lane = np.flatnonzero(states[-1, :-1]) + 1
        state = states[-1, lane - 1]
        for t in range(BLOCK):
            if not len(lane):
                return
            byte = grid[t, lane]
            state = flat[state * np.int64(self.width) + byte]
            cut[t, lane] = ended = state == 0
            state += flat[byte] * ended
            apart = state != states[t, lane]
            states[t, lane] = state
            lane, state = lane[apart], state[apart]
        # These blocks now end in another state. Few do (text that repeats itself,
        # as the sample does), but one can change all that follow: go byte by byte.
        moves = memoryview(flat)
        for before in lane.tolist():
            state = int(states[-1, before])
            for at in range(before + 1, grid.shape[1]):
                old = states[:, at].tolist()
                for t, byte in enumerate(grid[:, at].tolist()):
                    state = moves[state * self.width + byte]
                    cut[t, at] = ended = state == 0
                    if ended:
                        state = moves[byte]
                    if state == old[t]:
                        break
                    states[t, at] = state
                else:
                    continue
                break

    def best(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score of 0 to 1: the winner's share
        when languages weigh in by the inverse fourth power of their phrases."""
        if not self.languages or not texts:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        counts = np.concatenate([self.phrases(group) for group in groups(texts)], axis=1)
        weight = (counts.min(0) / counts) ** 4
        names = [self.languages[i] if any(map(str.isalpha, text)) else UNDETERMINED
                 for i, text in zip(counts.argmin(0), texts)]
        return names, np.where([n == UNDETERMINED for n in names], 0.0, 1 / weight.sum(0))


class LanguageModel:
    """Language of whole texts, learned from ``labelled`` (``doc_id``, ``text``,
    ``lang``).  Rows without a text or language are left out."""

    def __init__(self, labelled: DataFrame, excerpts: int = 60):
        send_code(labelled.sparkSession)
        order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
        rows = labelled.where(F.col("lang").isNotNull() & (F.char_length(F.trim("text")) > 0))
        chosen = rows.select("doc_id", "lang").distinct().withColumn("rank", F.row_number().over(order)) \
            .where(F.col("rank") <= excerpts).drop("rank")
        size = SAMPLE_BYTES // excerpts
        spare = F.greatest(F.char_length("text") - size, F.lit(0)) + 1
        excerpt = F.substring("text", F.pmod(F.xxhash64("doc_id", F.lit("excerpt")), spare).cast("int") + 1, F.lit(size))
        samples = defaultdict(list)
        # At most ``excerpts`` ids a language: broadcast, so that no text is shuffled.
        parts = rows.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").select("lang", "doc_id", excerpt.alias("part"))
        # Rows that repeat an id count once.
        for row in sorted(parts.groupBy("lang", "doc_id").agg(F.min("part").alias("part")).collect()):
            samples[row.lang].append(row.part.lower())
        most = min(SAMPLE_BYTES, TOTAL_BYTES // max(1, len(samples)))
        self.parser = LanguageParser({lang: "\n".join(parts).encode()[:most] for lang, parts in samples.items()})
        self._shared = labelled.sparkSession.sparkContext.broadcast(self.parser)

    def identify(self, text: Column) -> Column:
        """A struct of ``lang`` and ``score``; ``und`` and 0 for a text that is
        null or has no letter, or when nothing was learned."""
        shared = self._shared

        @F.arrow_udf("struct<lang:string,score:double>")
        def identified(column: pa.Array) -> pa.Array:
            names, scores = shared.value.best([t or "" for t in column.to_pylist()])
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

        return identified(text)
