"""Distinct sampled segmentations of texts into the pieces of a SentencePiece vocabulary.

All ways to write a text with the vocabulary's pieces form a lattice, and each
way has a probability. The perturbed A-star search draws the best ways after
adding Gumbel noise, which samples without replacement: the first is an ordinary
sample; the ways that remain are parted by where they leave it, each part's best
noisy value bounds what it holds, and the part with the greatest bound gives the
next one. Parts are only opened when their turn comes.

Pieces never cross a space's left side or a line end, so a text is a row of short
units. Each distinct unit's lattice is built once per batch, and all units of a
batch advance together. Noise is hashed from a row's key, so results don't depend
on how rows are batched.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kesan.llm.shingles import mix

SPACE = "▁"
#: A unit is spaces with the word after them, line ends, or trailing spaces, of any length.
UNIT = re.compile(r" *+[^ \n]+|\n+| +")
#: Totals within a unit are scaled anew after so many characters, so that those of long words stay within a double's range.
SCALED_CHARS = 32
#: Texts are handled in blocks of about this many characters.
BLOCK_CHARS = 300_000
#: Weight of writing a character with byte pieces, where the vocabulary lacks it.
BYTES_WEIGHT = 1e-5


def _longer(key: np.ndarray, char: np.ndarray | np.uint64) -> np.ndarray:
    """Hashes of strings with one more character."""
    key = (key ^ char) * np.uint64(0x9E3779B97F4A7C15)
    return key ^ key >> np.uint64(29)


class Vocabulary:
    """Pieces with weights that fall with their rank, and the hashes of all their beginnings."""

    def __init__(self, pieces: list[str], kinds: list[str]):
        self.texts = [b""] * len(pieces)
        self.byte_ids = np.zeros(256, np.int32)
        beginnings: dict[int, tuple[int, int]] = {}
        rank = 0
        for k, (piece, kind) in enumerate(zip(pieces, kinds)):
            if kind == "byte":
                self.byte_ids[int(piece[3:5], 16)] = k
                self.texts[k] = bytes([int(piece[3:5], 16)])
            elif kind == "normal":
                text = piece.replace(SPACE, " ")
                if len(UNIT.findall(text)) > 1:
                    raise ValueError(f"piece {piece!r} crosses from one word into the next")
                self.texts[k] = text.encode()
                rank += 1
                key = np.ones(1, np.uint64)
                for n, c in enumerate(text, 1):
                    key = _longer(key, np.uint64(ord(c)))
                    at = int(key[0])
                    if n == len(text):
                        beginnings[at] = (k, rank)
                    else:
                        beginnings.setdefault(at, (-1, 0))
        self.longest = max((len(x.decode()) for x, kind in zip(self.texts, kinds) if kind == "normal"), default=1)
        self.keys = np.array(sorted(beginnings), np.uint64)
        # Where the keys begin that share their leading bits, so that a search starts next to its end.
        self.near = np.searchsorted(self.keys, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44)).astype(np.int32)
        found = np.array([beginnings[int(x)] for x in self.keys], np.int64).reshape(-1, 2)
        self.piece = found[:, 0]
        self.weight = np.where(self.piece >= 0, 1 / (found[:, 1] + 10.0), 0)
        self.weight /= max(self.weight.sum(), 1e-9)

    def find(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's place among the vocabulary's keys, and whether it is there."""
        last = len(self.keys) - 1
        at = np.minimum(self.near[key >> np.uint64(44)], last)
        late = np.flatnonzero((self.keys[at] < key) & (at < last))
        while len(late):
            at[late] += 1
            late = late[(self.keys[at[late]] < key[late]) & (at[late] < last)]
        return at, self.keys[at] == key

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        kind = lambda k: "byte" if model.is_byte(k) else "other" if model.is_control(k) or model.is_unknown(k) or model.is_unused(k) else "normal"
        return cls([model.id_to_piece(k) for k in ids], [kind(k) for k in ids])

    def decode(self, ids: np.ndarray) -> str:
        """The text that pieces write, without the space that every encoding begins with."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")[1:]


def _fraction(bits: np.ndarray) -> np.ndarray:
    """Numbers from 0 to 1 from 64-bit noise."""
    return (bits >> np.uint64(11)).astype(float) * 2.0**-53


class Lattice:
    """Lattices of several units side by side. A node is a character's left side or a unit's end."""

    def __init__(self, units: list[str], vocabulary: Vocabulary):
        size = np.array([len(u) for u in units])
        self.first = np.cumsum(size + 1) - size - 1
        nodes = int(size.sum()) + len(units)
        chars = np.frombuffer("\0".join([*units, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        self.end = np.repeat(self.first + size, size + 1)
        start = np.flatnonzero(np.arange(nodes) != self.end)
        key, starts, ends, pieces, weights = np.ones(len(start), np.uint64), [], [], [], []
        for n in range(vocabulary.longest):
            # At a unit's end stands a null character, which no piece has beyond its first place.
            key = _longer(key, chars[start + n])
            at, hit = vocabulary.find(key)
            whole = hit & (vocabulary.piece[at] >= 0)
            if n == 0:  # characters without a piece of their own are written as bytes, marked by their negative code
                starts.append(start[~whole]), ends.append(start[~whole] + 1)
                pieces.append(-1 - chars[start[~whole]].astype(np.int64)), weights.append(np.full((~whole).sum(), BYTES_WEIGHT))
            starts.append(start[whole]), ends.append(start[whole] + n + 1)
            pieces.append(vocabulary.piece[at[whole]]), weights.append(vocabulary.weight[at[whole]])
            start, key = start[hit], key[hit]
            if not len(start):
                break
        # Longest pieces first, as they are the likeliest.
        start, stop, piece, weight = (np.concatenate(x[::-1]) for x in (starts, ends, pieces, weights))
        order = np.argsort(start, kind="stable")
        start, self.to, self.piece, weight = start[order], stop[order], piece[order], weight[order]
        # Total weight of all ways from a node to its unit's end, from the ends backwards.
        total = np.zeros(nodes)
        total[self.first + size] = 1
        left = self.end[start] - start
        longest = int(left.max(initial=0))
        by_left = np.argsort(left.astype(np.min_scalar_type(longest)), kind="stable")
        cuts = np.searchsorted(left[by_left], np.arange(1, longest + 2))
        self.chance = np.empty(len(start))
        long_ends = (self.first + size)[size > SCALED_CHARS]
        for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]), 1):
            edges = by_left[a:b]
            tails = start[edges]
            heads = np.flatnonzero(np.diff(tails, prepend=-1))
            through = weight[edges] * total[self.to[edges]]
            total[tails[heads]] = np.add.reduceat(through, heads)
            self.chance[edges] = through / total[tails]
            if n % SCALED_CHARS == 0 and n < longest:
                # Only the totals that a piece can still reach matter from here on, relative to each other.
                long_ends = long_ends[self.end[long_ends - n] == long_ends]
                reached = long_ends[:, None] - np.arange(n - min(n, vocabulary.longest) + 1, n + 1)
                total[reached] /= total[long_ends - n][:, None]
        self.log = np.log(self.chance)
        head = np.flatnonzero(np.diff(start, prepend=-1))
        count = np.diff(np.append(head, len(start)))
        self.start = start
        self.head, self.count = np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
        self.head[start[head]], self.count[start[head]] = head, count
        self.other = 1 - self.chance
        self.other[head[count == 1]] = 0
        # Cumulative chances of a node's edges; the last is above every noise.
        self.sums, k = self.chance.copy(), 1
        while (more := head[count > k]).size:
            self.sums[more + k] += self.sums[more + k - 1]
            k += 1
        self.sums[head + count - 1] = 2

    def step(self, node: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """An edge out of each node, drawn by its chance."""
        edge = self.head[node]
        beyond = np.flatnonzero(noise >= self.sums[edge])
        while len(beyond):
            edge[beyond] += 1
            beyond = beyond[noise[beyond] >= self.sums[edge[beyond]]]
        return edge

    def walk(self, units: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sampled edges of all units in order, and where each unit's edges begin (with a last end)."""
        node, live, steps = self.first[units], np.arange(len(units)), []
        count = np.zeros(len(units), np.int64)
        while len(live):
            edge = self.step(node, _fraction(mix(seed[live] + np.uint64(len(steps)))))
            steps.append((live, edge))
            count[live] += 1
            node = self.to[edge]
            on = node != self.end[node]
            node, live = node[on], live[on]
        begin = np.concatenate([[0], np.cumsum(count)])
        out = np.empty(begin[-1], np.int64)
        for k, (who, edge) in enumerate(steps):
            out[begin[who] + k] = edge
        return out, begin


def _uniform(seed: int, count: int) -> np.ndarray:
    return _fraction(mix(np.arange(count, dtype=np.uint64) + np.uint64(seed & (1 << 64) - 1))) + 2.0**-54


class _Rest:
    """The ways that begin like a found one up to its edge `branch`, without itself, parted by where they leave it.

    `barred` are edges that earlier ways took at the branch. The parts' best
    noisy values come out one by one, the greatest first.
    """

    def __init__(self, lattice: Lattice, edges: np.ndarray, branch: int, barred: tuple[int, ...], value: float):
        self.edges, self.branch, self.barred, self.value = edges, branch, barred, value
        log = lattice.log[edges]
        before = np.exp(np.cumsum(log) - log)[branch:]
        other = lattice.other[edges[branch:]]
        if barred:
            other[0] = max(0.0, other[0] - lattice.chance[list(barred)].sum())
        self.mass = before * other

    def next(self, noise: np.ndarray) -> tuple[float, int] | None:
        """The greatest value left, below all earlier ones, and the edge where its part leaves."""
        sums = np.cumsum(self.mass)
        if not len(sums) or sums[-1] < 1e-280:
            return None
        at = min(int(np.searchsorted(sums, noise[0] * sums[-1], "right")), len(sums) - 1)
        self.mass[at] = 0
        self.value = -float(np.logaddexp(-self.value, np.log(-np.log(noise[1])) - np.log(sums[-1])))
        return self.value, self.branch + at


def best_ways(lattice: Lattice, draws: list[tuple[np.ndarray, np.ndarray]], seed: int) -> list[tuple[np.ndarray, float, float]]:
    """Up to len(draws) distinct ways (edges, log probability, inclusion probability) of one text.

    draws: independent samples of all units, as from Lattice.walk. A new way
    takes the units after the one where it branches off from a fresh draw.
    """
    noise = _uniform(seed, 4 * len(draws) + 1)
    ways, heap = [draws[0]], []

    def propose(rest: _Rest, way: int) -> None:
        if (found := rest.next(noise[2 * len(heap_log):][:2])) is not None:
            heapq.heappush(heap, (-found[0], len(heap_log), found[1], way, rest))
        heap_log.append(way)

    heap_log: list[int] = []
    propose(_Rest(lattice, draws[0][0], 0, (), -float(np.log(-np.log(noise[-1])))), 0)
    while heap and len(ways) < len(draws):
        value, _, at, way, rest = heapq.heappop(heap)
        edges, begin = ways[way]
        fresh, fresh_begin = draws[len(ways)]
        barred = (*(rest.barred if at == rest.branch else ()), int(edges[at]))
        propose(rest, way)
        unit = int(np.searchsorted(begin, at, "right")) - 1
        node = lattice.start[edges[at]]
        out = lattice.head[node] + np.arange(lattice.count[node])
        out = out[~np.isin(out, barred)]
        sums, turn = np.cumsum(lattice.chance[out]), _uniform(seed ^ 0x5DEECE66D * (len(ways) + 1), int(lattice.end[node] - node))
        tail = [int(out[min(int(np.searchsorted(sums, turn[0] * sums[-1], "right")), len(out) - 1)])]
        while (node := lattice.to[tail[-1]]) != lattice.end[node]:
            tail.append(int(lattice.step(np.array([node]), turn[len(tail):len(tail) + 1])[0]))
        new = np.concatenate([edges[:at], tail, fresh[fresh_begin[unit + 1]:]]).astype(np.int64)
        ways.append((new, np.concatenate([begin[:unit + 1], fresh_begin[unit + 1:] - fresh_begin[unit + 1] + at + len(tail)])))
        propose(_Rest(lattice, new, at, barred, -value), len(ways) - 1)
    limit = -heap[0][0] if heap else -np.inf
    logs = [float(lattice.log[e].sum()) for e, _ in ways]
    return [(e, p, float(-np.expm1(-np.exp(min(p - limit, 50.0))))) for (e, _), p in zip(ways, logs)]


def _ids(lattice: Lattice, edges: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    pieces = lattice.piece[edges]
    if pieces.min(initial=0) > -129:  # ASCII characters are one byte each
        return np.where(pieces < 0, vocabulary.byte_ids[np.maximum(-1 - pieces, 0) & 255], pieces).astype(np.int32)
    return np.concatenate([[p] if p >= 0 else vocabulary.byte_ids[list(chr(-1 - p).encode("utf-8", "surrogatepass"))]
                           for p in pieces.tolist()]).astype(np.int32)


def segment(texts: list[str], keys: np.ndarray, vocabulary: Vocabulary, ways: int) -> Iterator[list[tuple[np.ndarray, float, float]]]:
    """For each text its distinct sampled ways: (piece ids, log probability, inclusion probability)."""
    split = [UNIT.findall(" " + t) for t in texts]
    codes, distinct = pd.factorize(np.array([u for s in split for u in s], dtype=object))
    lattice = Lattice(distinct.tolist(), vocabulary)
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in split])])
    place = np.arange(len(codes)) - np.repeat(bounds[:-1], np.diff(bounds))
    base = mix(np.repeat(keys, np.diff(bounds)) + mix(place.astype(np.uint64)))
    drawn = [lattice.walk(codes, mix(base + np.uint64(k))) for k in range(ways)]
    for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        own = [(edges[begin[a]:begin[b]], begin[a:b + 1] - begin[a]) for edges, begin in drawn]
        yield [(_ids(lattice, e, vocabulary), p, q) for e, p, q in best_ways(lattice, own, int(keys[k]))]


_OUT = "way int, pieces array<int>, log_probability double, inclusion double, restored boolean"


def _encoded(batches: Iterator[pa.RecordBatch], shared, ways: int) -> Iterator[pa.RecordBatch]:
    vocabulary = shared.value
    for batch in batches:
        texts = [x or "" for x in batch.column(batch.num_columns - 2).to_pylist()]
        keys = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False).view(np.uint64)
        a = 0
        while a < len(texts):
            b, size = a, 0
            while b < len(texts) and (b == a or size + len(texts[b]) <= BLOCK_CHARS):
                size, b = size + len(texts[b]), b + 1
            rows, out = [], []
            for k, found in enumerate(segment(texts[a:b], keys[a:b], vocabulary, ways), a):
                for n, (ids, p, q) in enumerate(found, 1):
                    rows.append(k)
                    out.append((n, ids, p, q, vocabulary.decode(ids) == texts[k]))
            way, ids, p, q, same = zip(*out)
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            kept = [c.take(pa.array(rows)) for c in batch.columns[:-2]]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(way, pa.int32()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                 pa.array(p), pa.array(q), pa.array(same)],
                names=[*batch.schema.names[:-2], "way", "pieces", "log_probability", "inclusion", "restored"])
            a = b


def sample_segmentations(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                         ways: int = 2, keep: list[str] | None = None) -> DataFrame:
    """Up to `ways` distinct sampled segmentations of each document, one row each.

    Columns: those of `keep` (the id by default), way (from 1, by falling noisy
    value), pieces (ids), log_probability, inclusion (the chance to be among the
    sampled ways, given where the next one lies) and restored (whether decoding
    gives the text back). A text with fewer ways gives fewer rows, at least one.
    Null and empty texts count as empty. The id and the text seed the noise, so
    repeated rows get the same ways, and so do rows without an id that share a text.

    model_path defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR
    names. The vocabulary is read once and sent to the workers.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    keep = [id_col] if keep is None else keep
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(path))
    rows = docs.select(*keep, F.col(text_col).cast("string").alias("__text"), F.xxhash64(id_col, text_col).alias("__key"))
    schema = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in keep)
    return rows.mapInArrow(functools.partial(_encoded, shared=shared, ways=ways), schema + _OUT)


def segmentation_report(docs: DataFrame) -> DataFrame:
    """Each document's sampled segmentations: the pieces, with their number and checksum."""
    return sample_segmentations(docs).select(
        "doc_id", "way", "pieces", F.size("pieces").alias("n_pieces"), F.crc32(F.array_join("pieces", " ")).alias("pieces_crc32"),
        "log_probability", "inclusion", "restored")
