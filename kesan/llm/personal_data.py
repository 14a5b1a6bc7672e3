"""Personal data in texts, by weak supervision.

Each text gives candidate spans: the base spans, which fully match a strict
form, and looser ones. Three labelers vote on every candidate: its form, a
gazetteer of known beginnings and endings, and the words before it.
Expectation-maximisation estimates from the votes' counts how reliable each
labeler is, and a classifier of span shapes is trained on the resulting
probabilities. Base spans always stay; the classifier decides on the others.

Votes and shapes are small codes, so their counts over the whole corpus make a
table of bounded size, and that table is all that training needs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kesan.session import materialize

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Looser forms: addresses with a spelled-out at sign, of any length, and long internet addresses.
_AT_WORD = re.compile(r"[\[(](?:at|AT)[\])]")
_DOT_WORDS = re.compile(r" ?[A-Za-z0-9-]+(?: ?[\[(](?:dot|DOT)[\])] ?[A-Za-z0-9-]+|\.[A-Za-z0-9-]+)+")
# National phone numbers, with an area code in brackets or groups parted by dots.
_NATIONAL = re.compile(r"(?<![0-9.+])(?:\([0-9]{2,5}\) ?[0-9]+(?:[ .-][0-9]+)*|[0-9]{2,5}(?:\.[0-9]{2,5}){2,4})(?![0-9]|\.[0-9])")
_LONG_IP = re.compile(r"(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

# Gazetteer: endings of mail domains, first digits of card issuers, and
# beginnings of phone numbers, by kind.
DOMAIN_ENDINGS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "it", "uk", "eu", "example")
CARD_STARTS = ("34", "37", "4", "51", "52", "53", "54", "55", "6")
PHONE_STARTS = ("+", "00", "0", "(")
# Words that announce personal data of a kind, and words that announce other numbers.
CONTEXT = {
    EMAIL: ("mail", "contact", "write to", "correo", "courriel"),
    IP: ("ip", "address", "host", "server", "client"),
    CARD: ("card", "visa", "credit", "tarjeta", "carte", "karte"),
    PHONE: ("phone", "tel", "call", "mobile", "fax", "whatsapp"),
}
OTHER_CONTEXT = ("version", "release", "isbn", "invoice", "order", "page", "section", "serial")
CONTEXT_REACH = 32

SPAN = "struct<kind:int,start:int,end:int,base:boolean,votes:int,shape:int>"
SHAPES = 128


def passes_luhn(digits: str) -> bool:
    doubled = sum(int(x) if k % 2 == 0 else int(x) * 2 - 9 * (x > "4") for k, x in enumerate(reversed(digits)))
    return doubled % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: for each at sign, the longest local part before it and the domain after it."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            yield start, m.end()
            end = m.end()
        at = text.find("@", at + 1)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all strict matches, in that order."""
    out = [(EMAIL, a, b) for a, b in _emails(text)]
    out += [(IP, *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) < 256 for x in m[0].split("."))]
    for m in _NUMBER.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            out.append((CARD, *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            out.append((PHONE, *m.span()))
    return out


def looser_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of matches of the looser forms."""
    out, last = [], 0
    for m in _AT_WORD.finditer(text):
        start = end = m.start() - (text[m.start() - 1:m.start()] == " ")
        while start > last and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < end and (right := _DOT_WORDS.match(text, m.end())):
            out.append((EMAIL, start, right.end()))
            last = right.end()
    out += [(PHONE, *m.span()) for m in _NATIONAL.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    if text.count(":") >= 7:
        out += [(IP, *m.span()) for m in _LONG_IP.finditer(text)]
    for m in _NUMBER.finditer(text):
        if 9 <= len(m[0]) <= 24:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 15:
                out.append((CARD, *m.span()))
            elif 9 <= len(digits) <= 12 and len(digits) < len(m[0]):
                out.append((PHONE, *m.span()))
    return out


def votes(text: str, kind: int, start: int, end: int, base: bool) -> int:
    """The three labelers' votes, each 0 (against), 1 (none) or 2 (for), as digits to base three."""
    span = text[start:end]
    form = 2 if base else 1
    if kind == CARD and not base:
        form = 2 if passes_luhn(re.sub("[^0-9]", "", span)) else 0
    known = {EMAIL: span.rsplit(".", 1)[-1].lower() in DOMAIN_ENDINGS, IP: not span.startswith(("0", "255")),
             CARD: span.startswith(CARD_STARTS), PHONE: span.startswith(PHONE_STARTS)}[kind]
    before = text[max(0, start - CONTEXT_REACH):start].lower()
    context = 2 if any(x in before for x in CONTEXT[kind]) else 0 if any(x in before for x in OTHER_CONTEXT) else 1
    return form * 9 + (2 if known else 0) * 3 + context


def shape(text: str, kind: int, start: int, end: int) -> int:
    """What a span looks like, below SHAPES: its length, its separators, and whether it adjoins a letter or digit."""
    span = text[start:end]
    separators = (" " in span) + 2 * ("-" in span) + 4 * any(x in span for x in ".([:")
    touches = text[start - 1:start].isalnum() or text[end:end + 1].isalnum()
    return min(7, len(span) // 4) * 16 + separators * 2 + touches


def candidates(text: str) -> list[dict]:
    """All spans of a text with votes and shapes; looser ones only where no other span is."""
    found = [(*x, True) for x in base_spans(text)]
    taken = sorted((a, b) for _, a, b, _ in found)
    starts = np.array([a for a, _ in taken])
    reach = np.maximum.accumulate([b for _, b in taken]) if taken else None
    last = 0
    for kind, a, b in sorted(looser_spans(text), key=lambda x: x[1:]):
        k = int(np.searchsorted(starts, b)) if taken else 0
        if a >= last and not (k and reach[k - 1] > a):
            found.append((kind, a, b, False))
            last = b
    return [{"kind": k, "start": a, "end": b, "base": base, "votes": votes(text, k, a, b, base), "shape": shape(text, k, a, b)}
            for k, a, b, base in found]


_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                                 ("base", pa.bool_()), ("votes", pa.int32()), ("shape", pa.int32())]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([candidates(x.as_py() or "") for x in batch.column(1)], _SPAN_TYPE)
        yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["doc_id", "found"])


def reliabilities(kind_votes: dict[int, float], rounds: int = 50) -> tuple[dict[int, float], np.ndarray]:
    """Expectation-maximisation over the votes of one kind.

    kind_votes: how many candidates have each combination of votes. Returns each
    combination's probability of being personal data, and the labelers' estimated
    chances of each vote, by truth (0, 1), labeler and vote.
    """
    codes = np.array(sorted(kind_votes))
    count = np.array([kind_votes[c] for c in codes], float)
    cast = np.stack([codes // 9, codes // 3 % 3, codes % 3])
    chance = np.tile(np.array([[0.5, 0.3, 0.2], [0.1, 0.3, 0.6]])[:, None], (1, 3, 1))
    prior = 0.5
    for _ in range(rounds):
        likely = np.array([[chance[t, k][cast[k]] for k in range(3)] for t in (0, 1)]).prod(1)
        true = prior * likely[1] / (prior * likely[1] + (1 - prior) * likely[0])
        prior = float(np.clip((true @ count + 1) / (count.sum() + 2), 0.01, 0.99))
        for t, weight in ((0, (1 - true) * count), (1, true * count)):
            for k in range(3):
                seen = np.bincount(cast[k], weight, 3) + [[1.0, 0.6, 0.4], [0.2, 0.6, 1.2]][t]
                chance[t, k] = seen / seen.sum()
    return dict(zip(codes.tolist(), true.tolist())), chance


def train(cells: list[tuple[int, int, int, int]], steps: int = 300) -> np.ndarray:
    """For each kind and shape, the classifier's probability that such a span is personal data.

    cells: (kind, votes, shape, count). The classifier is a logistic regression
    on the parts of a shape.
    """
    out = np.zeros((len(KINDS), SHAPES))
    parts = np.arange(SHAPES)
    features = np.concatenate([np.eye(8)[parts // 16], np.eye(8)[parts // 2 % 8], np.eye(2)[parts % 2]], 1)
    for kind in range(len(KINDS)):
        mine = [x for x in cells if x[0] == kind]
        if not mine:
            continue
        by_votes: dict[int, float] = {}
        for _, v, _, n in mine:
            by_votes[v] = by_votes.get(v, 0) + n
        probability, _ = reliabilities(by_votes)
        total, true = np.zeros(SHAPES), np.zeros(SHAPES)
        for _, v, s, n in mine:
            total[s] += n
            true[s] += n * probability[v]
        w = np.zeros(features.shape[1])
        for _ in range(steps):
            guess = 1 / (1 + np.exp(-features @ w))
            w += 2.0 * (features.T @ (true - total * guess) / total.sum() - 0.001 * w)
        out[kind] = 1 / (1 + np.exp(-features @ w))
    return out


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """One row for each document: doc_id and spans, an array of (kind, start, end, base) by kind, then start.

    Positions count code points, the end exclusive; kind indexes KINDS. Spans
    beyond the base ones have a probability of `least` at least. Null and empty
    texts have no spans; rows without an id and repeated rows each give a row.
    Other columns are ignored.
    """
    found = materialize(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
                        .mapInArrow(_find, f"doc_id {docs.schema[id_col].dataType.simpleString()}, found array<{SPAN}>"), "spans")
    # At most 4 kinds x 27 votes x 128 shapes.
    cells = found.select(F.inline("found")).groupBy("kind", "votes", "shape").count().collect()
    likely = train([(x["kind"], x["votes"], x["shape"], x["count"]) for x in cells])
    accepted = F.array(*[F.lit(int(x)) for x in np.flatnonzero(likely >= least)], F.lit(-1))
    stays = F.filter("found", lambda x: x["base"] | F.array_contains(accepted, x["kind"] * SHAPES + x["shape"]))
    return found.select("doc_id", F.array_sort(F.transform(stays, lambda x: F.struct(
        x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["base"].alias("base")))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", names[x["kind"]], x["start"].cast("string"), x["end"].cast("string"))), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """For each document, counts and a digest of its base spans, and all its spans as text."""
    base = F.filter("spans", lambda x: x["base"])

    def of(kind: int) -> Column:
        return F.size(F.filter(base, lambda x: x["kind"] == kind)).cast("long")

    return personal_spans(docs).select(
        "doc_id",
        *[of(k).alias(f"n_{name}") for k, name in enumerate(KINDS)],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
