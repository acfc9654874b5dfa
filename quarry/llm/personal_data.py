"""Personal data in texts: fixed patterns, and a character tagger for what they miss.

The patterns find addresses and numbers in their usual form. Their hits, with the text around
them, train a character-level bidirectional LSTM with CRF transitions, which also finds such
data in other forms, like a phone number without its country code. The tagger reads
overlapping windows; for each character the window counts in which it lies most central, and
spans are read off the joined tags of a region, so none is cut at a window's edge.

All data of these kinds has a digit or an @, so only the surroundings of those are tagged.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import read_corpus, text_of

KINDS = ("email", "ip", "card", "phone")
#: An address is found from its @ backwards, so a long run of letters is read once and not from each of them.
EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Numbers joined by points; each four of them can be an IP address.
POINTED_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
PATTERNS = {
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Wider forms of the same data, which need the tagger's word for it.
PLAUSIBLE = {
    "email": re.compile(r"[^\s@]+@[^\s@]+\.[^\s@]+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+){3}"),
    "card": re.compile(r"[0-9][0-9 .-]+[0-9]"),
    "phone": re.compile(r"[(0-9][0-9 ().-]+[0-9]"),
}
#: Characters of context on each side of a digit or @.
MARGIN = 24
WINDOW, STRIDE = 64, 32
#: Regions of text that the tagger learns from at most: the first ones in hash order.
MAX_TRAINING_REGIONS = 3000
SEED = 5

#: Tag 0 is outside; each kind has a tag for its first character and one for the others.
TAGS = 1 + 2 * len(KINDS)
#: Printable ASCII characters have their own code, all other ones share two.
CODES = 98

Span = tuple[str, int, int]


def digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """Whether a span's content can be data of its kind."""
    if kind == "email":
        return True
    if kind == "ip":
        # Long parts are compared by length first: converting them could take long.
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))
    number = digits(text)
    if kind == "card":
        return 13 <= len(number) <= 19 and passes_luhn(number)
    return 9 <= len(number) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Places of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, leftmost first, without overlap."""
    last, at = 0, text.find("@")
    while at >= 0:
        start, end = at, at + 1
        if host := EMAIL_HOST.match(text, at):
            while start > last and text[start - 1] in EMAIL_NAME:
                start -= 1
            if start < at:
                last = end = host.end()
                yield start, end
        at = text.find("@", end)


def ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Places of ``[0-9]+(\\.[0-9]+)(\\.[0-9]+)(\\.[0-9]+)``, leftmost first, without overlap."""
    for run in POINTED_NUMBERS.finditer(text):
        ends = [m.end() for m in re.finditer("[0-9]+", run.group())]
        for k in range(3, len(ends), 4):
            yield run.start() + (ends[k - 4] + 1 if k > 3 else 0), run.start() + ends[k]


def pattern_spans(text: str) -> list[Span]:
    """Valid matches of each kind, in the order of the kinds, then of the text."""
    places = {"email": emails(text), "ip": ip_addresses(text)} | {k: (m.span() for m in p.finditer(text)) for k, p in PATTERNS.items()}
    return [(kind, start, end) for kind in KINDS for start, end in places[kind] if is_valid(kind, text[start:end])]


def regions(text: str) -> list[tuple[int, int]]:
    """Stretches of text around digits and @, merged where they meet."""
    found: list[tuple[int, int]] = []
    for m in re.finditer(r"[0-9@]+", text):
        start, end = max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], end)
        else:
            found.append((start, end))
    return found


def encode(text: str) -> np.ndarray:
    """Character codes: 1 to 95 for ASCII, 96 for white space and control characters, 97 for others."""
    code = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    return np.where(code > 126, 97, np.where(code < 33, 96, code - 31))


def windows_of(length: int) -> list[int]:
    """Starts of the windows over a region; each reaches half-way into the next."""
    return list(range(0, max(1, length - STRIDE), STRIDE))


def cut(codes: np.ndarray, start: int) -> np.ndarray:
    window = codes[start:start + WINDOW]
    return np.pad(window, (0, WINDOW - len(window)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Bidirectional LSTM over characters with a CRF on top. Arrays are time-major: (time, window, ...)."""

    HIDDEN = 24

    def __init__(self, seed: int = SEED) -> None:
        random, h = np.random.default_rng(seed), self.HIDDEN
        self.w = {"tags": random.normal(0, 0.1, (2 * h, TAGS)), "bias": np.zeros(TAGS), "moves": np.zeros((TAGS, TAGS))}
        for side in "fb":
            self.w[f"{side}_in"] = random.normal(0, 0.3, (CODES, 4 * h))
            self.w[f"{side}_loop"] = random.normal(0, h ** -0.5, (h, 4 * h))

    def lstm(self, side: str, codes: np.ndarray) -> tuple[np.ndarray, list]:
        h = self.HIDDEN
        state, cell = np.zeros((codes.shape[1], h)), np.zeros((codes.shape[1], h))
        out, steps = np.empty((*codes.shape, h)), []
        for t, code in enumerate(codes):
            sums = self.w[f"{side}_in"][code] + state @ self.w[f"{side}_loop"]
            gates = sigmoid(sums[:, :3 * h])
            new = np.tanh(sums[:, 3 * h:])
            before = cell, state
            keep, write, show = gates[:, :h], gates[:, h:2 * h], gates[:, 2 * h:]
            cell = keep * cell + write * new
            squashed = np.tanh(cell)
            state = show * squashed
            out[t] = state
            steps.append((keep, write, show, new, squashed, *before))
        return out, steps

    def lstm_slopes(self, side: str, codes: np.ndarray, steps: list, d_out: np.ndarray, slopes: dict) -> None:
        d_state, d_cell = np.zeros_like(d_out[0]), np.zeros_like(d_out[0])
        loop = self.w[f"{side}_loop"]
        d_loop, d_all = np.zeros_like(loop), np.empty((*codes.shape, loop.shape[1]))
        for t in range(len(codes) - 1, -1, -1):
            keep, write, show, new, squashed, old_cell, old_state = steps[t]
            d_state = d_state + d_out[t]
            d_cell = d_cell + d_state * show * (1 - squashed ** 2)
            d_sums = np.concatenate([
                d_cell * old_cell * keep * (1 - keep), d_cell * new * write * (1 - write),
                d_state * squashed * show * (1 - show), d_cell * write * (1 - new ** 2)], axis=1)
            d_all[t] = d_sums
            d_loop += old_state.T @ d_sums
            d_state, d_cell = d_sums @ loop.T, d_cell * keep
        code_is = np.arange(CODES)[:, None] == codes.ravel()
        slopes[f"{side}_in"], slopes[f"{side}_loop"] = code_is.astype(float) @ d_all.reshape(codes.size, -1), d_loop

    def emissions(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, f = self.lstm("f", codes)
        back, b = self.lstm("b", codes[::-1])
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return both @ self.w["tags"] + self.w["bias"], both, f, b

    def loss(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its slopes."""
        scores, both, f, b = self.emissions(codes)
        moves, (length, n) = self.w["moves"], codes.shape
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, length):
            alpha[t] = scores[t] + log_sum(alpha[t - 1][:, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            beta[t] = log_sum(moves + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = log_sum(alpha[-1], 1)
        rows, cols = np.arange(length)[:, None], np.arange(n)
        truth = scores[rows, cols, tags].sum(0) + moves[tags[:-1], tags[1:]].sum(0)

        d_scores = np.exp(alpha + beta - total[:, None])
        d_scores[rows, cols, tags] -= 1
        pairs = np.exp(alpha[:-1, :, :, None] + moves + (scores[1:] + beta[1:])[:, :, None, :] - total[:, None, None])
        slopes = {"moves": pairs.sum((0, 1))}
        np.subtract.at(slopes["moves"], (tags[:-1], tags[1:]), 1)
        slopes["tags"] = np.tensordot(both, d_scores, ((0, 1), (0, 1)))
        slopes["bias"] = d_scores.sum((0, 1))
        d_both = d_scores @ self.w["tags"].T
        self.lstm_slopes("f", codes, f, d_both[:, :, :self.HIDDEN], slopes)
        self.lstm_slopes("b", codes[::-1], b, d_both[::-1, :, self.HIDDEN:], slopes)
        return float((total - truth).mean()), {k: v / n for k, v in slopes.items()}

    def train(self, codes: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 48) -> Tagger:
        """Adam over windows of codes and tags, both (window, time)."""
        random = np.random.default_rng(SEED)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.w.items()}
        for step in range(1, steps + 1):
            rows = random.integers(0, len(codes), batch)
            _, slopes = self.loss(codes[rows].T, tags[rows].T)
            norm = np.sqrt(sum((s ** 2).sum() for s in slopes.values()))
            rate = 0.02 * (1 - 0.9 * step / steps) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for k, slope in slopes.items():
                m, v = moments[k]
                slope = slope / max(1.0, norm / 5)
                m += 0.1 * (slope - m)
                v += 0.001 * (slope ** 2 - v)
                self.w[k] = self.w[k] - rate * m / (np.sqrt(v) + 1e-8)
        return self

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The most likely tags of windows of codes, both (window, time)."""
        scores = self.emissions(codes.T)[0]
        best, came = scores[0], []
        for score in scores[1:]:
            ways = best[:, :, None] + self.w["moves"]
            came.append(ways.argmax(1))
            best = score + ways.max(1)
        tags = [best.argmax(1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(step)), tags[-1]])
        return np.stack(tags[::-1], axis=1)


def tags_of(length: int, spans: list[Span]) -> np.ndarray:
    tags = np.zeros(length, np.int64)
    for kind, start, end in spans:
        tags[start:end] = 2 + 2 * KINDS.index(kind)
        tags[start] -= 1
    return tags


def other_forms(text: str, spans: list[Span]) -> Iterator[tuple[str, list[Span]]]:
    """The text itself, and with its single phone or card number written in ways that the patterns
    don't know: without a country code, or with points between the groups."""
    yield text, spans
    if len(spans) == 1 and spans[0][0] in ("phone", "card"):
        kind, start, end = spans[0]
        number = text[start:end]
        other = (re.sub(r"^\+[0-9]+[ .-]*", "", number) if kind == "phone"
                 else ".".join(re.findall("[0-9]{1,4}", digits(number))))
        if other != number:
            yield text[:start] + other + text[end:], [(kind, start, start + len(other))]


def is_new(text: str, span: Span, known: list[Span]) -> bool:
    """Whether a tagged span is whole, plausible and away from all known ones."""
    kind, start, end = span
    content = text[start:end]
    whole = not (text[start - 1:start] + content[:1]).isalnum() and not (content[-1:] + text[end:end + 1]).isalnum()
    grouped = kind != "phone" or len(re.findall("[0-9]+", content)) > 1
    return (whole and grouped and bool(PLAUSIBLE[kind].fullmatch(content)) and is_valid(kind, content)
            and all(end <= a or start >= b for _, a, b in known))


def fit_tagger(examples: list[str]) -> Tagger | None:
    """A tagger trained on regions of text, labelled by the patterns; none without any labels.

    A region with plausible data that no pattern knows is no example: its label is what the
    tagger has to find out."""
    codes, tags, labelled = [], [], False
    for example in examples:
        known = pattern_spans(example)
        if any(is_new(example, (kind, *m.span()), known) for kind in KINDS for m in PLAUSIBLE[kind].finditer(example)):
            continue
        for text, spans in other_forms(example, known):
            labelled = labelled or bool(spans)
            line, truth = encode(text), tags_of(len(text), spans)
            for start in windows_of(len(text)):
                codes.append(cut(line, start))
                tags.append(cut(truth, start))
    return Tagger().train(np.stack(codes), np.stack(tags)) if labelled else None


def spans_of(tags: np.ndarray) -> Iterator[Span]:
    """Runs of one kind's tags; a first-character tag starts a new run."""
    kinds = (tags + 1) // 2
    edges = np.flatnonzero((np.diff(kinds, prepend=0) != 0) | ((tags % 2 == 1) & (kinds > 0)))
    for start, end in zip(edges, np.append(edges[1:], len(tags))):
        if kinds[start]:
            yield KINDS[kinds[start] - 1], int(start), int(end)


def tagged_spans(tagger: Tagger, texts: list[str], at_once: int = 512) -> list[list[Span]]:
    """Spans that the tagger finds in each text, reconciled over all windows of a region."""
    places = [(i, start, end) for i, text in enumerate(texts) for start, end in regions(text)]
    found: list[list[Span]] = [[] for _ in texts]
    todo = [(p, s) for p, (_, start, end) in enumerate(places) for s in windows_of(end - start)]
    tags = [np.zeros(end - start, np.int64) for _, start, end in places]
    lines: dict[int, np.ndarray] = {}
    for k in range(0, len(todo), at_once):
        part = todo[k:k + at_once]
        for p, _ in part:
            if p not in lines:
                i, start, end = places[p]
                lines[p] = encode(texts[i][start:end])
        for (p, s), decoded in zip(part, tagger.decode(np.stack([cut(lines[p], s) for p, s in part]))):
            # The first quarter of a window lies more central in the window before.
            skip = (WINDOW - STRIDE) // 2 if s else 0
            end = min(s + WINDOW, len(tags[p]))
            tags[p][s + skip:end] = decoded[skip:end - s]
        lines = {part[-1][0]: lines[part[-1][0]]}
    for (i, start, _), line in zip(places, tags):
        found[i] += [(kind, start + a, start + b) for kind, a, b in spans_of(line)]
    return found


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``base`` and ``more`` of every row: spans (kind, start, end in code points, end
    exclusive) that the patterns find and those that only the tagger finds.

    Null and empty texts have no spans. The tagger learns from at most MAX_TRAINING_REGIONS
    regions of ``docs``; without a single match among them it adds nothing.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    text = text_of(text_col)
    # Only texts with a digit or an @ leave the JVM.
    rows = docs.select(F.col(id_col).alias("id"), F.when(text.rlike("[0-9@]"), text).alias("text"))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [t[a:b] for t in batch["text"].to_pylist() for a, b in regions(t) if b - a <= 8 * WINDOW]
            yield pa.record_batch({"region": pa.array(found, pa.string())})

    sample = (rows.select("text").dropna().mapInArrow(examples, "region string").distinct()
              .orderBy(F.xxhash64("region"), "region").limit(MAX_TRAINING_REGIONS).toArrow())
    tagger = spark.sparkContext.broadcast(fit_tagger(sample["region"].to_pylist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))
        column = lambda rows: pa.array([[dict(zip(("kind", "start", "end"), s)) for s in r] for r in rows], kind)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            base = [pattern_spans(t) for t in texts]
            more: list[list[Span]] = [[] for _ in texts]
            if tagger.value:
                more = [[s for s in spans if is_new(t, s, b)]
                        for t, b, spans in zip(texts, base, tagged_spans(tagger.value, texts))]
            yield pa.record_batch({"id": batch["id"], "base": column(base), "more": column(more)})

    span = "array<struct<kind: string, start: long, end: long>>"
    return rows.mapInArrow(run, f"id {id_type}, base {span}, more {span}")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, checksum and list of the personal data in every document."""
    found = find_personal_data(read_corpus(spark, base_dir, "documents").select("doc_id", "text"))
    place = lambda s: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"], s["end"], s["kind"])
    listed = lambda spans: F.array_join(F.transform(
        F.sort_array(F.transform(spans, place)),
        lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(F.col("id").alias("doc_id"), *map(count, KINDS),
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.concat("base", "more")).alias("spans"), F.size("more").cast("long").alias("n_tagged"))
