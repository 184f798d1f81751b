"""Personal data in texts: fixed patterns, and a conditional random field for spellings that they miss.

E-mail and IP addresses, payment cards and phone numbers in their strict form are found by pattern. A linear-chain
conditional random field over word shapes, trained on a small labelled table, then labels every word and sign of the text.
It adds spans that have no strict form: local phone numbers, addresses with the at-sign written out, and secrets such as
access tokens and passwords. It never changes a span found by pattern.

Positions are code points, the end is exclusive. Null and empty texts have no spans. Texts of any length are read whole: a
long text is decoded in overlapping windows, and time and memory grow in proportion to the text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.batches import by_bytes
from campuspulse.llm.storage import table

# The kinds with a strict form, and all kinds.
STRICT = ("email", "ip", "card", "phone")
KINDS = (*STRICT, "secret")
EXAMPLES = Path(__file__).with_name("personal_data_examples.txt")

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# From the beginning of a run of digits and without going back, so that long runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")

# Letters and digits, or one other sign.
TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
AT_SIGN = re.compile(r"@|[\[(] ?at ?[\])]")
MARKED = re.compile(r"\{(\w+)\|(.*?)\}")
# Digits that an added span must have, least and most.
DIGITS = {"email": (0, 99), "ip": (4, 12), "card": (13, 19), "phone": (7, 15), "secret": (1, 1 << 30)}
# Words before a token that count as features.
WORDS_BEFORE = 4
# Tokens that a window of a long text decides on, those it sees on either side, and tokens decoded side by side.
WINDOW, MARGIN = 448, 32
BATCH_TOKENS = 1 << 17
BATCH_BYTES = 1 << 20

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, sought around each at-sign: the local part reaches back as far as it can."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and (found := LOCAL.search(text, max(free, start - 64), start)):
            start = found.start()
        end = DOMAIN.match(text, at + 1)
        if start < at and end:
            yield "email", start, end.end()
            free = end.end()
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[Span]:
    """Spans in strict form, by kind as listed in ``KINDS`` and then by start."""
    spans = list(_emails(text))
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


def _shape(token: str) -> str:
    """Letters by case and length class, digits by their number, mixtures by length, other signs as they are."""
    if token.isdigit():
        return f"d{min(len(token), 9)}" if len(token) < 17 else "d17"
    if token.isalpha():
        return ("A" if token[0].isupper() else "a") + ("1" if len(token) < 2 else "n")
    return f"x{min(len(token) // 8, 3)}" if token[0].isalnum() else token


def _contexts(text: str, tokens: list[tuple[int, int]]) -> list[tuple]:
    """What the features of each token depend on: five shapes around it, gaps beside it, and the words before it."""
    own = [text[a:b] for a, b in tokens]
    shapes = ["<", "<", *map(_shape, own), ">", ">"]
    gaps = [True, *(b[0] > a[1] for a, b in pairwise(tokens)), True]
    lower = [""] * WORDS_BEFORE + [word.lower() if word.isalpha() else "" for word in own]
    return [(*shapes[i : i + 5], gaps[i], gaps[i + 1], *lower[i : i + WORDS_BEFORE]) for i in range(len(tokens))]


def _names(context: tuple) -> list[str]:
    """The features of a token: shapes, pairs and a triple of them, and words."""
    shapes, (before, after), words = context[:5], context[5:7], context[7:]
    near = [f"{k}{shape}" for k, shape in enumerate(shapes)]
    pairs = [f"p{shapes[1]}_{shapes[2]}_{before}", f"q{shapes[2]}_{shapes[3]}_{after}"]
    said = [f"w{word}" for word in set(words) if word]
    return [*near, *pairs, f"triple{'_'.join(shapes[1:4])}", *said, *(f"{name}_{shapes[2]}" for name in said)]


@cache
def _character_classes() -> dict[str, np.ndarray]:
    """Whether each code point is a letter or digit, a digit, a letter, a capital or a space."""
    every = np.arange(0x110000, dtype=np.uint32).view("U1")
    classes = {"alnum": np.strings.isalnum, "digit": np.strings.isdigit, "alpha": np.strings.isalpha, "space": np.strings.isspace}
    return {name: test(every) for name, test in classes.items()} | {"upper": np.char.isupper(every)}


@dataclass
class Tokens:
    """The tokens of several texts, one after another, with what their features depend on.

    Token i has the place ``places[i]`` in ``shapes``, ``words`` and ``apart`` (whether a gap precedes it). Between two texts
    are four places that stand for the end of one and the beginning of the other.
    """

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    shapes: np.ndarray
    words: np.ndarray
    apart: np.ndarray


@dataclass
class Field:
    """A linear-chain conditional random field; label 0 is no personal data, label k is the kind k - 1."""

    names: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray
    shapes: list[str]
    words: list[str]

    def __post_init__(self):
        # Number 0 stands for shapes and words that no feature knows.
        self.shapes = ["", *sorted(set(self.shapes) - {""})]
        self.words = ["", *sorted(set(self.words) - {""})]

    def _weights(self, names: list[str]) -> np.ndarray:
        none = len(self.weights)
        return np.vstack([self.weights, np.zeros(self.weights.shape[1])])[[self.names.get(name, none) for name in names]]

    @cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Label scores of the first and last of five shapes, of the middle three with both gaps, and of a word before a shape."""
        shapes, n, gaps = self.shapes, len(self.shapes), (False, True)
        near = [self._weights([f"{k}{a}" for a in shapes]) for k in range(5)]
        before = self._weights([f"p{a}_{b}_{gap}" for a in shapes for b in shapes for gap in gaps]).reshape(n, n, 1, 2, 1, -1)
        after = self._weights([f"q{a}_{b}_{gap}" for a in shapes for b in shapes for gap in gaps]).reshape(1, n, n, 1, 2, -1)
        triple = self._weights([f"triple{a}_{b}_{c}" for a in shapes for b in shapes for c in shapes]).reshape(n, n, n, 1, 1, -1)
        single = near[1][:, None, None] + near[2][None, :, None] + near[3][None, None, :]
        middle = triple + before + after + single[:, :, :, None, None]
        said = self._weights([f"w{word}" for word in self.words])[:, None]
        said = said + self._weights([f"w{word}_{a}" for word in self.words for a in shapes]).reshape(len(self.words), n, -1)
        said[0] = 0
        return near[0], near[4], middle.reshape(n**3 * 4, -1), said.reshape(len(self.words) * n, -1)

    def read(self, texts: list[str]) -> Tokens:
        """Cut texts into tokens as ``TOKEN`` does, with their shapes and words by number."""
        joined = " ".join(texts)
        codes, classes = np.frombuffer(joined.encode("utf-32-le"), np.uint32), _character_classes()
        alnum, space = classes["alnum"][codes], classes["space"][codes]
        # A token begins at each letter or digit that follows none, and at each other sign.
        inner = np.append(False, alnum[1:] & alnum[:-1]) if len(codes) else alnum
        starts = np.flatnonzero(~space & ~inner)
        ends = np.flatnonzero(~space & ~np.append(inner[1:], False)) + 1
        length, first = ends - starts, codes[starts]

        def number(name: str) -> np.ndarray:
            before = np.append(0, np.cumsum(classes[name][codes], dtype=np.int64))
            return before[ends] - before[starts]

        known = {shape: i for i, shape in enumerate(self.shapes)}
        of = lambda names: np.array([known.get(name, 0) for name in names], np.int32)
        signs = [shape for shape in self.shapes if len(shape) == 1]
        own = np.zeros(len(starts), np.int32)
        for sign in signs:
            own[first == ord(sign)] = known[sign]
        letters = number("alpha") == length
        kinds = [
            (alnum[starts], lambda some: of(f"x{i}" for i in range(4))[np.minimum(length[some] // 8, 3)]),
            (letters, lambda some: of(("a1", "an", "A1", "An"))[2 * classes["upper"][first[some]] + (length[some] > 1)]),
            (number("digit") == length, lambda some: of(f"d{i}" for i in (*range(10), 17))[np.where(length[some] < 17, np.minimum(length[some], 9), 10)]),
        ]
        for some, shape in kinds:
            own[some] = shape(some)
        # Spans of the text and what lies between them, by bytes, are one array of strings; every second one is a token.
        wide = (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF) + 1
        byte = np.append(0, np.cumsum(wide))
        edges = np.append(np.append(0, np.stack([byte[starts], byte[ends]], 1)), byte[-1])
        pieces = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(joined.encode()))
        said = pc.index_in(pc.utf8_lower(pieces.take(pa.array(2 * np.flatnonzero(letters) + 1))), pa.array(self.words, pa.large_string()))

        begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
        bounds = np.searchsorted(starts, begins)
        places = np.arange(len(starts)) + 4 * np.repeat(np.arange(1, len(texts) + 1), np.diff(bounds))
        size = len(starts) + 4 * (len(texts) + 1)
        shapes, words, apart = np.zeros(size, np.int32), np.zeros(size, np.int32), np.ones(size, bool)
        edge = bounds + 4 * np.arange(len(texts) + 1)
        for i, sign in enumerate(">><<"):
            shapes[edge + i] = known.get(sign, 0)
        shapes[places] = own
        words[places[letters]] = said.fill_null(0).to_numpy()
        apart[places[1:]] = starts[1:] > ends[:-1]
        shift = np.repeat(begins[:-1], np.diff(bounds))
        return Tokens(starts - shift, ends - shift, bounds, places, shapes, words, apart)

    def emissions(self, tokens: Tokens, some: np.ndarray) -> np.ndarray:
        """Label scores of the tokens numbered ``some``."""
        at, n = tokens.places[some], len(self.shapes)
        far_before, far_after, middle, said = self.tables
        shapes = [tokens.shapes[at + k] for k in range(-2, 3)]
        three = (shapes[1] * n + shapes[2]) * n + shapes[3]
        scores = middle[(three * 2 + tokens.apart[at]) * 2 + tokens.apart[at + 1]]
        scores += far_before[shapes[0]]
        scores += far_after[shapes[4]]
        words = [tokens.words[at - k] for k in range(1, WORDS_BEFORE + 1)]
        for k, word in enumerate(words):
            # A word said twice counts once.
            new = word > 0
            for other in words[:k]:
                new &= word != other
            which = np.flatnonzero(new)
            scores[which] += said[word[which] * n + shapes[2][which]]
        return scores

    def viterbi(self, tokens: Tokens, first: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The likeliest labels (windows x longest) of windows of tokens, all decoded side by side; 0 behind their ends."""
        longest = int(length.max())
        inside = np.arange(longest)[:, None] < length
        some = np.where(inside, first + np.arange(longest)[:, None], first)
        scores = self.emissions(tokens, some.ravel()).reshape(longest, len(first), -1).transpose(0, 2, 1)
        # Behind its end a window stays as it is, so that its last token decides.
        best = np.empty(scores.shape)
        best[0] = scores[0]
        for j in range(1, longest):
            moved = (best[j - 1][:, None] + self.moves[:, :, None]).max(axis=0) + scores[j]
            best[j] = np.where(inside[j], moved, best[j - 1])
        labels = np.zeros((longest, len(first)), np.int64)
        last = best[-1].argmax(axis=0)
        for j in range(longest - 1, -1, -1):
            if j < longest - 1:
                last = np.where(inside[j + 1], (best[j] + self.moves[:, last]).argmax(axis=0), last)
            labels[j] = last
        return np.where(inside, labels, 0).T


def read_examples(lines: list[str]) -> list[tuple[str, list[Span]]]:
    """Texts and their marked spans; lines that begin with # are comments."""
    out = []
    for line in lines:
        text, spans, last = "", [], 0
        if not line.strip() or line.startswith("#"):
            continue
        for m in MARKED.finditer(line):
            text += line[last : m.start()]
            spans.append((m[1], len(text), len(text) + len(m[2])))
            text, last = text + m[2], m.end()
        out.append((text + line[last:], spans))
    return out


def train(examples: list[tuple[str, list[Span]]], steps: int = 200, penalty: float = 0.02) -> Field:
    """Maximum likelihood with a quadratic penalty; forward and backward sums run over all examples side by side."""
    tokens = [[m.span() for m in TOKEN.finditer(text)] for text, _ in examples]
    contexts = [_contexts(text, own) for (text, _), own in zip(examples, tokens, strict=True)]
    rows = [list(map(_names, row)) for row in contexts]
    names = {name: i for i, name in enumerate(sorted({name for row in rows for token in row for name in token}))}
    labels = len(KINDS) + 1
    n, longest = len(rows), max(map(len, rows))
    truth, real = np.zeros((n, longest), np.int64), np.zeros((n, longest), bool)
    place, feature = [], []
    for i, ((_, spans), own) in enumerate(zip(examples, tokens, strict=True)):
        for j, (start, end) in enumerate(own):
            real[i, j] = True
            truth[i, j] = next((KINDS.index(k) + 1 for k, a, b in spans if a <= start and end <= b), 0)
            place += [i * longest + j] * len(rows[i][j])
            feature += [names[name] for name in rows[i][j]]
    place, feature = np.array(place), np.array(feature)
    target = np.eye(labels)[truth] * real[:, :, None]
    pairs = real[:, 1:]
    moves_seen = np.zeros((labels, labels))
    np.add.at(moves_seen, (truth[:, :-1][pairs], truth[:, 1:][pairs]), 1)
    weights, moves = np.zeros((len(names), labels)), np.zeros((labels, labels))
    speed_w, speed_m = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)

    def lse(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))

    for _ in range(steps):
        scores = np.zeros((n * longest, labels))
        np.add.at(scores, place, weights[feature])
        scores = scores.reshape(n, longest, labels)
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for j in range(1, longest):
            step = lse(forward[:, j - 1, :, None] + moves, 1) + scores[:, j]
            forward[:, j] = np.where(real[:, j, None], step, forward[:, j - 1])
        for j in range(longest - 2, -1, -1):
            step = lse(moves[None] + (scores[:, j + 1] + backward[:, j + 1])[:, None, :], 2)
            backward[:, j] = np.where(real[:, j + 1, None], step, 0)
        total = lse(forward[:, -1], 1)[:, None, None]
        chance = np.exp(forward + backward - total) * real[:, :, None]
        joint = forward[:, :-1, :, None] + moves + (scores + backward)[:, 1:, None, :] - total[..., None]
        expected = (np.exp(np.minimum(joint, 0)) * pairs[:, :, None, None]).sum(axis=(0, 1))
        slope_w = np.zeros_like(weights)
        np.add.at(slope_w, feature, (target - chance).reshape(-1, labels)[place])
        slope_w -= penalty * weights
        slope_m = moves_seen - expected - penalty * moves
        speed_w += slope_w**2
        speed_m += slope_m**2
        weights += 0.5 * slope_w / np.sqrt(speed_w)
        moves += 0.5 * slope_m / np.sqrt(speed_m)
    every = [context for row in contexts for context in row]
    shapes, words = ([part for context in every for part in context[some]] for some in (slice(5), slice(7, None)))
    return Field(names, weights, moves, shapes, words)


def _windows(bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Windows over all tokens of every text, as rows of (text, first token, length, tokens before those that it decides on).

    Windows of like length come together, about ``BATCH_TOKENS`` tokens at a time.
    """
    rows = []
    for text, (start, end) in enumerate(pairwise(bounds.tolist())):
        for at in range(start, end, WINDOW):
            low = max(start, at - MARGIN)
            rows.append((text, low, min(end, at + WINDOW + MARGIN) - low, at - low))
    rows.sort(key=lambda row: row[2])
    windows = np.array(rows, np.int64).reshape(-1, 4)
    batch = np.cumsum(windows[:, 2]) // BATCH_TOKENS
    yield from (some for some in np.split(windows, np.flatnonzero(np.diff(batch)) + 1) if len(some))


class Taken:
    """Whether a span overlaps one of those given."""

    def __init__(self, spans: list[Span]):
        self.starts, ends = zip(*sorted((start, end) for _, start, end in spans), strict=True) if spans else ((), ())
        self.ends = list(accumulate(ends, max))

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start


def _fits(kind: str, text: str) -> bool:
    """Whether an added span can be of its kind."""
    least, most = DIGITS[kind]
    if not least <= len(NOT_DIGIT.sub("", text)) <= most:
        return False
    if kind == "email":
        return bool(AT_SIGN.search(text))
    return kind != "ip" or all(int(number) < 256 for number in re.findall("[0-9]+", text))


def added_spans(texts: list[str], known: list[list[Span]], model: Field) -> list[list[Span]]:
    """What the random field finds in each text beside the spans already known."""
    out: list[list[Span]] = [[] for _ in texts]
    taken = [Taken(spans) for spans in known]
    tokens, found = model.read(texts), []
    for windows in _windows(tokens.bounds):
        labels = model.viterbi(tokens, windows[:, 1], windows[:, 2])
        for i in np.flatnonzero(labels.any(axis=1)):
            text, low, _, first = windows[i].tolist()
            edges = np.flatnonzero(np.diff(labels[i], prepend=0, append=0)).tolist()
            found += [(text, low + a, low + b, labels[i, a]) for a, b in pairwise(edges) if labels[i, a] and first <= a < first + WINDOW]
    for i, a, b, label in sorted(found):
        kind, start, end = KINDS[label - 1], int(tokens.starts[a]), int(tokens.ends[b - 1])
        free = not out[i] or out[i][-1][2] <= start
        if free and _fits(kind, texts[i][start:end]) and not taken[i].overlaps(start, end):
            out[i].append((kind, start, end))
    return out


def personal_data(docs: DataFrame, model: Field) -> DataFrame:
    """(doc_id, spans): an array of (kind, start, end, by_pattern) per row, by kind and then start."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = "struct<kind:string,start:int,end:int,by_pattern:boolean>"
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(by_bytes(batch, 1, BATCH_BYTES) for batch in batches):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            strict = [pattern_spans(text) for text in texts]
            more = added_spans(texts, strict, shared.value)
            both = [
                sorted([(*s, True) for s in a] + [(*s, False) for s in b], key=lambda s: (KINDS.index(s[0]), s[1]))
                for a, b in zip(strict, more, strict=True)
            ]
            rows = [[dict(zip(("kind", "start", "end", "by_pattern"), s, strict=True)) for s in row] for row in both]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, arrow)], ["doc_id", "spans"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id long, spans array<{span}>")


def trained_field() -> Field:
    return train(read_examples(EXAMPLES.read_text().splitlines()))


def _written(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Number of spans of each kind found by pattern, their digest, all spans, and their number, for every document."""
    found = personal_data(table(spark, root, "documents"), trained_field())
    strict = F.filter("spans", lambda s: s.by_pattern)

    def number(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, STRICT),
        F.sha2(_written(strict), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def _redacted(text: str, spans: list[Span]) -> str:
    parts, last = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= last:
            parts += [text[last:start], f"<{kind}>"]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def redact(docs: DataFrame, model: Field) -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets, as in ``<email>``; null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        done = [texts[:0]]
        # The random field takes many times the memory of the text that it reads at once.
        for part in by_bytes(pa.record_batch([texts], ["text"]), 0, BATCH_BYTES):
            given = part.column(0).to_pylist()
            filled = [text or "" for text in given]
            strict = [pattern_spans(text) for text in filled]
            more = added_spans(filled, strict, shared.value)
            rows = [None if text is None else _redacted(text, a + b) for text, a, b in zip(given, strict, more, strict=True)]
            done.append(pa.array(rows, texts.type))
        return pa.concat_arrays(done)

    return docs.withColumn("text", clean(F.col("text").cast("string")))
