"""Personal data in texts: mail addresses, IP addresses, card and phone numbers.

Exact rules find the usual forms. A character-level network finds further ones, such as a phone
number without its country code: a bidirectional LSTM with a CRF over its tags, trained in NumPy from
labelled spans. It reads long texts in overlapping windows. What the windows find is put together
over the whole text, and spans that the rules found always stay.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow import map_batches, saved

KINDS = ("email", "ip", "card", "phone")
#: Characters that the network reads together, and that neighbouring windows share.
WINDOW, SHARED = 128, 48
#: Labelled pieces of text that training takes of each kind, and of pieces without personal data.
PIECES_OF_KIND = 1200
PIECE = 48
HIDDEN = 16
ROUNDS, BATCH, RATE = 500, 48, 0.015

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 16 <= len(digits) <= 19 and _luhn(digits)


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in re.findall(r"[0-9]+", text)]
    return len(parts) == 4 and all(len(p) < 4 and int(p or 0) <= 255 for p in parts)


def _is_phone(text: str) -> bool:
    return 8 <= len(_digits(text)) <= 15


def _emails(text: str) -> list[Span]:
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", max(free, at + 1))
    return found


def rule_spans(text: str) -> list[Span]:
    """What the exact rules find: by kind, leftmost first, without overlaps within a kind.

    Every rule reads a text in linear time, also one without any spaces.
    """
    found = _emails(text)
    for kind, pattern, valid in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(m[0])]
    return found


def _plausible(kind: str, text: str) -> bool:
    """Whether a span that the network found holds what its kind needs."""
    valid = {"ip": _is_ip, "card": _is_card, "phone": _is_phone}.get(kind)
    return valid(text) if valid else bool(re.search(r"[0-9@]", text))


def _codes(text: str) -> np.ndarray:
    """Character classes: 1 for non-ASCII, equal for all digits; 0 is left for places outside the text."""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    code = np.where(code < 128, code + 2, 1)
    return np.where((code >= 50) & (code < 60), 50, code).astype(np.int16)


CLASSES = 130


class Tagger(NamedTuple):
    """A bidirectional LSTM and a CRF. Tag 0 is other text; 2k + 1 begins and 2k + 2 goes on with the k-th kind."""

    kinds: tuple[str, ...]
    enter: np.ndarray  # (2 directions, classes, 4 gates): from characters, bias included
    again: np.ndarray  # (2, hidden, 4 gates): from the last state
    out: np.ndarray  # (2 hidden + 1, tags)
    follow: np.ndarray  # (tags + 1, tags): from tag to tag; the last row starts a window


def new_tagger(kinds: tuple[str, ...], rng: np.random.Generator, hidden: int = HIDDEN) -> Tagger:
    tags = 2 * len(kinds) + 1
    enter = rng.normal(0, 0.3, (2, CLASSES, 4 * hidden))
    enter[:, :, hidden : 2 * hidden] += 1  # remember at first
    weights = [enter, rng.normal(0, hidden**-0.5, (2, hidden, 4 * hidden)), rng.normal(0, 0.1, (2 * hidden + 1, tags))]
    return Tagger(kinds, *(w.astype(np.float32) for w in weights), np.zeros((tags + 1, tags), np.float32))


def _states(model: Tagger, codes: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """(windows, places, 2 hidden) states of ``codes`` (windows, places); with ``keep`` also each step's values."""
    hidden, (rows, places) = model.again.shape[1], codes.shape
    both = np.stack([codes, codes[:, ::-1]])
    state = cell = np.zeros((2, rows, hidden), np.float32)
    states, steps = np.empty((2, places, rows, hidden), np.float32), []
    for t in range(places):
        gates = np.stack([model.enter[0][both[0, :, t]], model.enter[1][both[1, :, t]]]) + state @ model.again
        gates[..., : 3 * hidden] *= 0.5
        np.tanh(gates, out=gates)
        gates[..., : 3 * hidden] = gates[..., : 3 * hidden] * 0.5 + 0.5
        put, hold, show, new = (gates[..., k * hidden : (k + 1) * hidden] for k in range(4))
        before, cell = cell, hold * cell + put * new
        bent = np.tanh(cell)
        if keep:
            steps.append((gates, before, bent, state))
        state = show * bent
        states[:, t] = state
    return np.concatenate([states[0], states[1, ::-1]], -1).transpose(1, 0, 2), steps


def _emissions(model: Tagger, states: np.ndarray) -> np.ndarray:
    return states @ model.out[:-1] + model.out[-1]


def loss_and_slopes(model: Tagger, codes: np.ndarray, tags: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """The mean negative log-likelihood of ``tags``, and its slopes for each of the model's arrays."""
    rows, places = codes.shape
    hidden, many = model.again.shape[1], model.follow.shape[1]
    states, steps = _states(model, codes, keep=True)
    score = _emissions(model, states).astype(float)
    top, move = score.max(2, keepdims=True), np.exp(model.follow.astype(float))
    fit, gold = np.exp(score - top), np.eye(many)[tags]
    # chances of the tags so far, and of the tags to come, both scaled at every place
    ahead, back, size = np.empty_like(fit), np.ones_like(fit), np.empty((rows, places, 1))
    for t in range(places):
        ahead[:, t] = fit[:, t] * (ahead[:, t - 1] @ move[:-1] if t else move[-1])
        size[:, t] = ahead[:, t].sum(1, keepdims=True)
        ahead[:, t] /= size[:, t]
    for t in range(places - 1, 0, -1):
        back[:, t - 1] = (fit[:, t] * back[:, t] / size[:, t]) @ move[:-1].T
    whole = np.log(size).sum() + top.sum()
    right = (score * gold).sum() + model.follow[tags[:, :-1], tags[:, 1:]].sum() + model.follow[-1][tags[:, 0]].sum()
    slope = ahead * back - gold

    def pairs(first, second):
        return first[:, :-1].reshape(-1, many).T @ second[:, 1:].reshape(-1, many)

    expected = move[:-1] * pairs(ahead, fit * back / size)
    follow = np.vstack([expected - pairs(gold, gold), slope[:, 0].sum(0)])
    slope = slope.astype(np.float32)
    flat = slope.reshape(-1, many)
    out = np.vstack([states.reshape(len(flat), -1).T @ flat, flat.sum(0)])

    above = (slope @ model.out[:-1].T).transpose(1, 0, 2)
    above = np.stack([above[..., :hidden], above[::-1, :, hidden:]])
    gate_slopes = np.empty((2, places, rows, 4 * hidden), np.float32)
    again = np.zeros_like(model.again)
    state = cell = np.zeros((2, rows, hidden), np.float32)
    for t in range(places - 1, -1, -1):
        gates, before, bent, last = steps[t]
        put, hold, show, new = (gates[..., k * hidden : (k + 1) * hidden] for k in range(4))
        state = state + above[:, t]
        cell = cell + state * show * (1 - bent * bent)
        here = np.concatenate([cell * new, cell * before, state * bent, cell * put], -1)
        here[..., : 3 * hidden] *= gates[..., : 3 * hidden] * (1 - gates[..., : 3 * hidden])
        here[..., 3 * hidden :] *= 1 - new * new
        gate_slopes[:, t] = here
        again += last.transpose(0, 2, 1) @ here
        state, cell = here @ model.again.transpose(0, 2, 1), cell * hold
    each = np.eye(CLASSES, dtype=np.float32)
    enter = np.stack(
        [
            each[codes.T.ravel()].T @ gate_slopes[0].reshape(-1, 4 * hidden),
            each[codes[:, ::-1].T.ravel()].T @ gate_slopes[1].reshape(-1, 4 * hidden),
        ]
    )
    return (whole - right) / rows, [x / rows for x in (enter, again, out, follow)]


def best_tags(model: Tagger, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest tags of every window, and how much better each fits its place than tag 0."""
    score = _emissions(model, _states(model, codes)[0])
    came = np.empty(score.shape, np.int8)
    best = score[:, 0] + model.follow[-1]
    for t in range(1, codes.shape[1]):
        steps = best[:, :, None] + model.follow[:-1]
        came[:, t] = steps.argmax(1)
        best = score[:, t] + steps.max(1)
    tags = np.empty(codes.shape, np.int8)
    tags[:, -1] = best.argmax(1)
    for t in range(codes.shape[1] - 1, 0, -1):
        tags[:, t - 1] = np.take_along_axis(came[:, t], tags[:, t, None].astype(np.int64), 1)[:, 0]
    gain = np.take_along_axis(score, tags[..., None].astype(np.int64), 2)[..., 0] - score[..., 0]
    return tags, gain


def _rewritten(kind: str, text: str, rng: np.random.Generator) -> str:
    """The same data in a form that the rules miss."""
    if kind == "email":
        return text.replace("@", str(rng.choice([" @ ", "(@)", "[@]"])))
    if kind == "phone":
        return re.sub(r"^\+[0-9]+[ .-]*", "", text)
    if kind == "ip":
        return text.replace(".", str(rng.choice([" . ", "[.]", ". "])))
    if kind == "card":
        digits, gap = _digits(text), str(rng.choice([".", "/", "  ", "_"]))
        return gap.join(digits[k : k + 4] for k in range(0, len(digits), 4))
    return text


def _training_row(text: str, spans: list[Span], kinds: tuple[str, ...], rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Classes and tags of a piece of text; each span is rewritten with a chance of one half."""
    parts, tags, at = [], [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start < at or kind not in kinds:
            continue
        own = text[start:end]
        if rng.random() < 0.5:
            own = _rewritten(kind, own, rng) or own
        parts += [text[at:start], own]
        tag = 2 * kinds.index(kind) + 1
        tags += [0] * (start - at) + [tag] + [tag + 1] * (len(own) - 1)
        at = end
    code = np.zeros(PIECE, np.int64)
    tag = np.zeros(PIECE, np.int64)
    whole = _codes("".join([*parts, text[at:]]))[:PIECE]
    code[: len(whole)] = whole
    tag[: min(len(tags), PIECE)] = tags[:PIECE]
    return code, tag


def train(labelled: DataFrame, kinds: tuple[str, ...] = KINDS, seed: int = 0) -> Tagger | None:
    """A tagger of the labelled spans; None if there are none.

    ``labelled`` has text, of up to ``PIECE`` characters, and spans, an array of (kind, start, end).
    Up to ``PIECES_OF_KIND`` different pieces with each kind and as many without any reach the driver.
    """
    rows = []
    labelled = labelled.select("text", "spans").dropDuplicates(["text"])
    for kind in (*kinds, None):
        some = F.size("spans") == 0 if kind is None else F.exists("spans", lambda s: s["kind"] == kind)
        rows += labelled.where(some).orderBy(F.xxhash64("text"), "text").limit(PIECES_OF_KIND).collect()
    if not any(r.spans for r in rows):
        return None
    rng = np.random.default_rng(seed)
    model = new_tagger(kinds, rng)
    first, second = ([np.zeros_like(w) for w in model[1:]] for _ in range(2))
    for step in range(1, ROUNDS + 1):
        some = [rows[i] for i in rng.integers(0, len(rows), BATCH)]
        codes, tags = zip(*(_training_row(r.text, [tuple(s) for s in r.spans], kinds, rng) for r in some))
        _, slopes = loss_and_slopes(model, np.stack(codes), np.stack(tags))
        size = np.sqrt(sum(float((s * s).sum()) for s in slopes))
        rate = RATE * min(1, 2 * (1 - step / (ROUNDS + 1)))
        for w, s, a, b in zip(model[1:], slopes, first, second):
            s = s * min(1, 5 / (size + 1e-9))
            a += 0.1 * (s - a)
            b += 0.01 * (s * s - b)
            w -= (rate * a / (1 - 0.9**step) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def rule_labelled(docs: DataFrame) -> DataFrame:
    """(text, spans) training pieces around all that the rules find, and around other numbers."""

    def make():
        def apply(batch):
            pieces, labels = [], []
            for text in batch["text"].filter(_may_hold_data(batch["text"])).to_pylist():
                spans = rule_spans(text)
                free = next((m.start() for m in re.finditer(r"[0-9@]+", text) if not any(a <= m.start() < b for _, a, b in spans)), None)
                for at in [a for _, a, _ in spans] + [free] * (free is not None):
                    low = max(0, at - hash_place(text, at))
                    inside = [(k, a - low, b - low) for k, a, b in spans if a < low + PIECE and b > low]
                    if all(a >= 0 and b <= PIECE for _, a, b in inside):  # none cut off
                        pieces.append(text[low : low + PIECE])
                        labels.append([dict(zip(("kind", "start", "end"), s)) for s in inside])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.string()), pa.array(labels, kind)], ["text", "spans"])

        return apply

    found = map_batches(docs.select("text"), make, "text string, spans array<struct<kind: string, start: int, end: int>>", sized_by="text")
    return saved(found.distinct(), "labelled-pieces")


def hash_place(text: str, at: int) -> int:
    """Characters before a span in its training piece: differs from span to span, equal in every run."""
    return (at * 31 + len(text) * 17) % (PIECE // 2)


def _may_hold_data(column: pa.Array) -> pa.Array:
    return pc.fill_null(pc.match_substring_regex(column, "[0-9@]"), False)


def put_together(text: str, pieces: list[tuple[str, int, int, float]], fixed: list[Span]) -> list[Span]:
    """The spans of a whole text from those of its windows, and ``fixed`` ones, which always stay.

    Pieces of one kind that overlap, as a span cut by a window's edge does with its whole, become one.
    Of others that overlap, those with the largest total gain stay. None overlaps a fixed span.
    """
    joined: list[list] = []
    for kind in sorted({p[0] for p in pieces}):
        own: list[list] = []
        for _, start, end, gain in sorted(p for p in pieces if p[0] == kind):
            if own and start < own[-1][1]:
                own[-1][1:] = max(own[-1][1], end), max(own[-1][2], gain), kind
            else:
                own.append([start, end, gain, kind])
        joined += own
    able = []
    for start, end, gain, kind in joined:
        while start < end and text[start].isspace():
            start += 1
        while start < end and text[end - 1].isspace():
            end -= 1
        if gain > 0 and _plausible(kind, text[start:end]) and not any(a < end and start < b for _, a, b in fixed):
            able.append((end, start, gain, kind))
    able.sort()
    ends = [e for e, *_ in able]
    best = [(0.0, None)]  # by how many of ``able`` may be used: total gain, and whether the last one is
    for i, (_, start, gain, _) in enumerate(able):
        before = int(np.searchsorted(ends[:i], start, side="right"))
        best.append(max((best[before][0] + gain, before), (best[i][0], -1)))
    chosen, i = [], len(able)
    while i:
        if best[i][1] >= 0:
            end, start, _, kind = able[i - 1]
            chosen.append((kind, start, end))
            i = best[i][1]
        else:
            i -= 1
    return fixed + chosen


def network_spans(model: Tagger, texts: list[str]) -> list[list[tuple[str, int, int, float]]]:
    """What the network finds in each window of the texts: (kind, start, end, gain), in the text's characters.

    Personal data holds a digit or an at sign, so windows without either are passed over.
    """
    owners, starts, windows = [], [], []
    for i, text in enumerate(texts):
        codes = _codes(text)
        marks = np.flatnonzero((codes == 50) | (codes == ord("@") + 2))
        step = WINDOW - SHARED
        near = np.unique(np.concatenate([marks // step, np.maximum(marks - SHARED, 0) // step])) if len(marks) else []
        for start in (int(k) * step for k in near):
            window = np.zeros(WINDOW, np.int16)
            part = codes[start : start + WINDOW]
            window[: len(part)] = part
            owners.append(i)
            starts.append(start)
            windows.append(window)
    found: list[list[tuple[str, int, int, float]]] = [[] for _ in texts]
    for at in range(0, len(windows), 1024):
        tags, gain = best_tags(model, np.stack(windows[at : at + 1024]))
        inside = tags > 0
        begins = inside & ((tags % 2 == 1) | ~np.pad(inside, ((0, 0), (1, 0)))[:, :-1])
        for row, first in zip(*np.nonzero(begins)):
            last = first + 1
            while last < WINDOW and inside[row, last] and not begins[row, last]:
                last += 1
            kind = model.kinds[(int(tags[row, first]) - 1) // 2]
            owner, start = owners[at + row], starts[at + row]
            last = min(last, len(texts[owner]) - start)  # places outside the text may go on with a span
            if first < last:
                found[owner].append((kind, start + int(first), start + int(last), float(gain[row, first:last].sum())))
    return found


def _listed(spans: list[Span]) -> str:
    order = {kind: i for i, kind in enumerate(KINDS)}
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (order.get(s[0], len(order)), *s)))


def find(docs: DataFrame, model: Tagger | None) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its personal data.

    Counts and ``rule_spans`` are those of the exact rules, ``spans`` has the network's as well, each as
    ``kind:start:end`` in characters, joined by commas. Null and empty texts hold none. Rows may
    repeat; other columns are not looked at. Without a model only the rules work.
    """
    counts = [f"n_{kind}" for kind in KINDS]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        tagger = shared.value

        def apply(batch):
            some = np.flatnonzero(_may_hold_data(batch["text"]).to_numpy(zero_copy_only=False))
            texts = batch["text"].take(pa.array(some)).to_pylist()
            ruled = [rule_spans(t) for t in texts]
            pieces = network_spans(tagger, texts) if tagger else [[] for _ in texts]
            numbers = np.zeros((len(KINDS), batch.num_rows), np.int64)
            lists = [[""] * batch.num_rows for _ in range(2)]
            for i, text, own, more in zip(some, texts, ruled, pieces):
                for k, kind in enumerate(KINDS):
                    numbers[k, i] = sum(s[0] == kind for s in own)
                lists[0][i] = _listed(own)
                lists[1][i] = _listed(put_together(text, more, own)) if more else lists[0][i]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, numbers), *(pa.array(x, pa.string()) for x in lists)],
                ["doc_id", *counts, "rule_spans", "spans"],
            )

        return apply

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{c} long" for c in counts) + ", rule_spans string, spans string"
    return map_batches(docs.select("doc_id", F.col("text").cast("string").alias("text")), make, schema, sized_by="text")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of all documents: counts and a digest of what the rules find, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find(docs, train(rule_labelled(docs)))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2("rule_spans", 256).alias("base_sha256"), "spans")
