"""Toxicity scores from a bidirectional gated recurrent network, in numpy.

A word enters as the sum of its own vector and the mean vector of its letter
pairs, so misspellings resemble known words.  Only words that stand clearly more
often in texts of one label have a vector of their own; the others share one, so
the network can't learn single texts by heart.  Two gated recurrent layers read a
window of words in both directions, attention pools their states, and a
logistic unit scores the window.  A text scores as its worst window; windows
overlap and cover it whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.llm.texts import chunks

WINDOW, STEP = 48, 32
PAIRS = 1 << 10
WIDTH, HIDDEN = 16, 8

# What letter pairs weigh beside words.
PAIR_SHARE = np.float32(0.1)

# A telling word stands in so many training texts, and its share of toxic ones is off by
# so many standard errors.
TELLING_TEXTS = 5
TELLING_ERRORS = 4.0

# Texts of each label that the network is trained on, and the longest among them.
SAMPLE_TEXTS = 1200
SAMPLE_CHARS = 20_000

# Training takes a fixed number of steps, however few labels there are.  Each sees so many
# clean and toxic texts.  The network that judges one text in PART best is kept.
STEPS = 250
BATCH_TEXTS = (32, 16)
RATE = 0.01
PART = 5
CHECKED_EVERY = 50

# Windows that are scored together.
BATCH_WINDOWS = 1024

PAD = b""

# ASCII characters that part words become spaces.
_FOLDED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def new_network(seed: int = 0) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)

    def draw(*shape: int) -> np.ndarray:
        return (random.standard_normal(shape) * 0.3).astype(np.float32)

    # Words are known by hash, in order; the first vector is for all others.
    net = {"known": np.zeros(1, np.uint64), "words": draw(2, WIDTH) * 0.1,
           "pairs": draw(PAIRS, WIDTH) * 0.1,
           "attend": draw(2 * HIDDEN, HIDDEN), "focus": draw(HIDDEN),
           "judge": draw(2 * HIDDEN), "bias": np.full(1, -1.0, np.float32)}
    for side in "lr":
        net |= {f"in_{side}": draw(WIDTH, 3 * HIDDEN), f"state_{side}": draw(HIDDEN, 3 * HIDDEN),
                f"shift_{side}": np.zeros(3 * HIDDEN, np.float32)}
    return net


class Vocabulary:
    """The distinct words of some texts: their hashes and letter pairs."""

    def __init__(self, terms: np.ndarray):
        self.hash = pd.util.hash_array(terms, categorize=False)
        framed = np.frombuffer(b"".join([b"<" + w + b">" for w in terms]), np.uint8)
        lengths = np.fromiter(map(len, terms), np.int64, len(terms)) + 2
        ends = np.cumsum(lengths)
        inner = np.ones(len(framed), bool)
        inner[ends - 1] = False
        first = np.flatnonzero(inner)
        self.pair = (framed[first].astype(np.int64) * 257 + framed[first + 1]) % PAIRS
        self.count = lengths - 1
        self.start = np.cumsum(self.count) - self.count

    def rows(self, net: dict[str, np.ndarray]) -> np.ndarray:
        """Each word's own vector, by number; 0 for words that have none."""
        at = np.searchsorted(net["known"], self.hash).clip(max=len(net["known"]) - 1)
        return np.where(net["known"][at] == self.hash, at + 1, 0)

    def vectors(self, net: dict[str, np.ndarray]) -> np.ndarray:
        pairs = np.add.reduceat(net["pairs"][self.pair], self.start, axis=0)
        return (net["words"][self.rows(net)]
                + PAIR_SHARE * pairs / self.count[:, None].astype(np.float32))


def split_words(text: str) -> list[bytes]:
    """Lower-case words of letters, digits and characters beyond ASCII."""
    return text.encode().translate(_FOLDED).split()


def windows(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words, the word numbers of every window, and each window's text."""
    split = [split_words(t) for t in texts]
    split = [w + [PAD] * (WINDOW - len(w)) for w in split]
    codes, terms = pd.factorize(np.array([w for ws in split for w in ws] + [PAD], object))
    starts, owner, at = [], [], 0
    for i, ws in enumerate(split):
        last = len(ws) - WINDOW
        here = [*range(0, last, STEP), last]
        starts += [at + s for s in here]
        owner += [i] * len(here)
        at += len(ws)
    return terms, codes[np.array(starts)[:, None] + np.arange(WINDOW)], np.array(owner)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(net: dict[str, np.ndarray], side: str, table: np.ndarray, codes: np.ndarray,
          keep: list | None) -> np.ndarray:
    """States of one direction at every position (position, window, unit)."""
    weights, h = net[f"state_{side}"], np.zeros((len(codes), HIDDEN), np.float32)
    out = np.empty((WINDOW, len(codes), HIDDEN), np.float32)
    for t in range(WINDOW) if side == "l" else reversed(range(WINDOW)):
        x, u = table[codes[:, t]], h @ weights
        gates = _sigmoid(x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
        stay, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN:] + reset * u[:, 2 * HIDDEN:])
        if keep is not None:
            keep.append((t, h, stay, reset, new, u[:, 2 * HIDDEN:]))
        h = new + stay * (h - new)
        out[t] = h
    return out


def projected(net: dict[str, np.ndarray], inputs: np.ndarray) -> dict[str, np.ndarray]:
    """What every distinct word adds to the gates of either direction."""
    return {side: inputs @ net[f"in_{side}"] + net[f"shift_{side}"] for side in "lr"}


def forward(net: dict[str, np.ndarray], tables: dict[str, np.ndarray], codes: np.ndarray,
            kept: dict | None = None) -> np.ndarray:
    """The logit of every window.  ``kept`` gets what the gradient needs."""
    steps = {side: None if kept is None else [] for side in "lr"}
    states = np.concatenate([_read(net, side, tables[side], codes, steps[side]) for side in "lr"], axis=2)
    inner = np.tanh(states @ net["attend"])
    focus = inner @ net["focus"]
    share = np.exp(focus - focus.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", share, states)
    if kept is not None:
        kept |= {"steps": steps, "states": states, "inner": inner, "share": share, "pooled": pooled}
    return pooled @ net["judge"] + net["bias"][0]


def gradients(net: dict[str, np.ndarray], known: Vocabulary, inputs: np.ndarray,
              codes: np.ndarray, error: np.ndarray, kept: dict) -> dict[str, np.ndarray]:
    """Gradient of every parameter, given the loss's derivative by each window's logit."""
    states, inner, share = kept["states"], kept["inner"], kept["share"]
    out = {"judge": kept["pooled"].T @ error, "bias": error.sum(keepdims=True)}
    pooled = error[:, None] * net["judge"]
    by_share = np.einsum("bh,tbh->tb", pooled, states)
    by_focus = share * (by_share - (share * by_share).sum(axis=0))
    by_inner = by_focus[..., None] * net["focus"] * (1 - inner ** 2)
    out["focus"] = np.einsum("tb,tbk->k", by_focus, inner)
    out["attend"] = np.einsum("tbh,tbk->hk", states, by_inner)
    by_states = share[..., None] * pooled + by_inner @ net["attend"].T
    by_inputs = np.zeros_like(inputs)
    for i, side in enumerate("lr"):
        weights = net[f"state_{side}"]
        by_table = np.zeros((len(inputs), 3 * HIDDEN), np.float32)
        by_weights, by_h = np.zeros_like(weights), np.zeros((len(codes), HIDDEN), np.float32)
        for t, h, stay, reset, new, u in reversed(kept["steps"][side]):
            total = by_h + by_states[t, :, i * HIDDEN:(i + 1) * HIDDEN]
            by_new = total * (1 - stay) * (1 - new ** 2)
            by_x = np.concatenate([total * (h - new) * stay * (1 - stay),
                                   by_new * u * reset * (1 - reset), by_new], axis=1)
            by_u = by_x.copy()
            by_u[:, 2 * HIDDEN:] *= reset
            by_weights += h.T @ by_u
            by_h = total * stay + by_u @ weights.T
            np.add.at(by_table, codes[:, t], by_x)
        out |= {f"state_{side}": by_weights, f"in_{side}": inputs.T @ by_table,
                f"shift_{side}": by_table.sum(axis=0)}
        by_inputs += by_table @ net[f"in_{side}"].T
    out["words"], out["pairs"] = np.zeros_like(net["words"]), np.zeros_like(net["pairs"])
    np.add.at(out["words"], known.rows(net), by_inputs)
    np.add.at(out["pairs"], known.pair,
              np.repeat(PAIR_SHARE * by_inputs / known.count[:, None].astype(np.float32), known.count, axis=0))
    return out


def worst(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Position of the largest value of every owner (owners come in order)."""
    order = np.lexsort((values, owner))
    return order[np.append(np.flatnonzero(np.diff(owner[order])), len(order) - 1)]


def telling_words(texts: Sequence[str], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, in order, of words that tell the labels apart, and how clearly (> 0: toxic)."""
    found = [pd.util.hash_array(np.array([*set(split_words(t))] or [PAD], object),
                                categorize=False) for t in texts]
    known, at, counts = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    n_toxic = np.bincount(at, np.repeat(toxic, [len(f) for f in found]), len(known))
    all_toxic, all_clean = toxic.sum(), len(toxic) - toxic.sum()
    share = (counts + 1) / (len(toxic) + 2)
    error = np.sqrt(share * (1 - share) * (1 / all_toxic + 1 / all_clean))
    off = (n_toxic / all_toxic - (counts - n_toxic) / all_clean) / error
    kept = (counts >= TELLING_TEXTS) & (np.abs(off) > TELLING_ERRORS)
    return known[kept], off[kept]


def _loss(net: dict[str, np.ndarray], texts: list[str], toxic: np.ndarray) -> float:
    """Mean log loss, either label weighing the same."""
    scores = np.concatenate([score_texts(net, texts[i:i + 100]) for i in range(0, len(texts), 100)])
    right = np.where(toxic == 1, scores, 1 - scores).clip(1e-3)
    return -sum(np.log(right[toxic == label]).mean() for label in (0, 1)) / 2


def train(texts: Sequence[str], toxic: Sequence[int], steps: int = STEPS,
          seed: int = 0) -> dict[str, np.ndarray]:
    """A network fitted to labelled texts; each learns through its most telling window.

    With fewer than two texts of either label there is nothing to tell apart,
    and the network stays as it starts.
    """
    net, random = new_network(seed), np.random.default_rng(seed)
    toxic = np.asarray(toxic, np.float32)
    order = random.permutation(len(texts))
    labels = [order[toxic[order] == label] for label in (0, 1)]
    if min(map(len, labels)) < 2:
        return net
    cuts = [max(1, len(rows) // PART) for rows in labels]
    judged = np.concatenate([rows[:cut] for rows, cut in zip(labels, cuts, strict=True)])
    learned = [rows[cut:] for rows, cut in zip(labels, cuts, strict=True)]
    every = np.concatenate(learned)
    known, off = telling_words([texts[i] for i in every], toxic[every])
    telling = np.concatenate([[0], np.sign(off) * (np.abs(off) - TELLING_ERRORS) / 3]).clip(-1, 1.5)
    if len(known):
        net["known"] = known
        net["words"] = (random.standard_normal((len(known) + 1, WIDTH)) * 0.03).astype(np.float32)
        net["words"][:, 0] = telling

    learning = [k for k in net if k != "known"]
    mean = {k: np.zeros_like(net[k]) for k in learning}
    square = {k: np.zeros_like(net[k]) for k in learning}
    best, least = net, np.inf
    for step in range(1, steps + 1):
        chosen = np.concatenate([random.choice(rows, n)
                                 for rows, n in zip(learned, BATCH_TEXTS, strict=True)])
        terms, codes, owner = windows([texts[i] for i in chosen])
        # Among windows without a telling word, any one will do.
        rows = Vocabulary(terms).rows(net)
        clear = telling[rows.clip(max=len(telling) - 1)][codes].max(axis=1)
        codes = codes[worst(clear + 1e-3 * random.random(len(codes)), owner)]
        used, codes = np.unique(codes, return_inverse=True)
        words, codes = Vocabulary(terms[used]), codes.reshape(-1, WINDOW)
        inputs, kept = words.vectors(net), {}
        logits = forward(net, projected(net, inputs), codes, kept)
        error = (_sigmoid(logits) - toxic[chosen]) / len(chosen)
        rate = RATE * (1 - (step - 1) / steps) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
        for k, g in gradients(net, words, inputs, codes, error, kept).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.001 * (g * g - square[k])
            net[k] = net[k] - (rate * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
        if step % CHECKED_EVERY == 0 or step == steps:
            loss = _loss(net, [texts[i] for i in judged], toxic[judged])
            if loss < least:
                best, least = dict(net), loss
    return best


def score_texts(net: dict[str, np.ndarray], texts: Sequence[str]) -> np.ndarray:
    """Probability, from 0 to 1, that each text is toxic."""
    terms, codes, owner = windows(texts)
    tables = projected(net, Vocabulary(terms).vectors(net))
    logits = np.concatenate([forward(net, tables, codes[i:i + BATCH_WINDOWS])
                             for i in range(0, len(codes), BATCH_WINDOWS)])
    return _sigmoid(logits[worst(logits, owner)].astype(np.float64))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS) -> dict[str, np.ndarray]:
    """Train on at most ``sample`` labelled texts of each class.

    ``labels`` has ``doc_id, toxic`` (0 or 1; others are ignored).  The sample is
    drawn by hash among texts of at most ``SAMPLE_CHARS`` characters.  Null texts
    are left out.  Without labels of both kinds the network stays untrained.
    """
    short = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS)
    # The sample is drawn by id, so only its texts travel.
    found = labels.select("doc_id", "toxic").join(short.select("doc_id"), "doc_id", "left_semi")
    drawn = [found.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id")).limit(sample)
             for toxic in (0, 1)]
    labelled = short.join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
    rows = [row for toxic in (0, 1) for row in labelled.where(F.col("toxic") == toxic)
            .orderBy(F.xxhash64("doc_id"), "text").limit(sample).collect()]
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])


def score(docs: DataFrame, net: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` of every text; a null text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(net)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in chunks(frames):
            yield pd.DataFrame({"doc_id": frame["doc_id"],
                                "score": score_texts(sent.value, frame["text"])})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, score double")
