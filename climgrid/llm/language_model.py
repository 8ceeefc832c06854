"""A hidden Markov language model over words.

Frequent words are symbols of their own; the others share symbols by their
last letters.  Latent states emit symbols, and a symbol emits its words in
proportion to their counts.  So the model covers an unbounded vocabulary
while its parameters stay few: the log probability of a text is its unigram
score plus what the states know about the sequence of symbols.

Training starts from the corpus-wide shares of all symbols.  Every Baum-Welch
iteration adds up the expected counts of all training texts across partitions.
Texts are trained on and scored whole, however long they are.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgrid.llm.texts import chunks, cut_lineage, summed_rows

STATES = 8
ITERATIONS = 14

# Words with symbols of their own, and shared symbols for all others.
OWN_SYMBOLS = 4096
SHARED_SYMBOLS = 1024
SYMBOLS = OWN_SYMBOLS + SHARED_SYMBOLS + 1  # the last one ends a text
END = SYMBOLS - 1

# A word at least this frequent, relative to all tokens, is looked up in every
# task; there can't be more than 1 / FREQUENT of them.  Longer words go by a digest.
FREQUENT = 1 / 1_000_000
LONGEST_WORD = 64

# Distinct words that a task counts before it hands them on.
HELD_WORDS = 500_000

SMOOTHING = 0.1

# Encoded symbols, two bytes each, that one task unfolds at a time.
CHUNK_BYTES = 16_000_000

# Symbols whose state probabilities training holds at a time, whatever a text's length:
# few enough for a processor's cache.
HELD_SYMBOLS = 16_000

# Positions after which the recursions of training are scaled again.
SCALED_EVERY = 8


class Model(NamedTuple):
    """Probabilities of the first state, of moves between states and of symbols per state."""

    first: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def held_out(doc_id: str | Column, parts: int = 10) -> Column:
    """Whether a document belongs to the part that no training sees."""
    key = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return F.crc32(F.coalesce(key, F.lit("")).cast("binary")) % parts == 0


def shared_symbol(word: bytes) -> int:
    return OWN_SYMBOLS + zlib.crc32(word[-3:]) % SHARED_SYMBOLS


def _steps(texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols by position, longest text first: order of texts, symbols, texts per position."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    order = np.argsort(-lengths, kind="stable")
    sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    starts = np.cumsum(sizes) - sizes
    symbols = np.empty(lengths.sum(), np.int64)
    for rank, i in enumerate(order):
        symbols[starts[:lengths[i]] + rank] = texts[i]
    return order, symbols, sizes


def log_likelihoods(model: Model, texts: Sequence[np.ndarray]) -> np.ndarray:
    """Log10 probability of each sequence of symbols (none may be empty)."""
    order, symbols, sizes = _steps(texts)
    emits = np.ascontiguousarray(model.emits.T)
    found, alpha, at = np.zeros(len(texts)), np.tile(model.first, (len(texts), 1)), 0
    for step, size in enumerate(sizes.tolist()):
        alpha = alpha[:size] @ model.moves if step else alpha[:size]
        alpha *= emits[symbols[at:at + size]]
        scale = alpha.sum(axis=1)
        alpha /= scale[:, None]
        found[:size] += np.log10(scale)
        at += size
    out = np.empty(len(texts))
    out[order] = found
    return out


def _forward(model: Model, emits: np.ndarray, sizes: np.ndarray, alpha: np.ndarray | None,
             kept: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Fill ``kept`` with the forward recursion from ``alpha`` on; returns its last position."""
    at = 0
    for step, size in enumerate(sizes.tolist()):
        now = kept[at:at + size]
        if alpha is None:
            now[:] = model.first
        else:
            np.matmul(alpha[:size], model.moves, out=now)
        now *= emits[at:at + size]
        if step % SCALED_EVERY == 0:
            scale = scales[at:at + size] = now @ np.ones(STATES)
            now /= scale[:, None]
        alpha, at = now, at + size
    return alpha


def expected_counts(model: Model, texts: Sequence[np.ndarray], held: int = HELD_SYMBOLS) -> Model:
    """Expected uses of every first state, move and emission (one Baum-Welch pass).

    Texts count whole.  Positions are held in spans of about ``held`` symbols:
    the first pass keeps the forward state between spans, the second goes back
    over them from the last one.
    """
    _, symbols, sizes = _steps(texts)
    ends = np.cumsum(sizes)
    # A symbol's probabilities matter only relative to each other here.
    table = np.ascontiguousarray((model.emits / model.emits.max(axis=0)).T)
    cuts = np.flatnonzero(np.diff((ends - 1) // held, prepend=-1)).tolist()
    spans = [(i, j, int(ends[i] - sizes[i]), int(ends[j - 1]))
             for i, j in zip(cuts, [*cuts[1:], len(sizes)], strict=True)]
    entered: list[np.ndarray | None] = [None]
    for i, j, a, b in spans[:-1]:
        entered.append(_forward(model, table.take(symbols[a:b], axis=0), sizes[i:j], entered[-1],
                                np.empty((b - a, STATES)), np.empty(b - a)).copy())

    first, moves = np.zeros(STATES), np.zeros((STATES, STATES))
    uses = np.zeros((STATES, SYMBOLS))
    after = np.ones((0, STATES))  # what follows the span, for the texts that go on
    for (i, j, a, b), alpha in zip(reversed(spans), reversed(entered), strict=True):
        ahead = table.take(symbols[a:b], axis=0)
        forward, scales, backward = np.empty_like(ahead), np.ones(b - a), np.ones_like(ahead)
        _forward(model, ahead, sizes[i:j], alpha, forward, scales)
        at = b - a
        for step in range(j - 1, i - 1, -1):
            at -= sizes[step]
            now = backward[at:at + sizes[step]]
            if len(after):
                np.matmul(after, model.moves.T, out=now[:len(after)])
                if step % SCALED_EVERY == 0:
                    now /= (now @ np.ones(STATES))[:, None]
            after = ahead[at:at + sizes[step]]
            after *= now
        backward *= forward
        total = backward @ np.ones(STATES)
        backward /= total[:, None]
        for state in range(STATES):
            uses[state] += np.bincount(symbols[a:b], backward[:, state], SYMBOLS)
        if alpha is None:
            first = backward[:sizes[0]].sum(axis=0)
            alpha = np.zeros((sizes[0], STATES))
        # Each symbol's previous one lies as many places before it as texts had that one.
        ahead /= (total * scales)[:, None]
        moves += alpha[:sizes[i]].T @ ahead[:sizes[i]]
        rest = np.arange(sizes[i], b - a) - np.repeat(sizes[i:j - 1], sizes[i + 1:j])
        moves += forward.take(rest, axis=0).T @ ahead[sizes[i]:]
    return Model(first, moves * model.moves, uses)


def reestimated(counts: Model) -> Model:
    """Parameters from expected counts, lightly smoothed so that all stay positive."""
    overall = counts.emits.sum(axis=0) + SMOOTHING
    emits = counts.emits + 10 * overall / overall.sum()
    first, moves = counts.first + SMOOTHING, counts.moves + SMOOTHING
    return Model(first / first.sum(), moves / moves.sum(axis=1, keepdims=True),
                 emits / emits.sum(axis=1, keepdims=True))


def starting_model(shares: np.ndarray) -> Model:
    """States that tend to stay, with slightly uneven shares of all symbols."""
    random = np.random.default_rng(0)
    emits = shares * random.uniform(0.5, 1.5, (STATES, SYMBOLS))
    moves = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
    return Model(np.full(STATES, 1 / STATES), moves, emits / emits.sum(axis=1, keepdims=True))


def _tokens(text: str) -> list[bytes]:
    """Words in UTF-8 with A to Z in lower case; a digest stands for very long ones."""
    words = text.encode().lower().split()
    if max(map(len, words), default=0) > LONGEST_WORD:
        return [w if len(w) <= LONGEST_WORD else b"\x01" + hashlib.md5(w).hexdigest().encode()
                for w in words]
    return words


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all texts, without their ends."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for frame in chunks(frames):
            for text in frame["text"]:
                counts.update(_tokens(text))
            if len(counts) > HELD_WORDS:
                yield _counted(counts)
                counts.clear()
        if counts:
            yield _counted(counts)

    return (docs.select("text").mapInPandas(run, "word string, count bigint")
            .groupBy("word").agg(F.sum("count").alias("count")))


def _counted(counts: Counter[bytes]) -> pd.DataFrame:
    return pd.DataFrame({"word": [w.decode() for w in counts], "count": list(counts.values())})


class Lookup(NamedTuple):
    """The frequent words: their places, symbols and log10 probabilities."""

    places: dict[bytes, int]
    symbols: np.ndarray
    logs: np.ndarray

    def encode(self, texts: Sequence[str]) -> pd.DataFrame:
        """Symbols of every text, what its frequent words add up to, and its other words."""
        split = [_tokens(text) for text in texts]
        lengths = np.fromiter(map(len, split), np.int64, len(split))
        owner = np.repeat(np.arange(len(split)), lengths)
        words = [w for ws in split for w in ws]
        places = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        known, rare = places >= 0, np.flatnonzero(places < 0)
        symbols = self.symbols[places]
        others = [words[i] for i in rare.tolist()]
        symbols[rare] = [shared_symbol(w) for w in others]
        ends = np.cumsum(np.bincount(owner[rare], minlength=len(split))).tolist()
        full = np.full(len(words) + len(split), END, "<u2")
        full[np.arange(len(words)) + owner] = symbols
        cuts = np.cumsum(lengths + 1).tolist()
        return pd.DataFrame({
            "n_tokens": lengths + 1,
            "n_frequent": np.bincount(owner[known], minlength=len(split)),
            "base": np.bincount(owner[known], self.logs[places[known]], len(split)),
            "symbols": [full[a:b].tobytes() for a, b in zip([0, *cuts[:-1]], cuts, strict=True)],
            "rare": [b" ".join(others[a:b]).decode()
                     for a, b in zip([0, *ends[:-1]], ends, strict=True)]})


def score(docs: DataFrame, training: Column) -> DataFrame:
    """The log10 probability of every text under a model of those where ``training`` holds.

    ``docs`` has ``doc_id, text``.  Columns ``doc_id, training, n_tokens,
    n_known, train_tokens, base_score`` (smoothed unigram) and ``score``.  Each
    text ends with one token more; null texts have only that.  Repeated rows are
    scored each on its own.  With no training texts every word is unknown.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", training.alias("training"))
    vocabulary = cut_lineage(count_words(rows.where("training")))
    n_texts = rows.where("training").count()
    n_words, n_types = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total, types = n_words + n_texts, n_types + (n_texts > 0)
    smooth = total + SMOOTHING * (types + 1)

    frequent = {w.encode(): c for w, c in vocabulary.where(
        F.col("count") >= max(1.0, total * FREQUENT)).collect()}
    ranked = sorted(frequent, key=lambda w: (-frequent[w], w))
    own = {w: i for i, w in enumerate(ranked[:OWN_SYMBOLS])}

    # Counts and types behind every shared symbol: at most SHARED_SYMBOLS rows per task.
    def share(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = sent.value
        for frame in frames:
            words = [w.encode() for w in frame["word"]]
            symbols = [-1 if w in own else shared_symbol(w) for w in words]
            grouped = frame["count"].groupby(np.array(symbols, np.int64)).agg(["sum", "size"])
            yield grouped.rename_axis("symbol").reset_index()

    sent = spark.sparkContext.broadcast(own)
    weights = np.full(SYMBOLS, SMOOTHING)  # one unknown word each
    weights[:len(own)] = [frequent[w] + SMOOTHING for w in own]
    weights[END] = n_texts + SMOOTHING
    for symbol, count, size in (vocabulary.mapInPandas(share, "symbol int, sum bigint, size bigint")
                                .where("symbol >= 0").groupBy("symbol")
                                .agg(F.sum("sum"), F.sum("size")).collect()):
        weights[symbol] += count + SMOOTHING * size
    shares = weights / smooth

    # The last place is for a table without any words.
    lookup = spark.sparkContext.broadcast(Lookup(
        {w: i for i, w in enumerate(ranked)},
        np.array([own.get(w, shared_symbol(w)) for w in ranked] + [END], np.int64),
        np.log10((np.array([frequent[w] for w in ranked] + [0]) + SMOOTHING) / smooth)))

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in chunks(frames):
            yield pd.concat([frame[["doc_id", "training"]], lookup.value.encode(frame["text"])],
                            axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    plain = f"doc_id {kind}, training boolean, n_tokens bigint, n_frequent bigint, base double"
    encoded = cut_lineage(rows.mapInPandas(encode, f"{plain}, symbols binary, rare string")
                          .withColumn("row", F.monotonically_increasing_id()))

    model = starting_model(shares)
    if n_texts:
        for _ in range(ITERATIONS):
            model = _iterated(encoded.where("training").select("symbols"), model)

    def likelihood(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, shares = final.value
        expected = np.log10(shares)
        for frame in chunks(frames, "symbols", CHUNK_BYTES):
            texts = [np.frombuffer(s, "<u2").astype(np.int64) for s in frame["symbols"]]
            gain = log_likelihoods(model, texts) - [expected[t].sum() for t in texts]
            yield frame.drop(columns="symbols").assign(gain=gain)

    final = spark.sparkContext.broadcast((model, shares))
    scored = encoded.drop("rare").mapInPandas(likelihood, f"{plain}, row bigint, gain double")
    # Only rare words are shuffled to their counts, so no word is a hot key.
    log = F.log10((F.coalesce("count", F.lit(0)) + SMOOTHING) / smooth)
    rare = (encoded.where("rare != ''").select("row", F.explode(F.split("rare", " ")).alias("word"))
            .join(vocabulary, "word", "left")
            .groupBy("row").agg(F.count("count").alias("n_rare"), F.sum(log).alias("rare_score")))
    end = float(np.log10((n_texts + SMOOTHING) / smooth))
    base = F.col("base") + end + F.coalesce("rare_score", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "training", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"), base.alias("base_score"),
        (base + F.col("gain")).alias("score"))


def _iterated(encoded: DataFrame, model: Model) -> Model:
    """One Baum-Welch iteration over all ``encoded`` texts."""
    sent = encoded.sparkSession.sparkContext.broadcast(model)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in chunks(frames, "symbols", CHUNK_BYTES):
            part = expected_counts(sent.value, [np.frombuffer(s, "<u2") for s in frame["symbols"]])
            total = part if total is None else Model(*map(np.add, total, part))
        if total is not None:
            values = np.concatenate([x.ravel() for x in total]).reshape(STATES, -1)
            yield pd.DataFrame({"row": np.arange(STATES, dtype=np.int32), "sums": list(values)})

    # The parameters are few and fixed in number, whatever the corpus.
    values = summed_rows(encoded.mapInPandas(count, "row int, sums array<double>")).ravel()
    first, moves, emits = np.split(values, [STATES, STATES * (1 + STATES)])
    return reestimated(Model(first, moves.reshape(STATES, STATES), emits.reshape(STATES, SYMBOLS)))
