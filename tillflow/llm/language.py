"""Language identification with a bidirectional gated recurrent network over bytes.

The network is small and trained in numpy by backpropagation through time.  It reads
each word from both ends and gives every byte a probability for each language; a
document's probabilities are the means over all its bytes.  A word's bytes do not see
other words, so each task runs the network once for a distinct word.  Words are runs of
letters: digits, marks and spaces tell nothing about the language and are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.held import give_back, held
from tillflow.session import ship_package

UNDETERMINED = "und"

# Longer words are read in pieces of this many bytes.
_MOST_BYTES = 24
# Distinct words a worker keeps, and bytes of text it reads before it runs the network.
_TABLE_WORDS = 400_000
_READ_BYTES = 1_000_000
# Lower-cases A to Z and blanks all other ASCII bytes but a to z.
_LETTERS = bytes(b if b in range(97, 123) or b > 127 else 32 for b in bytes(range(256)).lower())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """Overwrites ``x``."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


class ByteTagger:
    """Two gated recurrent layers, one for each direction, and a softmax for each byte."""

    def __init__(self, languages: list[str], width: int = 16, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.languages, self.width = languages, width

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        # The first axis of the recurrent weights is the direction.
        self.weights = {
            "bytes": normal(2, 256, 3 * width, scale=0.3),
            "state": normal(2, width, 3 * width, scale=width ** -0.5),
            "bias": np.zeros((2, 1, 3 * width), np.float32),
            "out": normal(2 * width, len(languages), scale=width ** -0.5),
            "out_bias": np.zeros(len(languages), np.float32),
        }

    def _read(self, words: np.ndarray, keep: bool) -> tuple[np.ndarray, list[tuple]]:
        """States (directions, words, bytes, width) of equally long words, and what the
        way back needs."""
        w, h = self.weights, self.width
        # Both directions look their bytes up in one table.
        table = w["bytes"].reshape(512, 3 * h)
        both = np.stack([words.T, words.T[::-1] + np.int64(256)], axis=1)
        state = np.zeros((2, len(words), h), np.float32)
        states, steps = np.empty((2, words.shape[1], len(words), h), np.float32), []
        for t, at in enumerate(both):
            seen = table.take(at, axis=0)
            held = state @ w["state"]
            held += w["bias"]
            gates = _sigmoid(seen[..., :2 * h] + held[..., :2 * h])
            reset, update = gates[..., :h], gates[..., h:]
            new = reset * held[..., 2 * h:]
            new += seen[..., 2 * h:]
            np.tanh(new, out=new)
            if keep:
                steps.append((state, held[..., 2 * h:], reset, update, new))
            state = state - new
            state *= update
            state += new
            states[0, t], states[1, -1 - t] = state
        return states.transpose(0, 2, 1, 3), steps

    def _label(self, states: np.ndarray) -> np.ndarray:
        joined = np.concatenate([states[0], states[1]], axis=-1)
        scores = joined @ self.weights["out"] + self.weights["out_bias"]
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True)

    def tag(self, words: np.ndarray) -> np.ndarray:
        """Probabilities (words, bytes, languages) for a matrix of equally long words."""
        return self._label(self._read(words, keep=False)[0])

    def gradients(self, words: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy of all bytes, by backpropagation through time."""
        w, h = self.weights, self.width
        states, steps = self._read(words, keep=True)
        error = self._label(states)
        error[np.arange(len(words)), :, labels] -= 1
        error /= error.shape[0] * error.shape[1]
        joined = np.concatenate([states[0], states[1]], axis=-1)
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["out"] = np.tensordot(joined, error, axes=([0, 1], [0, 1]))
        grads["out_bias"] = error.sum(axis=(0, 1))
        back = error @ w["out"].T
        # The second direction read its bytes from the end.
        back = np.stack([back[..., :h], back[:, ::-1, h:]])
        both = np.stack([words, words[:, ::-1]])
        later = np.zeros_like(steps[0][0])
        for t in reversed(range(words.shape[1])):
            state, held, reset, update, new = steps[t]
            here = back[:, :, t] + later
            to_new = here * (1 - update) * (1 - new * new)
            to_update = here * (state - new) * update * (1 - update)
            to_reset = to_new * held * reset * (1 - reset)
            to_seen = np.concatenate([to_reset, to_update, to_new], axis=-1)
            to_held = np.concatenate([to_reset, to_update, to_new * reset], axis=-1)
            for d in range(2):
                np.add.at(grads["bytes"][d], both[d, :, t], to_seen[d])
            grads["state"] += state.transpose(0, 2, 1) @ to_held
            grads["bias"] += to_held.sum(axis=1, keepdims=True)
            later = here * update + to_held @ w["state"].transpose(0, 2, 1)
        return grads

    def fit(self, words: list[bytes], labels: np.ndarray, weights: np.ndarray, steps: int = 700,
            batch: int = 256, rate: float = 0.01, seed: int = 2) -> None:
        """Adam steps on words drawn by weight; a batch holds words of one length."""
        rng = np.random.default_rng(seed)
        pieces = [(w[i:i + _MOST_BYTES], y, p) for w, y, p in zip(words, labels, weights)
                  for i in range(0, len(w), _MOST_BYTES)]
        length = np.array([len(p[0]) for p in pieces])
        label, weight = np.array([p[1] for p in pieces]), np.array([p[2] for p in pieces], float)
        groups = []
        for n in np.unique(length):
            at = np.flatnonzero(length == n)
            matrix = np.frombuffer(b"".join(pieces[i][0] for i in at), np.uint8).reshape(-1, n)
            groups.append((matrix, label[at], np.cumsum(weight[at]) / weight[at].sum(), weight[at].sum() * n))
        share = np.array([g[3] for g in groups])
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            matrix, of, drawn, _ = groups[rng.choice(len(groups), p=share / share.sum())]
            at = np.minimum(np.searchsorted(drawn, rng.random(batch)), len(of) - 1)
            size = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in self.gradients(matrix[at], of[at]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= size * (mean[k] / (1 - 0.9 ** step)
                                           / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)


class DocumentPool:
    """Mean byte probabilities of documents, with a table of distinct words."""

    def __init__(self, tagger: ByteTagger) -> None:
        self.tagger, self.rows = tagger, {}
        self.sums = np.zeros((0, len(tagger.languages)), np.float32)

    def _learn(self, words: list[bytes]) -> None:
        """Add the summed byte probabilities of new words to the table."""
        sums = np.zeros((len(words), len(self.tagger.languages)), np.float32)
        pieces = [(w[i:i + _MOST_BYTES], row) for row, w in enumerate(words) for i in range(0, len(w), _MOST_BYTES)]
        pieces.sort(key=lambda p: len(p[0]))
        length = np.array([len(p[0]) for p in pieces])
        row = np.array([p[1] for p in pieces])
        for n in np.unique(length):
            group = np.flatnonzero(length == n)
            for at in np.array_split(group, -(-len(group) // 4096)):
                matrix = np.frombuffer(b"".join(pieces[i][0] for i in at), np.uint8).reshape(-1, n)
                np.add.at(sums, row[at], self.tagger.tag(matrix).sum(axis=1))
        self.rows.update(zip(words, range(len(self.sums), len(self.sums) + len(words))))
        self.sums = np.concatenate([self.sums, sums])

    def pool(self, texts: list[bytes]) -> np.ndarray:
        """Probabilities (texts, languages); zero for a text without words."""
        split = [t.translate(_LETTERS).split() for t in texts]
        new = set().union(*split).difference(self.rows)
        if len(new) + len(self.rows) > _TABLE_WORDS:
            self.rows, self.sums = {}, self.sums[:0]
            new = set().union(*split)
        if new:
            self._learn(sorted(new))
        out = np.zeros((len(texts), self.sums.shape[1]))
        for i, words in enumerate(split):
            if words:
                at = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
                out[i] = self.sums[at].sum(axis=0, dtype=np.float64) / sum(map(len, words))
        return out


def train_tagger(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text",
                 documents: int = 500, words: int = 20_000) -> ByteTagger:
    """Train on a bounded sample of labelled rows.

    About ``documents`` rows of each language are drawn by a hash of their text, and of
    their words the ``words`` most frequent in each language are sent to the driver.
    Rows with a null language or text are left out.  Languages count alike, whatever
    their share of the rows.  Without any row the tagger knows no language.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return ByteTagger(languages)
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    count = F.get(F.array(*[F.lit(sizes[x]) for x in languages]), F.array_position(F.lit(languages), F.col("lang")) - 1)
    drawn = rows.filter(chance * count < documents)
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = drawn.select("lang", F.explode(F.split(lowered, r"[\x00-\x60\x7B-\x7F]+")).alias("word")) \
        .filter("word <> ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    found = []
    for number, lang in enumerate(languages):
        top = counts.filter(F.col("lang") == lang).orderBy(F.desc("n"), "word").limit(words)
        listed = top.select("word", "n").toPandas()
        total = listed["n"].sum()
        found += [(w.encode(), number, n / total) for w, n in zip(listed["word"], listed["n"])]
    tagger = ByteTagger(languages)
    if len(languages) > 1 and found:
        texts, labels, weights = zip(*found)
        tagger.fit(list(texts), np.array(labels), np.array(weights))
    return tagger


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language_of(text: Column, tagger: ByteTagger) -> Column:
    """``struct<lang, score>``: the most probable language of a text and its pooled
    probability; ``und`` and 0 for a text that is null or has no letter."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pool = held(tagger.weights["out"].tobytes(), lambda: DocumentPool(tagger))
        for column in texts:
            read, size, parts = [], 0, [np.zeros((0, len(tagger.languages)))]
            for value in column:
                read.append(value.as_py() or b"")
                size += len(read[-1])
                if size >= _READ_BYTES:
                    parts.append(pool.pool(read))
                    read, size = [], 0
            chances = np.concatenate([*parts, pool.pool(read)] if read else parts)
            best = chances.argmax(axis=1)
            yield pa.StructArray.from_arrays(
                [pa.array([tagger.languages[i] for i in best], pa.string()),
                 pa.array(np.clip(chances[np.arange(len(best)), best], 0, 1))], ["lang", "score"])
            give_back()

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not tagger.languages:
        return unknown
    return F.when(has_letter(text), judge(text.cast("binary"))).otherwise(unknown)


def identify_language(docs: DataFrame, tagger: ByteTagger, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The language of every whole text: ``(id_col, lang_pred, score)``; see ``language_of``.

    Repeated rows are judged alike.  Only the text decides; other columns are not read.
    """
    ship_package(docs.sparkSession)
    found = docs.select(F.col(id_col), language_of(F.col(text_col), tagger).alias("found"))
    return found.select(id_col, F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
