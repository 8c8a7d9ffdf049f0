"""Score texts for toxicity with a string-kernel support vector machine.

The kernel counts the letter sequences that two words share, with gaps
allowed at a price, so it recognises an insult whose letters are spread out or
have others between them.  Words that mark toxic training texts serve as
Nyström landmarks: a sentence is described by how much its words resemble each
landmark, and a linear machine separates toxic from other sentences.  A text
scores as its worst sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ORDER, _DECAY = 3, 0.85  # letters in a common sequence, and the price of each letter it spans
_LIKE = 0.48  # resemblance below this counts as none
_LONGEST = 48  # longer words are cut into pieces that overlap by half
_TOGETHER = 20_000  # words compared at once
#: Digits and signs that stand for letters; other signs both join and part the letters around them.
_LOOKALIKES = str.maketrans("01345@$", "oieasas")
_SIGNS = r"[^\p{L}\p{M}]+"
_CANDIDATES = 2000  # words that landmarks are chosen from
#: Letters spelled out; ``_`` only parts them, so that a run of it can be read in one way.
_SPELLED = r"\b(?:[^\W_][ .*_-]+){3,}[^\W_]\b"


def _letters(words: list[str]) -> np.ndarray:
    """One row of code points per word, padded with zeros."""
    width = max(map(len, words), default=1) or 1
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def common_sequences(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The gap-weighted subsequence kernel of the words in ``a`` with those in ``b`` (one row, or as many as ``a``)."""
    n = b.shape[1]
    a, b = np.ascontiguousarray(a.T), np.ascontiguousarray(b.T)
    within = np.zeros((_ORDER, n + 1, a.shape[1]), np.float32)
    within[0] = 1
    total = np.zeros(a.shape[1], np.float32)
    for letter in a:
        same = ((letter == b) & (letter > 0)) * np.float32(_DECAY**2)
        total += np.einsum("jw,jw->w", same, within[_ORDER - 1, :n])
        for order in range(_ORDER - 1, 0, -1):
            run = same * within[order - 1, :n]
            for j in range(1, n):
                run[j] += _DECAY * run[j - 1]
            within[order] *= _DECAY
            within[order, 1:] += run
    return total


def resemblance(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Normalised kernel of every word with every landmark, between 0 and 1; small values are 0.

    Only words that hold at least three quarters of a landmark's letters are
    compared with it.  Other letters in a word lower its resemblance, so long
    words are also compared in windows a little longer than the landmark, which
    finds it among words joined to it.
    """
    out = np.zeros((len(words), len(landmarks)), np.float32)
    if not words or not landmarks:
        return out
    letters = _letters(words)
    alphabet = np.array(sorted(map(ord, set("".join(landmarks)))))
    bit_of = np.zeros(max(int(letters.max()), int(alphabet[-1])) + 1, np.int64)
    bit_of[alphabet] = np.int64(1) << np.arange(len(alphabet)) % 63
    bits = bit_of[letters]
    held = np.bitwise_or.reduce(bits, axis=1)
    lengths = (letters > 0).sum(1)
    for k, landmark in enumerate(landmarks):
        own = _letters([landmark])
        norm = common_sequences(own, own)[0]
        mask = np.bitwise_or.reduce(bit_of[own[0]])
        enough = lambda held: np.bitwise_count(held & mask) * 4 >= int(mask).bit_count() * 3

        def compare(of: np.ndarray, parts: np.ndarray) -> None:
            shared = common_sequences(parts, own)
            # The norm of a word is at least that of any landmark's part in it, so most words can stop here.
            near = shared >= _LIKE**2 * norm
            if near.any():
                value = shared[near] / np.sqrt(norm * np.maximum(common_sequences(parts[near], parts[near]), 1e-12))
                np.maximum.at(out[:, k], of[near], np.where(value >= _LIKE, value, 0))

        near = np.flatnonzero(enough(held) & (lengths >= _ORDER))
        whole = near[lengths[near] <= 2 * len(landmark) + 1]
        if len(whole):
            compare(whole, letters[whole, : 2 * len(landmark) + 1])
        width = len(landmark) + 2
        long = near[lengths[near] > width]
        if len(long):
            # Every second window: each holds any run of letters one longer than the landmark.
            part_bits = np.lib.stride_tricks.sliding_window_view(bits[long], width, axis=1)[:, ::2]
            word, place = np.nonzero(enough(np.bitwise_or.reduce(part_bits, axis=2)))
            if len(word):
                compare(long[word], letters[long[word, None], 2 * place[:, None] + np.arange(width)])
    return out


def suspicious_sentences(texts: pa.Array, landmarks: list[str], floors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and landmark resemblances of every sentence with a word like a landmark.

    Only resemblances above the landmark's entry in ``floors`` count.
    Sentences end at ``.``, ``!``, ``?`` or a line feed.  Letters spelled out
    one by one are read as a word.  Where signs stand between letters, the
    letters count both as one word and as several.
    """
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    spelled = pc.match_substring_regex(texts, _SPELLED).to_numpy(zero_copy_only=False)
    if spelled.any():
        # The first letter may be a word of its own, as in "a f o o l".
        read = lambda m: "{0} {1}".format(w := re.sub(r"[ .*_-]+", "", m[0]), w[1:])
        joined = [re.sub(_SPELLED, read, t) for t in texts.filter(pa.array(spelled)).to_pylist()]
        texts = pc.replace_with_mask(texts, pa.array(spelled), pa.array(joined, pa.large_string()))
    words = pc.utf8_split_whitespace(pc.replace_substring(texts, "\n", " . "))
    text_of = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
    coded = words.flatten().dictionary_encode()
    known, word = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    spaced = pc.replace_substring_regex(pa.array([w.translate(_LOOKALIKES) for w in known], pa.string()), _SIGNS, " ")
    half, pieces = _LONGEST // 2, []
    for i, parts in enumerate(map(str.split, spaced.to_pylist())):
        for w in parts if len(parts) < 2 else ["".join(parts), *parts]:
            pieces += [(i, w[at : at + _LONGEST]) for at in range(0, max(1, len(w) - half), half)]
    pieces.sort(key=lambda p: len(p[1]))
    like = np.zeros((len(known), len(landmarks)), np.float32)
    for at in range(0, len(pieces), _TOGETHER):
        some = pieces[at : at + _TOGETHER]
        found = resemblance([p for _, p in some], landmarks)
        found[found <= floors] = 0
        hot = np.flatnonzero(found.any(1))
        np.maximum.at(like, np.fromiter((i for i, _ in some), np.int64, len(some))[hot], found[hot])
    ends = np.fromiter((w.endswith((".", "!", "?")) for w in known), bool, len(known))[word]
    sentence = np.cumsum(ends) - ends
    at = np.flatnonzero(like.any(1)[word])
    keys, place = np.unique(np.stack([text_of[at], sentence[at]]), axis=1, return_inverse=True)
    features = np.zeros((keys.shape[1], len(landmarks)))
    np.maximum.at(features, place.reshape(-1), like[word[at]])
    return keys[0].astype(np.int64), features


@dataclass
class ToxicityModel:
    """Landmarks, the resemblance each asks for, the weight of each, and the line that turns margins into scores."""

    landmarks: list[str]
    floors: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (features @ self.weights + self.bias) + self.shift, -30, 30)))


def _separate(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss; the last column of ``x`` is the constant."""
    w, active = np.zeros(x.shape[1]), np.ones(len(y), bool)
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    for _ in range(100):
        part = x[active] * cost[active, None]
        w = np.linalg.solve(part.T @ x[active] + penalty, part.T @ y[active])
        now = y * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    return w


def _line(margin: np.ndarray, y: np.ndarray, cost: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits labels to margins best."""
    x, w = np.stack([margin, np.ones(len(y))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (cost * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w = w - np.linalg.solve(curve, x.T @ (cost * (p - (y > 0))) + 1e-3 * (w - [1, 0]))
    return float(max(w[0], 1e-3)), float(w[1])


def _sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``text`` and ``toxic`` of up to ``most`` labelled documents of each class, chosen by a hash of their id."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for c in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("text", "toxic")


def usual_resemblance(highest: np.ndarray) -> np.ndarray:
    """The resemblance to each landmark that all but two in a thousand clean texts stay within.

    ``highest`` has a row for each clean text.  The landmark itself always counts.
    """
    return np.minimum(np.quantile(highest, 0.998, axis=0, method="higher"), 0.99)


def fit(landmarks: list[str], floors: np.ndarray, features: np.ndarray, y: np.ndarray) -> ToxicityModel:
    """The model of texts with the given resemblances to ``landmarks``; ``y`` is 1 for toxic texts and -1 for others."""
    cost = np.where(y > 0, len(y) / (2 * (y > 0).sum()), len(y) / (2 * (y < 0).sum()))
    n = len(landmarks)
    values, vectors = np.linalg.eigh(resemblance(landmarks, landmarks) + 1e-3 * np.eye(n)) if n else (np.zeros(0), np.zeros((0, 0)))
    nystrom = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    x = np.hstack([features @ nystrom, np.ones((len(y), 1))])
    w = _separate(x, y, cost)
    return ToxicityModel(landmarks, floors, nystrom @ w[:-1], float(w[-1]), *_line(x @ w, y, cost))


def spread_landmarks(marked: list[tuple[str, list[int]]], most: int) -> list[str]:
    """Choose up to ``most`` words so that all toxic texts hold some of them.

    ``marked`` lists words, the clearest first, with the texts that hold them.
    A text counts half as much with each chosen word it holds, so common words
    of one language or topic leave room for those of others.
    """
    worth: dict[int, float] = {i: 1.0 for _, texts in marked for i in texts}
    left, chosen = dict(marked), []
    while left and len(chosen) < most:
        word = max(left, key=lambda w: sum(worth[i] for i in left[w]))
        for i in left.pop(word):
            worth[i] /= 2
        chosen.append(word)
    return chosen


def train(docs: DataFrame, labels: DataFrame, most: int = 1500, landmarks: int = 64) -> ToxicityModel:
    """Fit a model to the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) mark.

    At most ``most`` texts of each class are used.  Landmarks are
    words whose share among toxic texts clearly exceeds that among others,
    however small it is, chosen so that all groups of toxic texts have some.
    Without texts of both classes or without such words, every text gets the
    same score.
    """
    sample = _sample(docs, labels, most).cache()
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        sample.unpersist()
        return ToxicityModel([], np.zeros(0), np.zeros(0), 0.0, 1.0, 4.0 if bad else -4.0)
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<!\p{L})\p{L}{4,20}(?!\p{L})"), F.lit(0))))
    share = lambda c, n: F.sum((F.col("toxic") == c).cast("int")) / n
    counts = sample.select("toxic", F.monotonically_increasing_id().alias("id"), words.alias("word")).groupBy("word")
    holders = F.collect_list(F.when(F.col("toxic") == 1, F.col("id"))).alias("holders")
    counts = counts.agg(share(1, bad).alias("p"), share(0, good).alias("q"), F.count("*").alias("n"), holders).where("n >= 3")
    pooled = F.col("n") / (bad + good)
    clear = (F.col("p") - F.col("q")) / F.sqrt(pooled * (1.0001 - pooled) * (1 / bad + 1 / good))
    top = counts.withColumn("clear", clear).where("clear > 4").orderBy(F.desc("clear"), "word").limit(_CANDIDATES).collect()
    chosen = spread_landmarks([(r["word"], r["holders"]) for r in top], landmarks)
    described = lambda floors, worst: sample.mapInArrow(_text_features(chosen, floors, worst), "toxic int, features array<double>")
    table = lambda rows: np.array([r["features"] for r in rows]).reshape(len(rows), -1)
    floors = usual_resemblance(table(described(np.zeros(len(chosen)), False).where("toxic = 0").collect()))
    rows = described(floors, True).collect()
    sample.unpersist()
    return fit(chosen, floors, table(rows), np.where(np.array([r["toxic"] for r in rows]) == 1, 1.0, -1.0))


def _text_features(landmarks: list[str], floors: np.ndarray, worst: bool):
    """For each text, the resemblances of its ``worst`` sentence, or else the highest of all its sentences."""

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((batch.num_rows, len(landmarks)))
            if landmarks:
                text, features = suspicious_sentences(batch.column("text"), landmarks, floors)
                if worst:
                    for i in np.argsort(features.sum(1), kind="stable"):
                        out[text[i]] = features[i]
                else:
                    np.maximum.at(out, text, features)
            yield pa.record_batch([batch.column("toxic").cast(pa.int32()), pa.array(list(out), pa.list_(pa.float64()))], ["toxic", "features"])

    return described


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for toxic) of every document.

    Null and empty texts score like texts without any suspicious word.
    Repeated rows are scored one by one, other columns are ignored, and an
    empty table gives an empty result.
    """
    from cartonflow.llm.encoding import gather_batches

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gather_batches(batches, "text"):
            score = np.full(table.num_rows, model.score(np.zeros((1, len(model.landmarks))))[0])
            if model.landmarks:
                text, features = suspicious_sentences(table["text"].combine_chunks(), model.landmarks, model.floors)
                np.maximum.at(score, text, model.score(features))
            yield pa.record_batch([table["doc_id"].combine_chunks(), pa.array(score)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")
