"""Score texts for toxicity with a subsequence string-kernel support vector machine.

The kernel compares words by the subsequences of ORDER characters they share, with
gaps of up to GAP characters that lower the weight.  An insult with characters
inserted, left out or swapped keeps most of its subsequences, so it stays close to
its plain form.  Words too short for a subsequence are filled up with end marks, and
letters spaced out one by one count as the word they spell.

Words are the sentences the machine learns from: each carries the labels of the
training texts that hold it.  LANDMARKS words stand for all others (Nystrom's method):
the machine is trained on kernel values against them alone, which then fold into one
weight per subsequence, so that scoring a word takes a lookup per subsequence.  A text
is judged by its highest-scoring distinct words, turned into a probability by a
logistic curve fitted on the training texts.

Training takes at most ``most_rows`` labelled texts of at most LONGEST characters,
picked by a hash of their ids; scoring covers every text in full.

Defined results: a null text or one without words has the score of a text without a
notable word; without both labels in the training rows every score is 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.batches import text_chunks

ORDER = 5  # characters of a subsequence
GAP = 1  # characters skipped between two of them at most
FEATURES = 50_021  # hashed subsequences
DECAY = 0.6  # weight of each skipped character
CODES = 40  # classes of characters: a to z apart, others by remainder
PIECE = 24  # characters of a word compared at once; longer words are compared in pieces
OVERLAP = 8
SPELLED = 3  # single letters in a row that spell a word
LANDMARKS = 320
LEAST_TEXTS = 3  # training texts that hold a word from which the machine learns
TOP_WORDS = 6
LONGEST = 100_000
KNOWN_WORDS = 400_000  # words whose scores stay known


def coded(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Character classes of each piece of each word (0 behind its end), and the piece's word."""
    joined = np.frombuffer("".join(f"^{w}".ljust(ORDER, "$") for w in words.to_pylist()).encode("utf-32-le"), np.uint32)
    lengths = np.maximum(ORDER, pc.utf8_length(words).to_numpy().astype(np.int64) + 1)
    starts = np.cumsum(lengths) - lengths
    pieces = np.maximum(1, -(-(lengths - OVERLAP) // (PIECE - OVERLAP)))
    word = np.repeat(np.arange(len(lengths)), pieces)
    shift = (np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * (PIECE - OVERLAP)
    at = np.arange(PIECE) + shift[:, None]
    inside = at < lengths[word][:, None]
    letters = joined[np.where(inside, starts[word][:, None] + at, 0)] if len(joined) else np.zeros(at.shape, np.uint32)
    classes = np.where((letters >= 97) & (letters <= 122), letters - 96, 27 + letters % (CODES - 27))
    return np.where(inside, classes, 0).astype(np.int32), word


def subsequences(classes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Hashed numbers of the subsequences at every place, whether they lie in the word, and their weight."""
    width = classes.shape[1]
    padded = np.pad(classes, ((0, 0), (0, (ORDER - 1) * (GAP + 1))))
    for steps in product(range(1, GAP + 2), repeat=ORDER - 1):
        number, at = classes, 0
        for step in steps:
            at += step
            number = number * CODES + padded[:, at : at + width]
        yield number % FEATURES, padded[:, at : at + width] > 0, DECAY ** (at - ORDER + 1)


def kernel(words: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Normalized products of each word's subsequence vector with the columns of ``weights``."""
    out = np.full((len(words), weights.shape[1]), -np.inf, np.float32)
    for i in range(0, len(words), 8192):
        classes, word = coded(words[i : i + 8192])
        total = np.zeros((len(classes), weights.shape[1]), np.float32)
        square = np.zeros(len(classes), np.float32)
        for number, inside, weight in subsequences(classes):
            for place in range(min(number.shape[1], int((classes > 0).sum(axis=1).max(initial=0)))):
                rows = np.flatnonzero(inside[:, place])
                total[rows] += weight * weights[number[rows, place]]
                square[rows] += weight * weight
        total /= np.sqrt(np.maximum(square, 1e-9))[:, None]
        np.maximum.at(out, i + word, total)
    return out


def landmark_vectors(words: pa.Array) -> np.ndarray:
    """The subsequence vectors of the landmarks at length one, as columns."""
    out = np.zeros((FEATURES, len(words)), np.float32)
    classes, word = coded(words)
    for number, inside, weight in subsequences(classes):
        np.add.at(out, (number[inside], np.broadcast_to(word[:, None], number.shape)[inside]), weight)
    out /= np.sqrt(np.maximum(np.einsum("ij,ij->j", out, out), 1e-9))
    return out


def fit_margin(rows: np.ndarray, toxic: np.ndarray, clean: np.ndarray, penalty: float, steps: int = 60) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton steps.

    Every row counts as toxic and as clean, with the weights given; its last column is the constant.
    """
    w = np.zeros(rows.shape[1])
    for _ in range(steps):
        side = rows @ w
        up, down = toxic * (side < 1), clean * (side > -1)
        gradient = penalty * w - rows.T @ (up * (1 - side) - down * (1 + side))
        curve = penalty * np.eye(len(w))
        for i in range(0, len(rows), 8192):  # so that no second copy of all rows is needed
            part = rows[i : i + 8192]
            curve += (part * (up + down)[i : i + 8192, None]).T @ part
        step = np.linalg.solve(curve, gradient)
        w -= step
        if np.abs(step).max() < 1e-5:
            break
    return w


def fit_curve(rows: np.ndarray, labels: np.ndarray, penalty: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a logistic curve by Newton steps."""
    w = np.zeros(rows.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        w -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + penalty * np.eye(len(w)), rows.T @ (p - labels) + penalty * w)
    return w


def join_letters(indices: np.ndarray, words: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Let the words of each run of single letters within a text be the word that they spell."""
    letter = pc.and_(pc.equal(pc.utf8_length(words), 1), pc.utf8_is_alpha(words)).to_numpy(zero_copy_only=False)
    at = np.flatnonzero(letter[indices]) if len(indices) else np.zeros(0, np.int64)
    text = np.searchsorted(bounds, at, side="right")
    first = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(text) > 0)])) if len(at) else at
    size = np.diff(np.append(first, len(at)))
    runs = [(at[f], at[f] + n) for f, n in zip(first[size >= SPELLED], size[size >= SPELLED], strict=True)]
    if not runs:
        return indices, words
    spelled = ["".join(words.take(pa.array(indices[a:b])).to_pylist()) for a, b in runs]
    merged = pa.concat_arrays([words, pa.array(spelled, words.type)]).dictionary_encode()
    number = merged.indices.to_numpy()
    indices = number[indices]
    for (a, b), new in zip(runs, number[len(words) :], strict=True):
        indices[a:b] = new
    return indices, merged.dictionary


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The texts' words in small letters without punctuation around them, and the texts' bounds."""
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    split = pc.ascii_split_whitespace(lowered)
    words = split.flatten().dictionary_encode()
    bare = pc.utf8_trim(words.dictionary, characters=".,;:!?|%#$&*()[]{}\"'=-_")
    merged = bare.dictionary_encode()
    bounds = split.offsets.to_numpy().astype(np.int64)
    indices = merged.indices.to_numpy()[words.indices.to_numpy()] if len(words) else np.zeros(0, np.int32)
    indices, names = join_letters(indices, merged.dictionary, bounds - bounds[0])
    return pa.DictionaryArray.from_arrays(pa.array(indices), names), bounds - bounds[0]


def top_scores(words: np.ndarray, bounds: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Each text's TOP_WORDS highest scores over its distinct words, 0 where it has fewer."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    notable = score[words] > 0
    pairs = np.unique(text[notable] * np.int64(len(score) or 1) + words[notable])
    text, value = pairs // (len(score) or 1), score[pairs % (len(score) or 1)]
    order = np.lexsort((-value, text))
    text, value = text[order], value[order]
    place = np.arange(len(text)) - np.searchsorted(text, text)
    out = np.zeros((len(bounds) - 1, TOP_WORDS))
    high = place < TOP_WORDS
    out[text[high], place[high]] = value[high]
    return out


def train(texts: pa.Array, labels: np.ndarray, landmarks: int = LANDMARKS, penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray] | None:
    """Weights of subsequences (with the constant last) and of the curve; None without both labels."""
    toxic = labels > 0
    if toxic.all() or not toxic.any():
        return None
    words, bounds = words_of(texts)
    number, vocabulary = words.indices.to_numpy().astype(np.int64), words.dictionary
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    pairs = np.unique(text * np.int64(len(vocabulary)) + number)
    text, number = pairs // len(vocabulary), pairs % len(vocabulary)
    bad = np.bincount(number[toxic[text]], minlength=len(vocabulary)) / toxic.sum()
    fine = np.bincount(number[~toxic[text]], minlength=len(vocabulary)) / (~toxic).sum()
    lead = np.argsort(-(bad - 2 * fine), kind="stable")[: landmarks // 2]
    usual = np.setdiff1d(np.argsort(-fine, kind="stable")[:landmarks], lead)[: landmarks - len(lead)]
    basis = landmark_vectors(vocabulary.take(pa.array(np.concatenate([lead, usual]))))
    spread, turn = np.linalg.eigh(basis.T @ basis)
    root = turn / np.sqrt(np.maximum(spread, 1e-3))
    seen = np.flatnonzero(np.bincount(number, minlength=len(vocabulary)) >= LEAST_TEXTS)
    near = kernel(vocabulary.take(pa.array(seen)), basis) @ root.astype(np.float32)
    rows = np.column_stack([near, np.ones(len(near), np.float32)])
    w = fit_margin(rows, bad[seen], fine[seen], penalty)
    weights = np.append(basis @ (root @ w[:-1]), w[-1]).astype(np.float32)
    score = np.zeros(len(vocabulary))
    score[seen] = rows @ w
    top = top_scores(words.indices.to_numpy().astype(np.int64), bounds, score)
    return weights, fit_curve(np.column_stack([top, np.ones(len(top))]), toxic.astype(float))


def score_texts(texts: pa.Array, model: tuple[np.ndarray, np.ndarray], known: dict[str, float]) -> np.ndarray:
    """The probability that each text is toxic; ``known`` keeps the scores of words."""
    weights, curve = model
    words, bounds = words_of(texts)
    names = words.dictionary.to_pylist()
    if len(known) > KNOWN_WORDS:
        kept = {w: known[w] for w in names if w in known}
        known.clear()
        known.update(kept)
    new = [w for w in names if w not in known]
    if new:
        known.update(zip(new, (kernel(pa.array(new), weights[:-1, None])[:, 0] + weights[-1]).tolist(), strict=True))
    score = np.fromiter(map(known.__getitem__, names), float, len(names))
    top = top_scores(words.indices.to_numpy().astype(np.int64), bounds, score)
    return 1 / (1 + np.exp(-np.clip(np.column_stack([top, np.ones(len(top))]) @ curve, -30, 30)))


def training_texts(docs: DataFrame, labels: DataFrame, most_rows: int, id_col: str, text_col: str) -> tuple[pa.Array, np.ndarray]:
    """The texts and labels of at most ``most_rows`` labelled documents, picked by a hash of the id."""
    short = docs.where(F.char_length(text_col) <= LONGEST).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    picked = labels.where("id is not null and toxic is not null").orderBy(F.xxhash64("id"), "id").limit(most_rows)
    found = short.join(picked, "id").orderBy("id").select("text", "toxic").toArrow()
    return found["text"].combine_chunks(), found["toxic"].to_numpy()


def _scoring(model: tuple[np.ndarray, np.ndarray] | None, text_at: int, kept: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for chunk in text_chunks(batches, text_at):
            score = score_texts(chunk.column(text_at), model, known) if model else np.zeros(chunk.num_rows)
            yield pa.RecordBatch.from_arrays([*chunk.columns[:kept], pa.array(score)], [*chunk.schema.names[:kept], "toxicity"])

    return run


def add_toxicity(
    docs: DataFrame, labels: DataFrame, most_rows: int, keep: list[str], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The columns ``keep`` of every document and ``toxicity``, from 0 to 1.

    ``labels`` has id and toxic (1 or 0) of the documents to learn from.
    """
    texts, toxic = training_texts(docs, labels, most_rows, id_col, text_col)
    schema = docs.select(*keep).schema.add("toxicity", "double")
    sent = keep if text_col in keep else [*keep, text_col]  # each text once
    return docs.select(*sent).mapInArrow(_scoring(train(texts, toxic), sent.index(text_col), len(keep)), schema)
