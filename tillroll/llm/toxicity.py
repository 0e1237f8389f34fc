"""Toxic spans and document toxicity from a linear-chain conditional random field.

Documents carry labels, tokens do not, so token labels come first: a token of a toxic
document is labelled toxic if its word, or the beginning it shares with other words,
occurs in several toxic documents and in next to no clean ones.  The random field is then
fitted to the labelled tokens.  Forward-backward marginals mark the offending spans, and
the probability that a document holds any toxic token is calibrated to its score.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import carried, free_name, with_text_result
from tillroll.llm.logistic import fit_calibration, release_memory, sigmoid
from tillroll.llm.text import PLAIN_WORD, Texts, Words, per_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 18
#: Lengths in bytes of the word beginnings that are features beside the whole word.
BEGINNINGS = (4, 5, 6)
#: Labelled documents that the fit reads at most; a seeded hash of the document picks them.
SAMPLE_DOCUMENTS = 2_500
#: Shares of the toxic documents that a word may have to mark to be learnt; cross-validation picks one.
SUPPORT_SHARES = (0.04, 0.028, 0.02, 0.014, 0.01, 0.007, 0.005)
FOLDS = 5
REJECT_FROM = 0.3
STEPS = 16

RESULT = "struct<score:double,spans:array<struct<start:bigint,end:bigint>>>"


def token_features(words: Words) -> np.ndarray:
    """Feature numbers of each token: the word in lower case and its beginnings."""
    columns = [words.hashes]
    for k, n in enumerate(BEGINNINGS, 1):
        ends = np.minimum(words.starts + n, words.ends)
        columns.append(words.hasher(words.starts, ends) * np.uint64(2 * k + 1))
    return (np.stack(columns, axis=1) >> np.uint64(64 - BITS)).astype(np.int32)


class TokenField:
    """Two states, clean and toxic: token weights, a bias and the weights of state changes."""

    def __init__(self):
        self.weights = np.zeros(1 << BITS)
        self.bias = -4.0
        self.change = np.zeros((2, 2))
        self.slope, self.offset = 1.0, 0.0

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return np.clip(self.weights[features].sum(axis=1) + self.bias, -20, 20)

    def toxic_odds(self, emission: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Log odds that each range of tokens holds a toxic one: all paths against the clean path.

        Every ``STEPS`` tokens are first reduced to one 2 x 2 matrix, for all texts at once.
        """
        toxic = sigmoid(emission)
        pair = np.exp(self.change)
        blocks = -(-(last - first) // STEPS)
        block_text = np.repeat(np.arange(len(first)), blocks)
        block_at = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        begin = first[block_text] + block_at * STEPS
        matrix = np.tile(np.eye(2)[:, :, None], len(begin))
        for step in range(STEPS):
            at = begin + step
            inside = at < last[block_text]
            p = toxic[np.where(inside, at, 0)] if len(toxic) else np.zeros(0)
            moved = np.einsum("iks,kj->ijs", matrix, pair) * np.stack([1 - p, p])
            matrix = np.where(inside, moved, matrix)
        alpha = np.tile(np.array([[1.0], [0.0]]), len(first))
        scale = np.zeros(len(first))
        order = np.argsort(-blocks, kind="stable")
        offset = (np.cumsum(blocks) - blocks)[order]
        for k in range(int(blocks.max(initial=0))):
            live = order[: np.searchsorted(-blocks[order], -k, "left")]
            m = matrix[:, :, offset[: len(live)] + k]
            moved = np.einsum("is,ijs->js", alpha[:, live], m)
            total = moved.sum(axis=0)
            alpha[:, live] = moved / total
            scale[live] += np.log(total)
        clean = per_text(np.log(1 - toxic) + self.change[0, 0], first, last)
        rest = -np.expm1(np.minimum(clean - scale, -1e-12))
        return np.where(last > first, np.log(rest) - (clean - scale), -30.0).clip(-30, 30)

    def marginals(self, emission: np.ndarray) -> np.ndarray:
        """Probability of the toxic state for each token of one text (forward-backward)."""
        toxic = sigmoid(emission)
        node = np.stack([1 - toxic, toxic], axis=1).tolist()
        (a, b), (c, d) = np.exp(self.change).tolist()
        ahead, x, y = [], 1.0, 0.0
        for clean, bad in node:
            x, y = (x * a + y * c) * clean, (x * b + y * d) * bad
            total = x + y
            x, y = x / total, y / total
            ahead.append(y)
        out, x, y = [0.0] * len(node), 1.0, 1.0
        for t in range(len(node) - 1, -1, -1):
            up = ahead[t] * y
            out[t] = up / (up + (1 - ahead[t]) * x)
            clean, bad = node[t]
            x, y = a * clean * x + b * bad * y, c * clean * x + d * bad * y
            total = x + y
            x, y = x / total, y / total
        return np.array(out)


def telling_features(feature: np.ndarray, owner: np.ndarray, toxic: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Features that mark toxic documents, most telling first, and the support of each.

    ``feature`` and ``owner`` pair every feature with the documents that hold it.  A
    feature must stand in ``least`` toxic documents and, but for one in fifty, in no
    clean one.  Documents that chosen features explain count a quarter for the next
    choice, so words that merely share a much copied toxic document are left out.
    Support never rises, so the choice for a higher ``least`` is a beginning of this one.
    """
    bad = np.bincount(feature, toxic[owner], 1 << BITS)
    every = np.bincount(feature, minlength=1 << BITS)
    telling = (bad >= least) & (every - bad <= 0.02 * bad)
    keep = telling[feature] & (toxic[owner] == 1)
    feature, owner = feature[keep], owner[keep]
    weight, chosen, supports = np.ones(len(toxic)), [], []
    while len(feature):
        support = np.bincount(feature, weight[owner])
        best = int(support.argmax())
        if support[best] < least:
            break
        chosen.append(best)
        supports.append(support[best])
        weight[owner[feature == best]] /= 4
        feature, owner = feature[feature != best], owner[feature != best]
    return np.array(chosen, np.int64), np.array(supports)


def toxic_features(tokens: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Telling features with the support that recognises left-out documents best (by F1).

    Support is a share of the toxic documents, but two documents at least.  Documents of
    one label that follow each other are left out together, so that sorted near copies
    do not vouch for each other.
    """
    seen = [np.unique(t) for t in tokens]
    feature = np.concatenate(seen)
    owner = np.repeat(np.arange(len(toxic), dtype=np.int32), [len(s) for s in seen])
    fold = np.zeros(len(toxic), np.int64)
    for label in (0, 1):
        own = np.flatnonzero(toxic == label)
        fold[own] = np.arange(len(own)) * FOLDS // max(len(own), 1)
    hits = np.zeros((len(SUPPORT_SHARES), 2))
    for k in range(FOLDS):
        out = fold[owner] == k
        number = toxic[fold != k].sum()
        least = np.maximum(np.array(SUPPORT_SHARES) * number, 2)
        chosen, support = telling_features(feature[~out], owner[~out], toxic, least.min())
        for n, limit in enumerate(least):
            marks = np.zeros(1 << BITS, bool)
            marks[chosen[support >= limit]] = True
            found = np.unique(owner[out][marks[feature[out]]])
            hits[n] += len(found), toxic[found].sum()
    share = SUPPORT_SHARES[int((hits[:, 1] / (hits[:, 0] + toxic.sum())).argmax())]
    return telling_features(feature, owner, toxic, max(share * toxic.sum(), 2))[0]


def fit_field(
    features: np.ndarray, labels: np.ndarray, inside: np.ndarray, rounds: int = 120, rate: float = 0.2
) -> TokenField:
    """Maximum likelihood by Adam over token sequences (rows of ``labels``).

    Sequences are padded at their end to equal length; ``inside`` is false for the
    padding, which has no part in the likelihood.
    """
    field = TokenField()
    rows, length = labels.shape
    if not rows:
        return field
    flat = features.reshape(rows * length, -1)
    used, compact = np.unique(flat, return_inverse=True)
    compact = compact.reshape(flat.shape)
    theta = np.append(np.zeros(len(used)), [field.bias, 0, 0, 0, 0])
    first, second = np.zeros(len(theta)), np.zeros(len(theta))
    wanted_pairs = np.bincount((2 * labels[:, :-1] + labels[:, 1:])[inside[:, 1:]], minlength=4).reshape(2, 2)
    for step in range(1, rounds + 1):
        emission = np.clip(theta[compact].sum(axis=1) + theta[-5], -20, 20).reshape(rows, length)
        pair = np.exp(theta[-4:].reshape(2, 2))
        node = np.stack([1 - sigmoid(emission), sigmoid(emission)])
        ahead = np.empty((length, 2, rows))
        ahead[0] = node[:, :, 0]
        for t in range(1, length):
            moved = (pair.T @ ahead[t - 1]) * node[:, :, t]
            ahead[t] = moved / moved.sum(axis=0)
        back = np.ones((2, rows))
        posterior, pairs = np.empty((rows, length)), np.zeros((2, 2))
        for t in range(length - 1, -1, -1):
            both = ahead[t] * back
            posterior[:, t] = both[1] / both.sum(axis=0)
            if t:
                joint = ahead[t - 1][:, None] * pair[:, :, None] * (node[:, :, t] * back)[None]
                pairs += (joint / joint.sum(axis=(0, 1))) @ inside[:, t]
                back = pair @ (node[:, :, t] * back)
                back = np.where(inside[:, t], back / back.sum(axis=0), 1)
        error = ((posterior - labels) * inside).ravel()
        slope = np.bincount(compact.ravel(), np.repeat(error, compact.shape[1]), len(used))
        slope = np.concatenate([slope, [error.sum()], (pairs - wanted_pairs).ravel()]) / rows + 1e-4 * theta
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    field.weights[used] = theta[:-5]
    field.bias, field.change = float(theta[-5]), theta[-4:].reshape(2, 2)
    return field


def _sequences(features, toxic_token, bounds, length=32, clean_every=8):
    """Training sequences: all stretches with a toxic token and every eighth of the others.

    The last stretch of a document is padded; the third result tells tokens from padding.
    """
    starts = np.concatenate([np.arange(a, b, length) for a, b in zip(bounds, bounds[1:])]).astype(np.int64)
    at = starts[:, None] + np.arange(length)
    inside = at < bounds[np.searchsorted(bounds, starts, "right")][:, None]
    at = np.where(inside, at, starts[:, None])
    labels = toxic_token[at] & inside
    keep = labels.any(axis=1) | (np.arange(len(starts)) % clean_every == 0)
    return features[at[keep]], labels[keep].astype(np.int64), inside[keep]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample: int = SAMPLE_DOCUMENTS,
) -> TokenField:
    """Fit on at most ``sample`` labelled documents (label 1: toxic).

    Executors turn the sampled texts into token features; only these reach the driver.
    Without toxic labels the field holds nothing toxic.
    """
    known = labels.filter(F.col(label).isNotNull()).select(doc_id, F.col(label).cast("int").alias("_label"))
    chosen = known.orderBy(F.xxhash64(F.col(doc_id), F.lit(29)), doc_id).limit(sample)
    joined = docs.select(doc_id, text).join(F.broadcast(chosen), doc_id).select("_label", text)

    def compute():
        def values(texts: Texts) -> pa.Array:
            words = Words(texts, PLAIN_WORD, lower=True)
            features = token_features(words)
            return pa.array([features[a:b].tobytes() for a, b in zip(words.first, words.last)], pa.binary())

        return values

    rows = with_text_result(joined, text, "_tokens", "binary", compute).select("_label", "_tokens").distinct().collect()
    field = _fitted([(r[0], bytes(r[1])) for r in rows])
    del rows
    release_memory()
    return field


def _fitted(rows: list[tuple[int, bytes]]) -> TokenField:
    """Field fitted to (label, packed token features) of each document."""
    rows = sorted(rows)
    width = 1 + len(BEGINNINGS)
    toxic = np.array([r[0] for r in rows], np.int64)
    tokens = [np.frombuffer(r[1], np.int32).reshape(-1, width) for r in rows]
    field = TokenField()
    if not toxic.any():
        return field
    features = np.concatenate(tokens)
    bounds = np.cumsum([0, *map(len, tokens)])
    document = np.repeat(np.arange(len(rows)), np.diff(bounds))
    marks = np.zeros(1 << BITS, bool)
    marks[toxic_features(tokens, toxic)] = True
    toxic_token = marks[features].any(axis=1) & (toxic[document] == 1)
    field = fit_field(*_sequences(features, toxic_token, bounds))
    odds = field.toxic_odds(field.emissions(features), bounds[:-1], bounds[1:])
    field.slope, field.offset = fit_calibration(odds, toxic.astype(float))
    return field


def with_toxicity(docs: DataFrame, field: TokenField, result: str = "toxicity", text: str = "text") -> DataFrame:
    """Add ``result``: the score from 0 to 1 and the toxic spans as character offsets.

    Null, empty and wordless texts get the score of a document without toxic tokens.
    """
    sent = carried(docs, field)

    def compute():
        fitted = sent()

        def values(texts: Texts) -> pa.Array:
            words = Words(texts, PLAIN_WORD, lower=True)
            emission = fitted.emissions(token_features(words))
            odds = fitted.toxic_odds(emission, words.first, words.last)
            characters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
            spans = []
            for i, (a, b) in enumerate(zip(words.first, words.last)):
                found = []
                if odds[i] > 0 and emission[a:b].max() > -3:
                    base = characters[texts.starts[i]]
                    for t in a + np.flatnonzero(fitted.marginals(emission[a:b]) >= 0.5):
                        start, end = int(characters[words.starts[t]] - base), int(characters[words.ends[t]] - base)
                        if found and words.ends[t - 1] + 1 == words.starts[t] and found[-1]["end"] == start - 1:
                            found[-1]["end"] = end
                        else:
                            found.append({"start": start, "end": end})
                spans.append(found)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            score = sigmoid(fitted.slope * odds + fitted.offset)
            return pa.StructArray.from_arrays([pa.array(score), pa.array(spans, kind)], ["score", "spans"])

        return values

    return with_text_result(docs, text, result, RESULT, compute)


def without_toxic(docs: DataFrame, field: TokenField, reject_from: float = REJECT_FROM, text: str = "text") -> DataFrame:
    """The documents that score below ``reject_from``, with their own columns."""
    name = free_name(docs, "_toxicity")
    return with_toxicity(docs, field, name, text).filter(F.col(name)["score"] < reject_from).select(*docs.columns)
