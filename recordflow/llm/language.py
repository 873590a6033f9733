"""Language identification word by word, for texts that switch between languages.

A linear-chain conditional random field labels the words of a text. A word is described by
its character n-grams (those that touch an end of the word are its affixes) and by the
lexicons of frequent words in which it occurs; learned transitions say how often
neighbouring words change language. Forward-backward gives each word's probabilities, and a
document has the language with the largest share of them.

The field is trained on a bounded sample of labelled documents. Code-switched training text
is made by joining pieces of documents in different languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import documents, in_parts, text_of
from recordflow.llm.hashing import piece_hashes

# Label of texts without letters.
UNDETERMINED = "und"

NGRAMS = (2, 3, 4)
BUCKETS = 1 << 16
# Characters handled at once; a longer text is handled alone, whole.
CHARS_AT_ONCE = 500_000

RESULT = "lang STRING, score DOUBLE, spans ARRAY<STRUCT<lang: STRING, first: INT, words: INT>>"


@cache
def letter_codes() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    codes = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            codes[i] = ord(low) if len(low := c.lower()) == 1 else i
    return codes


@dataclass
class Words:
    """The words (runs of letters) of some texts, each distinct word described once."""

    text: np.ndarray  # of each word, the text it is in
    distinct: np.ndarray  # of each word, its number among the distinct words
    hashes: np.ndarray  # of each distinct word
    grams: np.ndarray  # bucket of each n-gram of the distinct words, n by n; 0 for none
    first_gram: np.ndarray  # of each distinct word, its first row in grams


def find_words(texts: list[str]) -> Words:
    """Split texts into words and describe the distinct ones."""
    joined = "\0" + "\0".join(texts) + "\0"
    codes = letter_codes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    edges = np.flatnonzero(np.diff((codes > 0).view(np.int8)))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    begins = np.cumsum([1] + [len(t) + 1 for t in texts])
    text = np.searchsorted(begins, starts, "right") - 1

    hashes = piece_hashes(codes, starts, ends)
    hashes, at, distinct = np.unique(hashes, return_index=True, return_inverse=True)

    # The distinct words one after the other, each with a 0 at both ends.
    starts, sizes = starts[at] - 1, ends[at] - starts[at] + 2
    first = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) - np.repeat(first - starts, sizes)
    letters = np.concatenate([codes[places], np.zeros(max(NGRAMS), np.uint32)]).astype(np.uint64)
    left = np.repeat(first + sizes, sizes) - np.arange(len(places))
    grams = np.zeros((len(places), len(NGRAMS)), np.int32)
    with np.errstate(over="ignore"):
        for column, n in enumerate(NGRAMS):
            mixed = np.full(len(places), n, np.uint64)
            for i in range(n):
                mixed = (mixed ^ letters[i : i + len(places)]) * np.uint64(0xFF51AFD7ED558CCD)
                mixed ^= mixed >> np.uint64(32)
            grams[:, column] = np.where(left >= n, 1 + mixed % np.uint64(BUCKETS - 1), 0)
    return Words(text, distinct, hashes, grams, first)


@dataclass
class LanguageModel:
    """The weights of a trained field."""

    labels: list[str]
    lexicon: np.ndarray  # hashes of frequent words, sorted
    listed: np.ndarray  # of each, the languages in whose lexicon it is (0 or 1)
    grams: np.ndarray = field(default=None)
    lists: np.ndarray = field(default=None)
    change: np.ndarray = field(default=None)

    def in_lexicon(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.lexicon):
            return np.zeros((len(hashes), len(self.labels)), np.float32)
        at = np.minimum(np.searchsorted(self.lexicon, hashes), len(self.lexicon) - 1)
        return self.listed[at] * (self.lexicon[at] == hashes)[:, None]

    def scores(self, words: Words) -> np.ndarray:
        """The score of each label for each distinct word."""
        sums = sum(self.grams[words.grams[:, i]] for i in range(len(NGRAMS)))
        return np.add.reduceat(sums, words.first_gram) + self.in_lexicon(words.hashes) @ self.lists


def forward_backward(
    scores: np.ndarray, change: np.ndarray, starts: np.ndarray, sizes: np.ndarray, inner: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray | None]:
    """The probability of each label for each word, given its whole chain.

    The chains lie one after the other in `scores`; all are walked side by side. With `inner`
    (the words that have one before them in their chain) the second result is the expected
    number of each pair of neighbouring labels.
    """
    weight = np.exp(scores - scores.max(1, keepdims=True))
    step = np.exp(change - change.max())
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    running = np.searchsorted(-sizes, -np.arange(sizes[0] + 1), "left")  # chains longer than t
    ahead, behind = np.empty_like(weight), np.ones_like(weight)
    now = weight[starts]
    for t in range(sizes[0]):
        at = starts[: running[t]] + t
        if t:
            now = (now[: running[t]] @ step) * weight[at]
        now /= now.sum(1, keepdims=True)
        ahead[at] = now
    for t in range(sizes[0] - 1, 0, -1):
        at = starts[: running[t]] + t
        now = (weight[at] * behind[at]) @ step.T
        behind[at - 1] = now / now.sum(1, keepdims=True)
    both = ahead * behind
    pairs = None
    if inner is not None:
        each = ahead[inner - 1][:, :, None] * step * (weight[inner] * behind[inner])[:, None, :]
        pairs = (each / each.sum((1, 2), keepdims=True)).sum(0)
    return both / both.sum(1, keepdims=True), pairs


def train(texts: list[str], langs: list[str], rounds: int = 30, lexicon_size: int = 300, seed: int = 1) -> LanguageModel:
    """Fit a field to texts of known language, by gradient ascent on the likelihood of the labels."""
    labels = sorted(set(langs))
    words = find_words(texts)
    truth = np.searchsorted(labels, langs)[words.text]
    counts = np.zeros((len(words.hashes), len(labels)), np.float32)
    np.add.at(counts, (words.distinct, truth), 1)
    listed = np.zeros_like(counts)
    for k in range(len(labels)):
        top = np.argsort(-counts[:, k], kind="stable")[:lexicon_size]
        listed[top, k] = counts[top, k] > 1
    keep = listed.any(1)
    model = LanguageModel(labels, words.hashes[keep], listed[keep])
    n = len(labels)
    model.grams, model.lists = np.zeros((BUCKETS, n), np.float32), np.zeros((n, n), np.float32)
    model.change = np.zeros((n, n), np.float32)

    # Pieces of 1 to 30 words in random order, cut into chains of equal length.
    draw = np.random.default_rng(seed)
    cuts = np.flatnonzero(np.diff(words.text)) + 1
    cuts = np.unique(np.concatenate([[0], cuts, np.cumsum(draw.integers(1, 31, len(truth)))]))
    pieces = np.split(np.arange(len(truth)), cuts[(cuts > 0) & (cuts < len(truth))])
    stream = np.concatenate([pieces[i] for i in draw.permutation(len(pieces))])
    length = min(50, len(stream))
    stream = stream[: len(stream) // length * length]
    distinct, truth = words.distinct[stream], truth[stream]
    sizes = np.full(len(stream) // length, length)
    starts = np.arange(len(sizes)) * length
    inner = np.flatnonzero(np.arange(len(stream)) % length)
    right = np.eye(n, dtype=np.float32)[truth]
    seen = np.zeros((n, n), np.float32)
    np.add.at(seen, (truth[inner - 1], truth[inner]), 1)

    lexicon = model.in_lexicon(words.hashes)
    of_gram = np.repeat(np.arange(len(words.first_gram)), np.diff(np.append(words.first_gram, len(words.grams))))
    params = [model.grams, model.lists, model.change]
    squares = [np.full_like(p, 1e-8) for p in params]
    for _ in range(rounds):
        scores = model.scores(words)[distinct]
        likely, pairs = forward_backward(scores, model.change, starts, sizes, inner)
        missing = np.zeros((len(words.hashes), n), np.float32)
        np.add.at(missing, distinct, right - likely)
        grams = np.zeros_like(model.grams)
        for column in range(len(NGRAMS)):
            np.add.at(grams, words.grams[:, column], missing[of_gram])
        grams[0] = 0
        for p, square, slope in zip(params, squares, (grams, lexicon.T @ missing, seen - pairs), strict=True):
            slope = slope / len(stream) - 1e-6 * p
            square += slope**2
            p += 0.3 * slope / np.sqrt(square)
    return model


def label_texts(model: LanguageModel, texts: list[str]) -> list[tuple]:
    """Language, score and spans of each text (see `identify_languages`)."""
    found: list[tuple] = [(UNDETERMINED, 0.0, [])] * len(texts)
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    while order:
        chars, take = 0, 0
        while take < len(order) and (not take or chars + len(texts[order[take]]) <= CHARS_AT_ONCE):
            chars += len(texts[order[take]])
            take += 1
        some, order = order[:take], order[take:]
        words = find_words([texts[i] for i in some])
        if not len(words.text):
            continue
        starts = np.flatnonzero(np.diff(words.text, prepend=-1))
        sizes = np.diff(np.append(starts, len(words.text)))
        likely, _ = forward_backward(model.scores(words)[words.distinct], model.change, starts, sizes)
        share = np.add.reduceat(likely, starts) / sizes[:, None]
        best = share.argmax(1)
        label = likely.argmax(1)
        turns = np.flatnonzero((np.diff(label, prepend=-1) != 0) | (np.diff(words.text, prepend=-1) != 0))
        lasts = np.diff(np.append(turns, len(label)))
        spans_from = np.searchsorted(turns, np.append(starts, len(label)))
        names = [model.labels[k] for k in label[turns]]
        firsts = (turns - np.repeat(starts, np.diff(spans_from))).tolist()
        spans = list(zip(names, firsts, lasts.tolist(), strict=True))
        for k, i in enumerate(words.text[starts].tolist()):
            score = min(1.0, float(share[k, best[k]]))
            found[some[i]] = (model.labels[best[k]], score, spans[spans_from[k] : spans_from[k + 1]])
    return found


def training_sample(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 400,
    chars_per_text: int = 600,
) -> tuple[list[str], list[str]]:
    """About `texts_per_language` passages of each language, from texts chosen by hash.

    Of a longer text one passage of `chars_per_text` characters is taken, at a place that its
    hash decides, so the sample's size is bounded by the number of languages alone.
    """
    rows = docs.where(F.col(lang_col).isNotNull() & (F.length(F.trim(text_of(text_col))) > 0))
    counts = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    if not counts:
        return [], []
    chosen = F.xxhash64(text_col)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts_per_language / n))])
    place = F.pmod(chosen, F.greatest(F.lit(1), F.length(text_col) - chars_per_text)) + 1
    sample = (
        rows.where(F.pmod(chosen, F.lit(1_000_003)) < share[F.col(lang_col)] * 1_000_003)
        .select(F.col(lang_col).alias("lang"), F.substring(F.col(text_col), place.cast("int"), F.lit(chars_per_text)).alias("text"))
        .distinct()  # copies of a text count once
    )
    pairs = sorted((r.text, r.lang) for r in sample.collect() if any(c.isalpha() for c in r.text))
    return [t for t, _ in pairs], [lang for _, lang in pairs]


def language_column(labelled: DataFrame, text: Column, **sample) -> Column:
    """A struct column with the language of `text`, by a field trained on `labelled` documents."""
    texts, langs = training_sample(labelled, **sample)
    model = train(texts, langs) if texts else None

    @F.pandas_udf(RESULT)
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            found = label_texts(model, batch.tolist()) if model else [(UNDETERMINED, 0.0, [])] * len(batch)
            spans = [[{"lang": k, "first": i, "words": n} for k, i, n in x[2]] for x in found]
            yield pd.DataFrame({"lang": [x[0] for x in found], "score": [x[1] for x in found], "spans": spans})

    return identify(text_of(text))


def identify_languages(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", **sample
) -> DataFrame:
    """The language of every text, learned from `labelled` (columns `text` and `lang`).

    Columns: the id, `lang_pred`, `score` (the language's mean probability over the words) and
    `spans`: runs of words in one language, with the first word's number and the word count.
    A text that is null or has no letters is `und`, with score 0 and no spans, as is every
    text if nothing is labelled. Other columns are not read. Repeated rows each get a row.
    """
    found = language_column(labelled, F.col(text_col), **sample)
    return docs.select(F.col(id_col), found.alias("found")).select(
        id_col, F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.spans").alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    `held_out` marks the fifth, chosen by a checksum of the id, from which nothing is learned.
    """
    docs = documents(spark, data_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    found = identify_languages(docs, docs.where(~held_out).select("text", "lang"))
    return found.withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score", "spans")
