"""Grouping of spelling variants: rare words that are one character away from a much more frequent one.

Letters are hashed to a few symbols, which turns words into reduced words. Two words that are one
edit apart have reduced words at most one edit apart. So each reduced word's whole neighbourhood
of one edit is generated, which takes few symbols instead of all letters of all alphabets, and
joined with the reduced vocabulary. The words behind each match are then compared as they are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.common import store, text_of
from recordflow.llm.hashing import mix

SYMBOLS = 8
# Runs of Latin letters.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
# Words that are counted before their sums leave a task.
WORDS_AT_ONCE = 200_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`word` and `n`: how often each run of Latin letters occurs in all texts. A-Z is lower-cased."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()

        def counted() -> pd.DataFrame:
            return pd.DataFrame({"word": pd.Series(list(total), dtype=object), "n": pd.Series(list(total.values()), dtype="int64")})

        for batch in batches:
            for text in batch["text"]:
                # Bytes are lower-cased from A to Z alone.
                total.update(LETTERS.findall(text.lower().decode()))
                if len(total) >= WORDS_AT_ONCE:
                    yield counted()
                    total.clear()
        yield counted()

    texts = docs.select(text_of(docs[text_col]).cast("binary").alias("text"))
    return texts.mapInPandas(count, "word STRING, n LONG").groupBy("word").agg(F.sum("n").alias("n"))


def neighbourhood(symbols: np.ndarray, kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of reduced words of one length (rows of symbols from 1 to `kinds`), and of all that are one edit away.

    Returns one key per word, and a row of keys per word. Of edits with the same result only one
    counts; the others are marked by a key of 0.
    """
    count, length = symbols.shape
    symbols = symbols.astype(np.uint64)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(length + 1, _BASE, np.uint64))
        ahead = np.concatenate([np.zeros((count, 1), np.uint64), np.cumsum(symbols * powers[:length], 1)], 1)
        whole = ahead[:, -1:]
        before = np.concatenate([np.zeros((count, 1), np.uint64), symbols[:, :-1]], 1)
        # Leaving out either of two equal neighbours gives the same word.
        found = [np.where(symbols != before, mix(ahead[:, :-1] + (whole - ahead[:, 1:]) * _INVERSE), np.uint64(0))]
        before = np.concatenate([before, symbols[:, -1:]], 1)
        for new in np.arange(1, kinds + 1, dtype=np.uint64):
            replaced = mix(whole + (new - symbols) * powers[:length])
            inserted = mix(ahead + new * powers + (whole - ahead) * np.uint64(_BASE))
            found += [np.where(symbols != new, replaced, np.uint64(0)), np.where(before != new, inserted, np.uint64(0))]
        own = mix(whole)
    return own[:, 0], np.concatenate([own, *found], 1)


def reduced_keys(words: DataFrame, kinds: int, around: bool) -> DataFrame:
    """`key` and `word`: of each word's reduced word, or of that and all that are one edit away from it."""

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, group in batch.groupby(batch["word"].str.len()):
                step = max(1, 200_000 // (length * kinds))
                for start in range(0, len(group), step):
                    some = group["word"].iloc[start : start + step].to_numpy()
                    codes = np.frombuffer("".join(some).encode("utf-32-le"), np.uint32).reshape(len(some), length)
                    own, near = neighbourhood(mix(codes.astype(np.uint64)) % np.uint64(kinds) + np.uint64(1), kinds)
                    if not around:
                        yield pd.DataFrame({"key": own.view(np.int64), "word": some})
                        continue
                    at, which = np.nonzero(near)
                    yield pd.DataFrame({"key": near[at, which].view(np.int64), "word": some[at]})

    return words.select("word").mapInPandas(reduce, "key LONG, word STRING")


def near_words(words: DataFrame, kinds: int = SYMBOLS) -> DataFrame:
    """`word` and `near` for all pairs of distinct words that are one character apart, each in both orders.

    One inserted, deleted or replaced code point makes two words near. Empty words are near to none.
    """
    words = words.where("word <> ''")
    known = reduced_keys(words, kinds, around=False).withColumnsRenamed({"word": "near", "key": "near_key"})
    pairs = reduced_keys(words, kinds, around=True).join(known.hint("shuffle_hash"), F.col("key") == F.col("near_key"))
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "near")


def last_forms(forms: DataFrame) -> DataFrame:
    """`start` and `root` for rows of `word` and `form`: where following the forms from a word ends.

    Each pass doubles the steps that are followed, so their number grows with the logarithm of
    the longest chain. Forms must not run in circles.
    """
    now = store(forms.select(F.col("word").alias("start"), F.col("form").alias("root")), "word-roots")
    while True:
        ahead = now.select(F.col("start").alias("from"), F.col("root").alias("further"))
        after = store(
            now.join(ahead, F.col("root") == F.col("from"), "left")
            .select("start", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            "word-roots")
        now = after.drop("moved")
        if after.where("moved").isEmpty():
            return now


def spelling_variants(
    counts: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5, kinds: int = SYMBOLS
) -> DataFrame:
    """The words of `counts` (`word`, `n`) with the word that each is a variant of.

    Words have at least `least_length` code points and `least_count` occurrences. A word's `form`
    is the most frequent of the words near it (of equally frequent ones the first in code-point
    order) if that is at least `times` as frequent as the word itself, else null. `root` is where
    following the forms ends. Further columns: `n`, `n_near` (words near it) and `form_n`. Null
    words are left out. A word may have only one row. An empty table gives an empty result.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = store(counts.where((F.length("word") >= least_length) & (F.col("n") >= least_count)).select("word", "n"), "vocabulary")
    sizes = words.select(F.col("word").alias("near_word"), F.col("n").alias("near_n"))
    pairs = near_words(words, kinds).join(sizes, F.col("near") == F.col("near_word"))
    best = store(
        pairs.groupBy(F.col("word").alias("of_word")).agg(
            F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best")),
        "best-near-words")
    close = -F.col("best.col1") >= F.lit(times) * F.col("n")
    found = store(
        words.join(best, F.col("word") == F.col("of_word"), "left").select(
            "word", F.when(close, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(close, -F.col("best.col1")).alias("form_n")),
        "word-forms")
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, F.col("word") == F.col("start"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
