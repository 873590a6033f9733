"""Words that stand next to each other: a stored index for phrase searches, and fixed expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.fields import tokens
from recordflow.operators.key_filter import with_possible_match
from recordflow.sources.sinks import check_output_is_not_input, written

# Tasks that share the lines of one phrase.
LINE_PARTS = 8


def write_phrase_index(lines: DataFrame, destination: str, reach: int = 5) -> None:
    """Store every word of a line table with its place: `word, line_id, path, pos, run`.

    `run` is the word and those after it in its line, `reach` words at most, joined by spaces.
    A phrase of up to `reach` words is then the beginning of a run, and is found without
    bringing the words of a line together again. Bloom filters on `word` let a search for a few
    rare words pass over most of the index.
    """
    check_output_is_not_input(lines, destination)
    split = lines.select("line_id", "path", tokens("line").alias("words"))
    placed = split.select("line_id", "path", "words", F.posexplode("words").alias("before", "word"))
    run = F.array_join(F.slice("words", F.col("before") + 1, F.lit(reach)), " ")
    index = placed.select("word", "line_id", "path", (F.col("before") + 1).alias("pos"), run.alias("run"))
    index.write.option("parquet.bloom.filter.enabled#word", "true").option("compression", "zstd").parquet(destination)


def find_phrases(spark: SparkSession, index: str, phrases: DataFrame) -> DataFrame:
    """`phrase, line_id, path, hits` for every line of a stored index that holds one of `phrases`.

    `phrases` has a column `phrase`: words joined by single spaces, no more of them than the
    index reaches, or nothing is found. `hits` is the number of places in the line where the
    phrase begins. Each run of words is looked up as a whole, so the work grows with the index
    and with what is found, however common the single words of a phrase are. Only runs that
    pass a filter of the phrases are shuffled, once.
    """
    wanted = written(phrases.select("phrase").distinct(), "phrases")
    lengths = [r.n for r in wanted.select(F.size(F.split("phrase", " ", -1)).alias("n")).distinct().collect()]
    # A run shorter than a length stands for itself, so the same beginning may come up twice.
    beginnings = F.array_distinct(F.array(*[F.substring_index("run", " ", n) for n in sorted(lengths)]).cast("array<string>"))
    runs = spark.read.parquet(index).select("line_id", "path", F.explode(beginnings).alias("phrase"))
    # Lines are dealt into parts, so that a phrase which very many of them hold is met in several
    # tasks; the count then finds the rows of a line in one place already.
    part = F.pmod(F.xxhash64("line_id", "path"), F.lit(LINE_PARTS)).cast("int")
    everywhere = wanted.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(LINE_PARTS - 1))))
    likely = with_possible_match(runs, "phrase", wanted, "phrase").where("possible_match").drop("possible_match")
    found = likely.withColumn("part", part).join(everywhere, ["phrase", "part"])
    return found.groupBy("phrase", "part", "line_id", "path").agg(F.count(F.lit(1)).alias("hits")).drop("part")


def collocations(lines: DataFrame, least: int = 5, least_score: float = 10.83) -> DataFrame:
    """Neighbouring words that occur together more often than chance: `first_word, second_word, count, score`.

    `score` is the log-likelihood ratio of the pair's two-by-two table (10.83: one in a thousand
    by chance). Pairs with an empty word are no pairs. Everything after the count of pairs works
    on distinct pairs alone.
    """
    split = lines.select(tokens("line").alias("words"))
    pair = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))
    pairs = split.select(F.inline(pair)).where("first_word <> '' AND second_word <> ''")
    counts = written(pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("count")), "word-pairs")
    total = F.lit(float(counts.agg(F.sum("count")).first()[0] or 0))
    firsts = written(counts.groupBy("first_word").agg(F.sum("count").alias("in_first")), "first-words")
    seconds = written(counts.groupBy("second_word").agg(F.sum("count").alias("in_second")), "second-words")
    table = counts.where(F.col("count") >= least).join(firsts, "first_word").join(seconds, "second_word")

    both, first, second = (F.col(c).cast("double") for c in ("count", "in_first", "in_second"))

    def part(seen, row, column):
        return F.when(seen > 0, seen * F.log(seen * total / (row * column))).otherwise(0.0)

    score = 2 * (
        part(both, first, second) + part(first - both, first, total - second)
        + part(second - both, total - first, second) + part(total - first - second + both, total - first, total - second))
    scored = table.where(both * total > first * second).select("first_word", "second_word", "count", score.alias("score"))
    return scored.where(F.col("score") >= least_score)
