"""Jobs over the text corpus (`text_lines`): tokens, word counts, per-file totals.

Each job takes the Spark session and the folder holding the tables. The SQL constants
state the same results in portable SQL over tables registered under their own names; the
tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.fields import tokens
from recordflow.operators import words as W
from recordflow.operators.phrases import collocations, find_phrases, write_phrase_index
from recordflow.plans.common import line_table
from recordflow.session import new_scratch_dir
from recordflow.sources.lines import read_line_files, read_text_lines
from recordflow.sources.sinks import as_text, check_output_is_not_input, write_line_files, write_text

# Tokens of every line: trailing spaces removed, then split on each space; a line of only
# spaces has none, an empty line has the empty word.
TOKENS_SQL = """
SELECT line_id, path, line,
       CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(line, ' '), ' ') END AS toks
FROM text_lines
"""

WORD_COUNT_SQL = f"""
WITH t AS ({TOKENS_SQL}), w AS (SELECT unnest(toks) AS word FROM t)
SELECT word, count(*) AS count FROM w GROUP BY word
"""

TOKENIZE_LINES_SQL = f"""
WITH t AS ({TOKENS_SQL})
SELECT line_id, path, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS word FROM t
"""

WORD_COUNT_BY_FILE_SQL = f"""
WITH t AS ({TOKENS_SQL}), w AS (SELECT path, unnest(toks) AS word FROM t)
SELECT path, word, count(*) AS count FROM w GROUP BY path, word
"""

FILE_KEYWORDS_SQL = f"""
WITH c AS ({WORD_COUNT_BY_FILE_SQL}),
f AS (SELECT word, count(*) AS files FROM c GROUP BY word),
n AS (SELECT count(DISTINCT path) AS total FROM text_lines),
w AS (SELECT path, word, count, files, round(count * ln(total / files), 6) AS weight
      FROM c JOIN f USING (word), n WHERE files < total)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY weight DESC, word) AS INTEGER) AS rank, word, count, files, weight
FROM w QUALIFY row_number() OVER (PARTITION BY path ORDER BY weight DESC, word) <= 10
"""

PHRASE_SEARCH_SQL = f"""
WITH t AS ({TOKENS_SQL}),
p AS (SELECT DISTINCT array_to_string(toks, ' ') AS phrase FROM t WHERE len(toks) BETWEEN 2 AND 5 AND NOT list_contains(toks, '')),
s AS (SELECT line_id, path, toks, unnest(range(1, len(toks) + 1)) AS i FROM t),
r AS (SELECT line_id, path, array_to_string(toks[i:i + n - 1], ' ') AS phrase FROM s, range(2, 6) lengths(n) WHERE i + n - 1 <= len(toks))
SELECT phrase, line_id, path, count(*) AS hits FROM r JOIN p USING (phrase) GROUP BY phrase, line_id, path
"""

WORD_COLLOCATIONS_SQL = f"""
WITH t AS ({TOKENS_SQL}),
s AS (SELECT toks, unnest(range(1, len(toks))) AS i FROM t),
p AS (SELECT toks[i] AS a, toks[i + 1] AS b FROM s WHERE toks[i] <> '' AND toks[i + 1] <> ''),
c AS (SELECT a, b, count(*) AS n FROM p GROUP BY a, b),
m AS (SELECT a, b, n, sum(n) OVER (PARTITION BY a) AS r, sum(n) OVER (PARTITION BY b) AS k, sum(n) OVER () AS total FROM c),
cells AS (SELECT a, b, n, r * k / total AS chance, unnest([
            {{'o': n, 'e': r * k / total}}, {{'o': r - n, 'e': r * (total - k) / total}},
            {{'o': k - n, 'e': (total - r) * k / total}}, {{'o': total - r - k + n, 'e': (total - r) * (total - k) / total}}]) AS cell
          FROM m WHERE n >= 5)
SELECT a AS first_word, b AS second_word, n AS count, 2 * sum(CASE WHEN cell.o > 0 THEN cell.o * ln(cell.o / cell.e) ELSE 0 END) AS score
FROM cells WHERE n > chance GROUP BY a, b, n HAVING score >= 10.83
"""

TOP_WORDS_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word ASC LIMIT 100
"""

FILE_TOKEN_TOTALS_SQL = f"""
WITH t AS ({TOKENS_SQL})
SELECT path, count(*) AS lines,
       count(*) FILTER (WHERE rtrim(line, ' ') = '') AS blank_lines,
       sum(len(toks)) AS tokens
FROM t GROUP BY path
"""

WORD_FILE_FREQUENCY_SQL = f"""
WITH t AS ({TOKENS_SQL}), w AS (SELECT path, unnest(toks) AS word FROM t)
SELECT word, count(DISTINCT path) AS files, count(*) AS count FROM w GROUP BY word
"""

TEXT_FILES_ROUNDTRIP_SQL = """
SELECT path, line, count(*) AS n FROM text_lines GROUP BY path, line
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every space-separated word over the whole corpus: `word, count`."""
    return W.word_count(line_table(spark, data_dir, "text_lines"))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token with its line and 1-based position: `line_id, path, pos, word`."""
    return W.tokenize(line_table(spark, data_dir, "text_lines"))


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences per file: `path, word, count`."""
    return W.word_count(line_table(spark, data_dir, "text_lines"), by=("path",))


def word_file_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word: the number of files it occurs in, and its total count.

    Per-file counts are aggregated first (partially, on every task) and then summed per
    word, so a word frequent in one very large file is reduced before either shuffle.
    """
    per_file = W.word_count(line_table(spark, data_dir, "text_lines"), by=("path",))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("count").alias("count"))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent words: `rank, word, count`."""
    return W.top_words(line_table(spark, data_dir, "text_lines"), k=100)


def file_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: number of lines, blank lines and tokens."""
    return W.file_token_totals(line_table(spark, data_dir, "text_lines"))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words (within 2%) and the exact number of tokens."""
    return W.approx_distinct_words(line_table(spark, data_dir, "text_lines"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that make up at least one in a thousand tokens, with their counts."""
    return W.frequent_words(line_table(spark, data_dir, "text_lines"), support=0.001)


def roundtrip_line_files(
    spark: SparkSession, lines: DataFrame, destination: str, one_file_per_path: bool = True
) -> DataFrame:
    """Write `lines` as text files (one per path), read them back, and count each (path, line)."""
    write_line_files(lines, destination, one_file_per_path=one_file_per_path)
    back = read_line_files(spark, destination)
    return back.groupBy("path", "line").agg(F.count(F.lit(1)).alias("n"))


def text_files_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus written as text files and read back: `path, line, n` per distinct line."""
    return roundtrip_line_files(spark, line_table(spark, data_dir, "text_lines"), new_scratch_dir(spark, "text-files"))


def word_count_files(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Count the words of the text files at `source`; write `word TAB count` lines to `destination`.

    The output is sorted by word in byte order across its part files and replaces any
    earlier output at `destination`; a destination holding an input file is refused.
    Returns the written result read back as `word, count`.
    """
    lines = read_text_lines(spark, source)
    check_output_is_not_input(lines, destination)
    counts = W.word_count(lines)
    ordered = counts.orderBy("word")
    write_text(ordered.select(F.concat_ws("\t", "word", as_text("count")).alias("value")), destination, mode="overwrite")
    back = spark.read.text(destination)
    parts = F.split(back["value"], "\t", -1)
    n = F.size(parts)
    return back.select(
        F.array_join(F.slice(parts, 1, n - 1), "\t").alias("word"),
        F.element_at(parts, -1).cast("bigint").alias("count"),
    )


def keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The `k` words that best tell each file from the others: `path, rank, word, count, files, weight`.

    A word weighs its count in the file times ln(all files / files that use it); words of
    every file are left out. Ranking keeps `k` rows per file on each task before the shuffle.
    """
    total = lines.select("path").distinct().count()
    counts = W.word_count(lines, by=("path",))
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") < total)
    weight = F.round(F.col("count") * F.log(F.lit(total) / F.col("files")), 6)
    best = Window.partitionBy("path").orderBy(F.col("weight").desc(), "word")
    weighed = counts.join(files, "word").withColumn("weight", weight)
    return weighed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "path", "rank", "word", "count", "files", "weight")


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that best tell each text file from the others."""
    return keywords(line_table(spark, data_dir, "text_lines"))


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that holds one of the phrases that users look up, from a stored index of the corpus.

    The phrases are the corpus' own short lines: those of two to five words.
    """
    lines, index = line_table(spark, data_dir, "text_lines"), new_scratch_dir(spark, "phrase-index")
    write_phrase_index(lines, index, reach=5)
    short = lines.select(tokens("line").alias("words")).where(F.size("words").between(2, 5) & ~F.array_contains("words", ""))
    return find_phrases(spark, index, short.select(F.array_join("words", " ").alias("phrase")))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring words that occur together far more often than chance: fixed expressions and names."""
    return collocations(line_table(spark, data_dir, "text_lines"))
