"""Word counts over landed text lines.

Tokenization: a line splits on U+0020 only.  Trailing empty tokens are
dropped, leading and inner ones kept, so an empty line yields one empty word
and a line of spaces yields none.  Nothing else is a separator and nothing is
normalized: ``A``, ``a`` and ``a,`` are three words, and tabs, no-break and
ideographic spaces belong to words.

Counting is ``explode`` + ``groupBy(word).count()``.  Spark pre-aggregates
each task's words before the shuffle, so a word that makes up a large share
of the corpus moves as one partial count per task, not once per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.fields import has_one_digit, split_fields
from tallyline.operators.ordering import top_rows, top_rows_per_group, with_group_positions
from tallyline.sources.landed import read_landed
from tallyline.sources.sinks import read_lines_in_file_order, write_bucketed_tsv, write_table, write_tsv
from tallyline.sources.workspace import checkpoint_root, fresh_folder

# Relative error of the distinct-word sketch (HyperLogLog++).
VOCABULARY_RSD = 0.01

# A word is frequent when it makes up at least this share of all tokens.
FREQUENT_SHARE = 0.001


def words(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per token: ``word``."""
    return lines.select(F.explode(split_fields(F.col(line), " ")).alias("word"))


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """``word, n``: occurrences of every distinct word."""
    return words(lines, line).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_file_index(lines: DataFrame) -> DataFrame:
    """``word, file_name, n, first_line_no``: the files that hold each word, how often and where first."""
    tokens = lines.select("file_name", "line_no", F.explode(split_fields("line", " ")).alias("word"))
    return tokens.groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line_no"))


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """``file_name, rank, word, n, score``: the ``k`` words that best tell each file apart from the others.

    The score is the word's count in the file times the logarithm of all files
    over the files that hold the word, to six decimals; ties go by word.  The
    files of a word are counted over its counts per file, so even the commonest
    word has no more rows than there are files.
    """
    tokens = lines.select("file_name", F.explode(split_fields("line", " ")).alias("word")).where("word != ''")
    counts = tokens.groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("n"))
    files = lines.select("file_name").distinct().agg(F.count(F.lit(1))).scalar()
    holders = F.count(F.lit(1)).over(Window.partitionBy("word"))
    scored = counts.select("file_name", "word", "n", F.round(F.col("n") * F.log(files / holders), 6).alias("score"))
    ranked = top_rows_per_group(scored, ["file_name"], [F.col("score").desc(), "word"], k)
    return ranked.select("file_name", "rank", "word", "n", "score")


def digit_bucket(word: Column | str = "word") -> Column:
    """0 for a word with exactly one ASCII digit, else 1."""
    w = F.col(word) if isinstance(word, str) else word
    return F.when(has_one_digit(w), F.lit(0)).otherwise(F.lit(1)).cast("int")


def frequency_bucket(n: Column | str = "n") -> Column:
    """1 for a word seen more than once, else 0."""
    c = F.col(n) if isinstance(n, str) else n
    return F.when(c > 1, F.lit(1)).otherwise(F.lit(0)).cast("int")


def word_count_digit_buckets(lines: DataFrame, line: str = "line") -> DataFrame:
    """``bucket, word, n``; bucket 0 holds words with exactly one digit."""
    counts = word_count(lines, line)
    return counts.select(digit_bucket("word").alias("bucket"), "word", "n")


def word_frequency_buckets(counts: DataFrame) -> DataFrame:
    """``bucket, word, n`` from existing word counts, without re-aggregating."""
    return counts.select(frequency_bucket("n").alias("bucket"), "word", "n")


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """``rank, word, n`` of the ``k`` most frequent words (ties by word)."""
    return top_rows(counts, [F.col("n").desc(), F.col("word")], k).select("rank", "word", "n")


def vocabulary_size(lines: DataFrame, line: str = "line", rsd: float = VOCABULARY_RSD) -> DataFrame:
    """One row ``distinct_words``: a HyperLogLog++ estimate of distinct words.

    Each task folds its words into a fixed-size sketch and only the sketches
    are merged, so no word list is shuffled.
    """
    est = words(lines, line).agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))
    return est.select(F.col("distinct_words").cast("double"))


def frequent_words(lines: DataFrame, line: str = "line", share: float = FREQUENT_SHARE) -> DataFrame:
    """``word, n_est`` for words making up at least ``share`` of all tokens.

    The counts come from the word count itself (exact, so well within any
    tolerance).  They are checkpointed, the token total is read back as one
    number, and the threshold filter runs on the checkpointed counts.
    """
    checkpoint_root(lines.sparkSession)
    counts = word_count(lines, line).checkpoint(eager=True)
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.filter(F.col("n") >= F.lit(total * share)).select(
        "word", F.col("n").cast("double").alias("n_est")
    )


# ---- files -----------------------------------------------------------------


def write_word_count(counts: DataFrame, out_dir: str, sources: Sequence[str] = ()) -> None:
    """Write ``word<TAB>n`` lines ordered by word (UTF-8 byte order)."""
    write_tsv(counts, out_dir, ["word", "n"], order_by=[F.col("word")], sources=sources)


def read_word_count(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Read ``word<TAB>n`` lines back as ``word, n``.

    Words may contain tabs, so the count is what follows the last tab.
    """
    pattern = r"(?s)\A(.*)\t([+-]?[0-9]+)\z"
    raw = spark.read.text(counts_dir, lineSep="\n")
    return raw.select(
        F.regexp_extract("value", pattern, 1).alias("word"),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias("n"),
    )


def write_word_buckets(bucketed: DataFrame, out_dir: str, sources: Sequence[str] = ()) -> None:
    """Write one sub-folder ``bucket=<k>`` per bucket, each ordered by word."""
    write_bucketed_tsv(bucketed, out_dir, "bucket", ["word", "n"], [F.col("word")], sources=sources)


def read_word_buckets(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read folders written by :func:`write_word_buckets` back in file order.

    ``pos`` is the 1-based position of a line within its bucket when the
    bucket's files are read in file-name order.
    """
    lines = read_lines_in_file_order(spark, out_dir)
    pattern = r"(?s)\A(.*)\t([+-]?[0-9]+)\z"
    parsed = lines.select(
        F.col("bucket").cast("int").alias("bucket"),
        "file_order",
        F.regexp_extract("value", pattern, 1).alias("word"),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias("n"),
    )
    placed = with_group_positions(parsed, ["bucket"], [F.col("file_order")])
    return placed.select("bucket", "pos", "word", "n")


# ---- jobs over a folder of landed tables -----------------------------------


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every line of ``text_lines``."""
    return word_count(read_landed(spark, tables_dir, "text_lines", numbered=False))


def word_count_digit_buckets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts split by the one-digit pattern."""
    return word_count_digit_buckets(read_landed(spark, tables_dir, "text_lines", numbered=False))


def word_count_combined_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The digit-split word count as its own job.

    Pre-summing counts before the shuffle is what Spark's partial aggregate
    does for every count, so the plan is the same as the digit-split job.
    """
    lines = read_landed(spark, tables_dir, "text_lines", numbered=False)
    partial = words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return partial.select(digit_bucket("word").alias("bucket"), "word", "n")


def word_frequency_buckets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Written word counts, split into words seen once and words seen more often."""
    counts_dir = fresh_folder(spark, "word-count")
    write_word_count(word_count_job(spark, tables_dir), counts_dir)
    return word_frequency_buckets(read_word_count(spark, counts_dir))


def word_frequency_bucket_files(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write frequency buckets to ``out_dir`` and read them back in file order."""
    write_word_buckets(word_frequency_buckets_job(spark, tables_dir), out_dir)
    return read_word_buckets(spark, out_dir)


def word_frequency_bucket_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency buckets written to a fresh folder and read back in file order."""
    return word_frequency_bucket_files(spark, tables_dir, fresh_folder(spark, "word-frequency-buckets"))


def word_file_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inverted index, written as a table whose files are sorted by word, for quick lookups."""
    out_dir = fresh_folder(spark, "word-file-index")
    index = word_file_index(read_landed(spark, tables_dir, "text_lines"))
    write_table(index.repartitionByRange("word", "file_name").sortWithinPartitions("word", "file_name"), out_dir)
    return spark.read.parquet(out_dir)


def file_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that best tell each file apart from the rest."""
    return file_keywords(read_landed(spark, tables_dir, "text_lines", numbered=False))


def top_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent words."""
    return top_words(word_count_job(spark, tables_dir))


def word_vocabulary_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words."""
    return vocabulary_size(read_landed(spark, tables_dir, "text_lines", numbered=False))


def frequent_words_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words making up at least 0.1% of all tokens."""
    return frequent_words(read_landed(spark, tables_dir, "text_lines", numbered=False))


# ---- reference SQL (DuckDB, over the landed tables as views) ---------------

WORD_COUNT_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word
      FROM text_lines WHERE line = '' OR rtrim(line, ' ') <> '') AS t
GROUP BY word
"""

FILE_KEYWORDS_SQL = """
WITH c AS (SELECT file_name, word, count(*) AS n
           FROM (SELECT file_name, unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM text_lines) AS t
           WHERE word <> '' GROUP BY ALL),
     s AS (SELECT file_name, word, n, round(n * ln((SELECT count(DISTINCT file_name) FROM text_lines)
                                                   / count(*) OVER (PARTITION BY word)), 6) AS score FROM c)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS rank, word, n, score
FROM s QUALIFY rank <= 10
"""

WORD_COUNT_DIGIT_BUCKETS_SQL = f"""
SELECT CAST(CASE WHEN regexp_full_match(word, '[^0-9]*[0-9][^0-9]*') THEN 0 ELSE 1 END AS INTEGER)
         AS bucket,
       word, n
FROM ({WORD_COUNT_SQL}) AS wc
"""

WORD_FREQUENCY_BUCKETS_SQL = f"""
SELECT CAST(CASE WHEN n > 1 THEN 1 ELSE 0 END AS INTEGER) AS bucket, word, n
FROM ({WORD_COUNT_SQL}) AS wc
"""

WORD_FREQUENCY_BUCKET_FILES_SQL = f"""
SELECT bucket, row_number() OVER (PARTITION BY bucket ORDER BY word) AS pos, word, n
FROM ({WORD_FREQUENCY_BUCKETS_SQL}) AS b
"""

TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, word) AS rank, word, n
FROM ({WORD_COUNT_SQL}) AS wc
ORDER BY n DESC, word
LIMIT 100
"""
