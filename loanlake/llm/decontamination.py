"""Benchmark passages in documents, found by winnowing.

Of every run of WINDOW words the smallest hash of its GRAM-word sequences is kept, in the benchmark
and in the documents alike.  A passage of at least WINDOW words that both share has the same smallest
hash on either side, so a join of the kept hashes misses none.  Documents with a common hash are then
compared word by word, which extends each hit to all the words the two share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.session import broadcast_if_few, table_path, work_dir

WINDOW = 10
GRAM = 5
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text: ASCII letters and digits and all non-ASCII characters, A-Z lower-cased."""
    ascii_only = F.length(text) == F.octet_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _CAPITALS, _CAPITALS.lower()))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), _BETWEEN_WORDS), "")


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def gram_hashes(words: Column, size: int) -> Column:
    """The hash of each sequence of ``size`` words, by position."""
    starts = F.sequence(F.lit(0), F.size(words) - size)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.lit(size), *[words[i + j] for j in range(size)]))
    return F.when(F.size(words) >= size, hashes).otherwise(F.array().cast("array<long>"))


def winnowed(words: Column) -> Column:
    """The smallest hash of each run of WINDOW words, without repeats."""
    span = WINDOW - GRAM + 1

    def smallest(hashes: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(hashes) - span + 1), lambda i: F.array_min(F.slice(hashes, i, span)))
        return F.when(F.size(hashes) >= span, F.array_distinct(runs)).otherwise(F.array().cast("array<long>"))

    return bind(gram_hashes(words, GRAM), smallest)


def windows_of(words: Column, size: int) -> Column:
    """Every sequence of ``size`` words as (start, size, text)."""
    starts = F.sequence(F.lit(0), F.size(words) - size)
    rows = F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(size).alias("size"), F.array_join(F.slice(words, i + 1, size), " ").alias("window")))
    return F.when(F.size(words) >= size, rows).otherwise(F.array().cast("array<struct<start:int,size:int,window:string>>"))


def covered(spans: Column) -> Column:
    """The number of positions in the union of spans (start, size), sorted by start."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(seen: Column, span: Column) -> Column:
        end = F.greatest(seen["end"], span["start"] + span["size"])
        return F.struct(end.alias("end"), (seen["n"] + end - F.greatest(seen["end"], F.least(span["start"], end))).alias("n"))

    return F.aggregate(spans, start, add, lambda seen: seen["n"])


def benchmark_overlap(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``row`` (a hash of id and text), ``n_words``, ``n_hit`` and ``items``.

    A word is hit if it lies in an occurrence of WINDOW consecutive words of a benchmark item, or of a
    whole item that has fewer.  ``items`` lists the ids of the items that occur, as sorted strings.
    Null and empty texts have no words, and items without words or without an id never occur.
    Repeated rows give repeated rows; only ``doc_id`` and ``text`` are read; empty tables are fine.
    """
    path = work_dir(spark, "overlap")
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0)
    items.write.parquet(f"{path}/items")
    items = spark.read.parquet(f"{path}/items")
    # At most WINDOW figures.
    sizes = items.select(F.least(F.size("words"), F.lit(WINDOW)).alias("n")).distinct().collect()
    short = sorted(row.n for row in sizes if row.n < WINDOW)

    def marks(words: Column) -> Column:
        return F.concat(winnowed(words), *[F.array_distinct(gram_hashes(words, size)) for size in short])

    row = F.xxhash64("doc_id", "text")
    read = docs.select("doc_id", row.alias("row"), words_of(F.col("text").cast("string")).alias("words"))
    read.select("doc_id", "row", F.size("words").cast("long").alias("n_words"), bind(F.col("words"), marks).alias("marks")).write.parquet(f"{path}/marks")
    marked = spark.read.parquet(f"{path}/marks")

    own = F.when(F.size("words") >= WINDOW, winnowed(F.col("words")))
    for size in short:
        own = own.when(F.size("words") == size, gram_hashes(F.col("words"), size))
    known = items.select(F.explode(own).alias("mark")).distinct()
    suspects = marked.select("row", F.explode("marks").alias("mark")).join(broadcast_if_few(known), "mark", "left_semi").select("row").distinct()
    suspects.write.parquet(f"{path}/suspects")
    suspects = spark.read.parquet(f"{path}/suspects")

    size = F.least(F.size("words"), F.lit(WINDOW))
    windows = F.concat(*[F.when(size == n, windows_of(F.col("words"), n)).otherwise(F.array().cast("array<struct<start:int,size:int,window:string>>")) for n in (*short, WINDOW)])
    held = items.select("item", F.explode(windows).alias("w")).select("item", "w.size", "w.window").distinct()
    # Windows know the set of items that hold them by its size and hashes, so that no list is repeated per window.
    holders = F.struct(F.count("item").alias("n"), F.bit_xor(F.xxhash64("item")).alias("a"), F.bit_xor(F.xxhash64(F.lit("b"), "item")).alias("b"))
    held.groupBy("size", "window").agg(holders.alias("holders")).write.parquet(f"{path}/passages")
    passages = spark.read.parquet(f"{path}/passages")
    texts = docs.select("doc_id", "text", row.alias("row")).join(broadcast_if_few(suspects), "row", "left_semi").dropDuplicates(["row"])
    every = bind(words_of(F.col("text").cast("string")), lambda words: F.concat(*[windows_of(words, n) for n in (*short, WINDOW)]))
    hits = texts.select("row", F.explode(every).alias("w")).select("row", "w.*").join(passages, ["size", "window"])
    hits.groupBy("row").agg(
        covered(F.sort_array(F.collect_set(F.struct("start", "size")))).alias("n_hit"),
        F.sort_array(F.collect_set("holders")).alias("sets"),
    ).write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")

    # Documents that meet the same sets of items share one list of them.
    example = passages.groupBy("holders").agg(F.min(F.struct("size", "window")).alias("w")).select("holders", "w.*")
    members = example.join(held, ["size", "window"]).select("holders", "item")
    met = found.select("sets").distinct().select("sets", F.explode("sets").alias("holders"))
    met.join(members, "holders").groupBy("sets").agg(F.sort_array(F.collect_set("item")).alias("items")).write.parquet(f"{path}/lists")
    listed = found.join(spark.read.parquet(f"{path}/lists"), "sets").select("row", "n_hit", "items")
    return marked.select("doc_id", "row", "n_words").join(listed, "row", "left").select(
        "doc_id", "row", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns."""
    hit = benchmark_overlap(spark, docs, benchmark).where("n_hit > 0").select(F.col("row").alias("__row"))
    kept = docs.withColumn("__row", F.xxhash64("doc_id", "text")).join(broadcast_if_few(hit), "__row", "left_anti")
    return kept.select(*[F.col(f"`{name}`") for name in docs.columns])


def document_benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text."""
    found = benchmark_overlap(
        spark, spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "benchmark"))
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
