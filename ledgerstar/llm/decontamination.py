"""Search for benchmark items inside documents.

Items are parted by size.  Each part keeps the smallest shingle hashes of its
items (a MinHash sketch), just so many that a document holding the asked share
of an item must hold some of them.  Documents are probed with these few
hashes, and what they hit is checked shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.groups import written
from ledgerstar.llm.tables import read_table


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _shingles(words: str, size: int) -> Column:
    """All runs of ``size`` words; none for shorter texts."""
    count = F.size(words) - size + 1
    starts = F.when(count > 0, F.sequence(F.lit(1), F.greatest(count, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.slice(words, i, size))


def _hashes(words: str, size: int) -> Column:
    return F.transform(_shingles(words, size), lambda s: F.xxhash64(s))


def item_sketches(items: DataFrame, size: int, percent: int) -> DataFrame:
    """``item_id``, ``needed``, ``hash``: the smallest shingle hashes of every item.

    Part ``p`` holds the items of 2^p to 2^(p+1) - 1 shingles.  All its sketches
    have the length that its largest item needs; ``needed`` of an item's hashes
    occur in any document with the asked share of its shingles.
    """
    sized = items.select("item_id", F.array_sort(F.array_distinct(_hashes("words", size))).alias("hashes"))
    sized = sized.withColumn("n", F.size("hashes")).where("n > 0")
    part_end = F.pow(F.lit(2.0), F.floor(F.log2("n")) + 1) - 1
    length = F.least(F.col("n"), (F.floor(part_end * (100 - percent) / 100) + 1).cast("int"))
    missing = F.floor(F.col("n") * (100 - percent) / 100).cast("int")
    return sized.select("item_id", (length - missing).alias("needed"), F.explode(F.slice("hashes", F.lit(1), length)).alias("hash"))


def find_short_items(docs: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """Pairs of a document and an item of fewer than ``size`` words that stands in it unbroken; both tables hold ``words``."""
    short = items.where(F.size("words").between(1, size - 1)).select(
        "item_id", F.size("words").alias("item_words"), F.array_join("words", " ").alias("sequence"))
    # At most size - 1 numbers: documents are only cut into runs of the lengths that items have.
    lengths = sorted(r[0] for r in short.select("item_words").distinct().collect())
    held = [F.transform(_shingles("words", n), lambda s: F.array_join(s, " ")) for n in lengths] or [F.array().cast("array<string>")]
    runs = docs.select("doc_id", F.explode(F.array_distinct(F.concat(*held))).alias("sequence"))
    return runs.join(short, "sequence").select("doc_id", "item_id", "item_words", F.lit(1).alias("n_shingles"), F.lit(1).alias("n_found"))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Pairs of a document and a benchmark item of whose word shingles it holds ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; further columns are ignored.  Returns ``doc_id``, ``item_id``,
    ``n_shingles`` of the item, ``n_found``, ``containment`` and ``item_words``.
    An item with fewer than ``size`` words counts as one shingle and is found
    where it stands unbroken; ``item_words`` lets the caller judge whether that
    may be chance.  Null texts and texts without words hold nothing and are
    never found.  Items of equal text are reported each.
    """
    items = written(benchmark.where("item_id is not null").select("item_id", _words("text").alias("words")).distinct(), "items")
    sketches = written(item_sketches(items, size, percent), "sketches")
    limit = sketches.agg(F.max("hash")).first()[0]
    content = docs.where(F.col("doc_id").isNotNull()).select("doc_id", _words("text").alias("words"))
    low = F.filter(_hashes("words", size), lambda h: h <= F.lit(limit).cast("long"))
    probes = content.select("doc_id", F.explode(low).alias("hash"))
    candidates = written(probes.join(sketches, "hash").groupBy("doc_id", "item_id", "needed")
                         .agg(F.count_distinct("hash").alias("hits")).where("hits >= needed")
                         .select("doc_id", "item_id"), "leaks")
    exact = items.select("item_id", F.size("words").alias("item_words"), F.array_distinct(_shingles("words", size)).alias("item"))
    wanted = candidates.join(exact, "item_id").groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "item_words", "item")).alias("items"))
    held = (docs.select("doc_id", "text").join(wanted, "doc_id")
            .select("doc_id", _words("text").alias("words"), "items")
            .select("doc_id", _shingles("words", size).alias("held"), "items"))
    pairs = held.select("doc_id", F.explode(F.transform("items", lambda i: F.struct(
        i["item_id"].alias("item_id"), i["item_words"].alias("item_words"), F.size(i["item"]).alias("n_shingles"),
        F.size(F.array_intersect(i["item"], "held")).alias("n_found")))).alias("p")).select("doc_id", "p.*")
    found = pairs.where(100 * F.col("n_found") >= percent * F.col("n_shingles")).unionByName(find_short_items(content, items, size))
    return found.select("doc_id", "item_id", "n_shingles", "n_found", (F.col("n_found") / F.col("n_shingles")).alias("containment"),
                        "item_words")


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
