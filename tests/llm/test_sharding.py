import os
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from revlens.llm import queries
from revlens.llm.sharding import assign_shards, sort_key


def check_slots(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_equal_bytes_and_gapless_slots(spark, data_root, size):
    folder = os.path.join(data_root, size)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    rows = queries.balanced_shards(spark, folder).collect()
    data = [(d.doc_id, (d.text or "").encode()) for d in docs]
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == Counter((i, len(t) + 1, zlib.crc32(t)) for i, t in data)
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r["size"]
    share, largest = sum(sizes.values()) / 16, max(r["size"] for r in rows)
    assert set(sizes) == set(range(16)) and all(abs(s - share) <= 0.002 * share + 2 * largest for s in sizes.values())
    check_slots(rows)


def test_a_group_with_most_rows_is_split(spark):
    rows = spark.range(20_000).select("id", F.lit(10).cast("long").alias("size"), F.when(F.col("id") % 3 > 0, "hot").otherwise(F.col("id").cast("string")).alias("text"))
    placed = assign_shards(rows.withColumn("key", sort_key(F.col("text"), F.col("id"))), 8).collect()
    counts = Counter(r.shard for r in placed)
    assert len(counts) == 8 and max(counts.values()) - min(counts.values()) <= 20
    check_slots(placed)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, None), (3, "x" * 100_000)], "id long, text string")
    rows = docs.select("id", (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size"), sort_key(F.col("text"), F.col("id")).alias("key"))
    placed = assign_shards(rows, 4)
    assert sorted(r["size"] for r in placed.collect()) == [1, 1, 1, 1, 100_001]
    check_slots(placed.collect())
    assert assign_shards(rows.where("false"), 4).count() == 0
