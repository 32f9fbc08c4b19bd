"""Row keys stay the same however many cores a read finds."""

from __future__ import annotations

from tests.llm.rows import documents, stored
from tierhouse.llm.texts import with_row_key


def test_row_keys_do_not_follow_the_number_of_cores(spark, scratch_dir):
    many = documents(spark, {i: f"text {i}" for i in range(300)}).repartition(12)
    docs = stored(spark, many, scratch_dir, "docs")
    cores, keys = "spark.sql.leafNodeDefaultParallelism", []
    try:
        for count in (1, 3, 12):
            spark.conf.set(cores, count)
            spark.conf.set("spark.sql.files.openCostInBytes", "1k")
            keys.append({r.doc_id: r.key for r in with_row_key(docs, "key").select("doc_id", "key").collect()})
    finally:
        spark.conf.unset(cores)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(set(keys[0].values())) == 300
    assert keys[0] == keys[1] == keys[2]
