"""The bounded sample holds the rows of the lowest hashes."""

from pyspark.sql import functions as F

from tillcast.llm.tables import lowest_hashes


def test_lowest_hashes(spark):
    rows = spark.range(5000).repartition(20)
    want = [r.id for r in rows.orderBy(F.xxhash64("id")).limit(50).collect()]
    assert [r.id for r in lowest_hashes(rows, "id", 50, 5000).collect()] == want
    assert lowest_hashes(rows, "id", 9000, 5000).count() == 5000
    assert lowest_hashes(rows.limit(0), "id", 50, 0).count() == 0
