"""Results do not depend on how the input is partitioned."""

from pyspark.sql import functions as F

from vitrina.plans.crawl import run_crawl
from vitrina.sources.captures import Captures


def test_crawl_is_independent_of_partitioning(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    base = Captures.read(spark, folder)
    spread = Captures(base.index_pages.repartition(5), base.detail_pages.repartition(7, F.rand(3)),
                      base.lookups.repartition(3).orderBy(F.rand(5)))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = run_crawl(spark, base, scratch + "/one", max_pages=None)
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        many = run_crawl(spark, spread, scratch + "/many", max_pages=None)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    for name in ("listings", "rejects", "pages"):
        a, b = one.table(name), many.table(name)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name
