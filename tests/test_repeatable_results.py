"""Results that must not depend on row order, and tables with little in them."""

from pyspark.sql import functions as F

from entree.operators.ordering import next_within_key
from entree.plans.curation import current_records_frame


def test_tied_versions_do_not_depend_on_row_order(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/odd/fna_records.parquet").select("record_id", "loaded_at", "diagnosis", "site_code", "radius_mean")
    one = current_records_frame(rows.orderBy("radius_mean")).fillna(-7.0)
    other = current_records_frame(rows.orderBy(F.desc("radius_mean"))).fillna(-7.0)
    assert one.exceptAll(other).count() == 0 and one.count() == other.count()


def test_next_value_of_a_large_key_equals_lead(spark):
    rows = spark.range(400_000).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("k"), (F.xxhash64("id") % 90_000).alias("t"), F.repeat(F.lit("x"), 20).alias("pad"))
    rows.createOrReplaceTempView("rows_with_a_large_key")
    want = spark.sql("select id, lead(t) over (partition by k order by t, id) as nxt from rows_with_a_large_key")
    for partitions in (8, 60):
        got = next_within_key(rows.repartition(partitions), "k", ["t", "id"], "t", "nxt", F.floor(F.col("t") / 5000)).select("id", "nxt")
        assert got.exceptAll(want).count() == 0 and got.count() == 400_000
