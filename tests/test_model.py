import math

import pytest
from pyspark.sql import functions as F
from emberwx.plans import table_queries as q


def test_split_is_complete_stable_and_partition_independent(spark, sf_mid):
    split = q.fire_split(spark, sf_mid).cache()
    n = split.count()
    test_share = split.where(F.col("split") == "test").count() / n
    assert split.where(~F.col("split").isin("train", "test")).count() == 0
    assert abs(test_share - 0.2) <= 0.03
    again = q.fire_split(spark, sf_mid).repartition(7)
    assert split.exceptAll(again).count() == 0
    split.unpersist()
