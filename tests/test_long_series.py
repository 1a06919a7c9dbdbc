"""Series cut into ranges have the same model rows as whole ones."""

import pytest
from pyspark.sql import functions as F

from oracle import data_root, same_rows
from pricewise.models import scoring as SC
from pricewise.operators.indicators import FEATURE_COLUMNS
from pricewise.operators.long_series import distinct_bars, long_model_rows
from pricewise.sources import tables


@pytest.mark.parametrize("range_bars", [7, 500])
def test_ranges_give_the_rows_of_whole_series(spark, tmp_path, range_bars):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    raw = tables.second_bars(spark, data_root("sf0.01")).where("bar_start < '2021-01-04 15:30:00'")
    bars = distinct_bars(raw.union(raw.withColumn("name", F.lit("B")).limit(900)))
    columns = [*SC.ROW_COLUMNS, *FEATURE_COLUMNS]
    whole = SC.prepare(bars, SC.EVALUATION_PRESET).select(*columns).collect()
    cut = long_model_rows(bars, 50, 0.8, 5, range_bars).select(*columns).collect()
    assert len(whole) > 800 and same_rows([tuple(r) for r in cut], [tuple(r) for r in whole]) is None
