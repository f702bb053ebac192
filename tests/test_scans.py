"""Jobs over the wide sales table read only the days they need."""

import re

from mercato.plans import retail
from mercato.sources.tables import read_table


def days_read(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    relation = next(line for line in plan.splitlines() if "Relation" in line)
    kept = next(line for line in plan.splitlines() if "Project" in line and "array(d_" in line)
    assert relation
    return len(re.findall(r"d_\d+#", kept[kept.index("array(") :]))


def test_backtest_reads_window_and_lookback_days(spark, sf0001):
    spark.conf.set("spark.sql.debug.maxToStringFields", 5000)
    sales = read_table(spark, sf0001, "store_sales")
    assert days_read(retail.backtest_errors(sales, [1000])) == 58
    assert days_read(retail.backtest_errors(sales, [1000 - 28 * k for k in range(4)])) == 142
    assert days_read(retail.naive_forecast(sales, read_table(spark, sf0001, "forecast_template"))) == 30
