"""Small tables for the tests."""


def lines_df(spark, lines):
    return spark.createDataFrame([(v,) for v in lines], "value string")
