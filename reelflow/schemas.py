"""Schemas of the data sets the jobs exchange, declared once."""

from pyspark.sql import types as T

# One line of a text input, without its line break.
LINES = T.StructType([T.StructField("value", T.StringType())])

# Catalog export columns, in file order; every field but the id stays text.
CATALOG_COLUMNS = ["id", "title", "genres", "subscription_price", "release_date", "country"]

CATALOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("subscription_price", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

# The catalog after price cleaning.
CLEAN_CATALOG = T.StructType(
    [f if f.name != "subscription_price" else T.StructField(f.name, T.DoubleType()) for f in CATALOG]
)

PLAY_COLUMNS = ["user_id", "movie_id", "duration_watched", "timestamp"]

PLAYS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("duration_watched", T.LongType()),
        T.StructField("timestamp", T.StringType()),
    ]
)


def warehouse_schema(catalog: T.StructType = CATALOG) -> T.StructType:
    """Enriched plays plus the play year: the rows of the Parquet warehouse."""
    return T.StructType(list(PLAYS) + list(catalog) + [T.StructField("year", T.IntegerType())])


WAREHOUSE = warehouse_schema(CATALOG)
CLEAN_WAREHOUSE = warehouse_schema(CLEAN_CATALOG)

# Warehouse rows as they lie in the files: rows appended by a stream also name the
# micro-batch that wrote them.
LOAD = T.StructField("load", T.StringType())
STORED_WAREHOUSE = T.StructType([*WAREHOUSE, LOAD])

# The copy for outside readers: a pseudonym in place of the user.
SHARED_WAREHOUSE = T.StructType([T.StructField("viewer", T.StringType()), *WAREHOUSE.fields[1:]])
