"""Fixed schemas of the tables the jobs read and write. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

RESULT_ROW = T.StructType([
    T.StructField("placement", T.IntegerType()),
    T.StructField("dog_call_name", T.StringType()),
    T.StructField("points", T.IntegerType()),
    T.StructField("faults", T.IntegerType()),
    T.StructField("time", T.StringType()),
    T.StructField("start_number", T.IntegerType()),
    T.StructField("handler", T.StringType()),
    T.StructField("dog_full_name", T.StringType()),
    T.StructField("dog_breed", T.StringType()),
])

SECTION = T.StructType([
    T.StructField("sok", T.StringType()),
    T.StructField("domare", T.ArrayType(T.StringType())),
    T.StructField("tabell", T.ArrayType(RESULT_ROW)),
])

# One archived competition (a row of the results archive).
RESULT_SNAPSHOT = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("datum", T.StringType()),
    T.StructField("plats", T.StringType()),
    T.StructField("typ", T.StringType()),
    T.StructField("klass", T.StringType()),
    T.StructField("arrangor", T.StringType()),
    T.StructField("anordnare", T.StringType()),
    T.StructField("resultat", T.ArrayType(SECTION)),
])

SUBPAGE = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("button_id", T.StringType()),
    T.StructField("onclick", T.StringType()),
])

MANIFEST_SNAPSHOT = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("main_url", T.StringType()),
    T.StructField("subpages", T.ArrayType(SUBPAGE)),
    T.StructField("error", T.StringType()),
    T.StructField("original_text", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("type", T.StringType()),
])

LISTING_RESPONSE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("list_type", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

FETCHED_PAGE = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

# The flat fact table: the row key, then competition, section and dog columns.
ROW_KEY = ["batch_id", "comp_seq", "section_idx", "row_idx"]

PARTICIPANT = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("comp_seq", T.LongType()),
    T.StructField("section_idx", T.IntegerType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("comp_class", T.StringType()),
    T.StructField("comp_date", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("comp_type", T.StringType()),
    T.StructField("organizer", T.StringType()),
    T.StructField("coordinator", T.StringType()),
    T.StructField("search_type", T.StringType()),
    T.StructField("judges", T.StringType()),
    T.StructField("handler", T.StringType()),
    T.StructField("dog_call_name", T.StringType()),
    T.StructField("dog_full_name", T.StringType()),
    T.StructField("dog_breed", T.StringType()),
    T.StructField("start_number", T.IntegerType()),
    T.StructField("placement", T.IntegerType()),
    T.StructField("points", T.IntegerType()),
    T.StructField("faults", T.IntegerType()),
    T.StructField("time_s", T.DoubleType()),
])

PARTICIPANT_COLUMNS = [f.name for f in PARTICIPANT.fields]

# Link found on a listing page.
LINK = T.StructType([
    T.StructField("comp_seq", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("type", T.StringType()),
])
