"""Values that look almost right: trailing text, impossible seconds, stray white space."""

from __future__ import annotations

from pyspark.sql import functions as F

from barlytics.functions.numeric import parse_decimal
from barlytics.functions.rules import position_size
from barlytics.functions.timefmt import format_compact_time, parse_compact_time
from barlytics.operators.bars import normalize_request
from barlytics.schemas import TABLES
from barlytics.sources.pages import page_status


def value(spark, column):
    return spark.range(1).select(column).first()[0]


def test_a_trailing_newline_is_no_part_of_a_number_or_time(spark):
    assert value(spark, parse_decimal(F.lit("12"))) == 12.0
    assert value(spark, parse_decimal(F.lit("12\n"))) is None
    assert value(spark, parse_compact_time(F.lit("20250310093000\n"))) is None
    assert value(spark, parse_compact_time(F.lit("20250310093060"))) is None


def test_cursor_text_does_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert value(spark, format_compact_time(F.expr("timestamp_ntz'2025-03-09 02:45:00'"))) == "20250309024500"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_an_atr_too_small_to_move_the_price_gives_no_size(spark):
    assert value(spark, position_size(F.lit(123.45), F.lit(1e-15))) is None


def test_requests_lose_any_white_space_around_names(spark):
    row = normalize_request(spark.createDataFrame([("\tnxa \n", " qzvx\t")], "exchange string, symbol string")).first()
    assert tuple(row) == ("NXA", "QZVX")


def test_text_after_the_json_object_makes_a_page_unusable(spark):
    body = '{"output1": {"next": ""}, "output2": [{"last": "1"}]}'
    pages = spark.createDataFrame([(i, 200, b) for i, b in enumerate([body, body + " xx", body + "," + body])], "page_id long, status int, body string")
    for field in TABLES["quote_pages"]:
        if field.name not in pages.columns:
            pages = pages.withColumn(field.name, F.lit(None).cast(field.dataType))
    assert [r.ok for r in page_status(pages).orderBy("page_id").collect()] == [True, False, False]
