"""What a diagnosis says about a point, worked out by hand."""

from kneelab.functions import columns


def test_utc_day_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    d = spark.sql("SELECT timestamp_seconds(86400 * 3 - 1) AS t")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert str(d.select(columns.utc_day("t")).first()[0]) == "1970-01-03"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
