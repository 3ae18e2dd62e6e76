"""Parsers, features and signals on small hand-written inputs, with the rows they must give."""

import datetime as dt
import os
import tempfile

import pytest

from galecast.lake import Lake
from galecast.plans.stages import DEFAULT_AS_OF
from galecast.sources import advisories, best_track, prices, weather
from galecast.streaming import jobs as sj

NOW = dt.datetime(2030, 1, 7)
ITEM = ("<item><title>HURRICANE IDA ADVISORY 7</title><guid> AL1 </guid><pubDate>Mon, 07 Jan 2030 00:00:00 GMT</pubDate>"
        "<adv:lat>29.8N</adv:lat><adv:lon>93.3W</adv:lon><adv:wind>80</adv:wind></item>")


def rss(channel, after=""):
    """A made-up feed document."""
    return f'<?xml version="1.0"?><rss xmlns:adv="https://a.invalid"><channel>{channel}</channel></rss>{after}'


def test_advisory_documents(spark):
    bodies = [rss(f"<!-- <item><title>old</title></item> -->{ITEM}"), rss(ITEM, "\n<!-- end -->\n"), rss(ITEM, " text"), rss(ITEM, "<rss/>"),
              "<rss><!-- <channel></channel> --></rss>", rss(""), rss("<item><title>No current storms</title></item>"), "", "<rss><channel>"]
    feeds = spark.createDataFrame([(i, "atlantic", NOW, b) for i, b in enumerate(bodies)], sj.FEED_SCHEMA)
    rows = advisories.advisory_rows(feeds).orderBy("feed_id").collect()
    assert [tuple(r) for r in rows] == [
        (i, "AL1", "IDA", "HURRICANE IDA ADVISORY 7", "Mon, 07 Jan 2030 00:00:00 GMT", "29.8N", "93.3W", "80", ITEM, NOW) for i in (0, 1)]
    rejects = {r.feed_id: r.reason for r in advisories.quarantine(feeds).collect()}
    assert rejects == {2: "unreadable", 3: "unreadable", 4: "no_channel", 5: "no_items", 6: "placeholder_only", 7: "unreadable", 8: "unreadable"}


def test_marks_inside_cdata_and_document_types_are_no_markup(spark):
    def item(description):
        return ITEM.replace("</guid>", f"</guid><description>{description}</description>")

    items = [item(f"<![CDATA[{text}]]>") for text in ("ends with </rss> tag", "an <!-- open mark", "</item> and --> here", "<channel>")]
    bodies = [rss("".join(items)), "<!DOCTYPE rss>" + rss(ITEM)[21:], '<?xml version="1.0"?>\n<!DOCTYPE rss [<!ENTITY x "y">]>\n' + rss(ITEM)[21:],
              rss(f"<!-- <![CDATA[ -->{ITEM}<!-- ]]> -->"), "<rss><![CDATA[<channel></channel>]]></rss>"]
    feeds = spark.createDataFrame([(i, "atlantic", NOW, b) for i, b in enumerate(bodies)], sj.FEED_SCHEMA)
    found = sorted((r.feed_id, r.storm_id, r.raw_xml) for r in advisories.advisory_rows(feeds).collect())
    assert found == sorted([*((0, "AL1", xml) for xml in items), (1, "AL1", ITEM), (2, "AL1", ITEM), (3, "AL1", ITEM)])
    assert [(r.feed_id, r.reason) for r in advisories.quarantine(feeds).collect()] == [(4, "no_channel")]


def test_price_and_weather_bodies_must_be_whole_json(spark):
    data = '{"response":{"data":[{"period":"2030-01-07","value":"2.5"},{"period":"2029-12-31","value":"NA"}]}}'
    payloads = spark.createDataFrame([(i, "S", "gulf", 2, "u", NOW, b) for i, b in enumerate([data, data + " x", data + "}", data[:-1], ""])],
                                     sj.PAYLOAD_SCHEMA)
    series = spark.createDataFrame([("S", "gulf", "regular", "d")], "series_id string, region string, grade string, description string")
    assert [(r.payload_id, r.period, r.grade, r.price_usd) for r in prices.price_rows(payloads, series).collect()] == [(0, "2030-01-07", "regular", 2.5)]
    sky = spark.createDataFrame([(i, "Port", NOW, b) for i, b in enumerate(['{"current":{"weather_code":3}}', "{} {}", "[1]", "{"])],
                                "payload_id long, site_name string, observed_at timestamp, body string")
    sites = spark.createDataFrame([("Port", 1.0, 2.0, "gulf", 0)], "site_name string, lat double, lon double, region string, utc_offset_min int")
    assert sorted((r.payload_id, r.ok, r.weather_code) for r in weather.weather_rows(sky, sites).collect()) == [
        (0, True, 3), (1, False, None), (2, False, None), (3, False, None)]


def test_track_lines_take_the_header_above_them(spark):
    lines = ["20200101, 0000, , TS, 1.0N, 2.0W, 40, 1,", "AL012020, ANA, 2,", "20200101, 600, , TS, 1.0N, 2.0W, 40, 1,", "",
             "20200101, 1200, , TS, 1.0N, 2.0W, -999, 1,", "EP022020,  , 1,", "20200102, 0, L, HU, 3.0S, 4.0E, 90, 1,\r"]
    table = spark.createDataFrame([(i, "f.txt", 10 * i, t) for i, t in enumerate(lines)], "line_id long, file_name string, line_no long, line string")
    for block in (1000, 7):
        got = best_track.track_rows(table.repartition(3), DEFAULT_AS_OF, block).orderBy("line_no")
        assert [tuple(r) for r in got.select("line_no", "storm_id", "storm_name", "pub_date", "lat", "wind_speed_kt").collect()] == [
            (20, "AL012020", "ANA", "20200101 0600", "1.0N", "40"), (60, "EP022020", "UNNAMED", "20200102 0000", "3.0S", "90")]


@pytest.fixture
def lake(spark):
    return Lake(spark, tempfile.mkdtemp(prefix="galecast-lake-"))


def test_an_interrupted_version_is_written_anew(spark, lake):
    lake.write_version(spark.range(3), "serving", "t", tag=0)
    lake.write_version(spark.range(5), "serving", "t", tag=1)
    os.unlink(os.path.join(lake.path("serving", "t"), "v=000000000001", "_SUCCESS"))  # as a crash leaves it
    assert lake.read_latest("serving", "t", spark.range(1).schema).count() == 3
    assert lake.write_version(spark.range(6), "serving", "t", tag=1)[1] == 6
    assert lake.write_version(spark.range(9), "serving", "t", tag=1)[1] == 0
    assert lake.read_latest("serving", "t", spark.range(1).schema).count() == 6


def forget_last_batch(lake, name):
    """Remove the commit of a stream's last batch, so that the next run replays it."""
    folder = os.path.join(lake.path("_checkpoints", name), "commits")
    last = max((f for f in os.listdir(folder) if f.isdigit()), key=int)
    os.unlink(os.path.join(folder, last))
    if os.path.exists(crc := os.path.join(folder, f".{last}.crc")):
        os.unlink(crc)


def test_a_replayed_poll_keeps_track_points(spark, lake):
    landing = tempfile.mkdtemp(prefix="galecast-landing-")
    spark.createDataFrame([(1, "atlantic", NOW, rss(ITEM))], sj.FEED_SCHEMA).coalesce(1).write.parquet(f"{landing}/a")
    read = lambda: sj.published_track(lake).read().count()
    assert sj.stream_snapshot_upsert(spark, f"{landing}/*", lake).count() == 1 and read() == 1
    forget_last_batch(lake, "snapshot_upsert")
    assert sj.stream_snapshot_upsert(spark, f"{landing}/*", lake).count() == 1 and read() == 1


def test_an_empty_signal_file_keeps_alerts(spark, lake):
    landing = tempfile.mkdtemp(prefix="galecast-landing-")
    log = spark.createDataFrame([(1, NOW, "BUY", 0.9, 0.65, None)], sj.SIGNAL_LOG_SCHEMA).coalesce(1)
    log.write.parquet(f"{landing}/a")
    assert sj.stream_buy_alerts(spark, f"{landing}/*", lake).count() == 1
    log.where("false").write.parquet(f"{landing}/b")
    assert sj.stream_buy_alerts(spark, f"{landing}/*", lake).count() == 1
