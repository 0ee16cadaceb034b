"""Column rules on small rows built by the tests, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from jobloom.functions import vocab
from jobloom.functions.text import ascii_digits, percent_encode, skill_key, strip_array, strip_unicode
from jobloom.functions.values import (
    iso_date,
    jalali_to_gregorian_year,
    job_id_from_url,
    resolve_href,
    salary_bounds,
    strip_query,
    website,
)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_salary_ranges_digits_and_separators(spark):
    texts = ["45 - 60 میلیون تومان", "۴۵ - ٦٠", "12.5", "15,000,000", "توافقی", None, "", " از 26 تا 53 میلیون "]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    lo, hi = salary_bounds("v")
    rows = df.select(lo, hi).collect()
    million = Decimal(1_000_000)
    assert (rows[0][0], rows[0][1]) == (45 * million, 60 * million)
    assert (rows[1][0], rows[1][1]) == (45 * million, 60 * million)
    assert (rows[2][0], rows[2][1]) == (Decimal("12500000.00"), Decimal("12500000.00"))
    assert (rows[3][0], rows[3][1]) == (15 * million, Decimal("0.00"))
    assert [tuple(r) for r in rows[4:7]] == [(None, None)] * 3
    assert (rows[7][0], rows[7][1]) == (26 * million, 53 * million)


def test_salary_too_large_for_money_is_null(spark):
    df = spark.createDataFrame([("9999999999",)], "v string")
    lo, hi = salary_bounds("v")
    assert df.select(lo, hi).first() == (None, None)


def test_iso_dates_as_written(spark):
    values = ["2026-06-22T12:42:42", "2026-06-22T01:00:00+03:30", "2026-12-25T15:57:10.354Z", "20260711",
              "2026-02-30", "1405/03/15", "2026-06-22Tjunk", "2026", None, "2026-06-22"]
    got = one_column(spark, values, iso_date)
    assert got == [dt.date(2026, 6, 22), dt.date(2026, 6, 22), dt.date(2026, 12, 25), dt.date(2026, 7, 11),
                   None, None, None, None, None, dt.date(2026, 6, 22)]


def test_trim_keeps_zero_width_non_joiner(spark):
    got = one_column(spark, ["  عنوان ", "\tx\n", "‌x‌", None], strip_unicode)
    assert got == ["عنوان", "x", "‌x‌", None]


def test_strip_array_empty_becomes_null(spark):
    df = spark.createDataFrame([([" a ", "b"],), ([],), (None,)], "v array<string>")
    assert [r[0] for r in df.select(strip_array("v")).collect()] == [["a", "b"], None, None]


def test_digits_to_ascii(spark):
    assert one_column(spark, ["۱۳۸۲", "١٣٨٢", "x9"], ascii_digits) == ["1382", "1382", "x9"]


def test_gender_tokens(spark):
    got = one_column(spark, ["فقط خانم", "ترجیحاً آقا", "خانم و آقا", "مهم نیست", None, ""], vocab.gender)
    assert got == ["FEMALE", "MALE", "ANY", "UNKNOWN", "UNKNOWN", "UNKNOWN"]


def test_company_size_first_match_wins(spark):
    got = one_column(spark, ["11 تا 50 نفر", "501 تا 1000 نفر", "بیش از 1000 نفر", "۱ تا ۱۰", "نامشخص", None],
                     vocab.company_size)
    assert got == ["SIZE_11_50", "SIZE_1_10", "UNKNOWN", "SIZE_1_10", "UNKNOWN", "UNKNOWN"]


def test_jalali_year(spark):
    got = one_column(spark, ["1382", "2003", "۱۳۷۵", "سال ۸۰", "", None, " 1360 "], jalali_to_gregorian_year)
    assert got == [2003, 2624, 1996, None, None, None, 1981]


def test_website_prefix_is_case_sensitive(spark):
    got = one_column(spark, ["example.test", "http://a.test", "HTTPS://b.test", "", None, " c.test "], website)
    assert got == ["https://example.test", "http://a.test", "https://HTTPS://b.test", None, None, "https:// c.test"]


def test_job_id_from_url(spark):
    got = one_column(spark, ["https://x.test/jobs/7/9/slug", "https://x.test/p/abc/", "https://x.test",
                             "https://x.test/jobs/123"], job_id_from_url)
    assert got == ["9", "abc", "x.test", "123"]


def test_percent_encoding_of_keywords(spark):
    got = one_column(spark, ["طراح  سایت", "C# / .NET", "R&D", "a~b*c+d", "UI/UX"], percent_encode)
    assert got == ["%D8%B7%D8%B1%D8%A7%D8%AD%20%20%D8%B3%D8%A7%DB%8C%D8%AA", "C%23%20%2F%20.NET", "R%26D",
                   "a~b%2Ac%2Bd", "UI%2FUX"]


def test_skill_key_keeps_punctuation(spark):
    got = one_column(spark, [" Node.js ", "node.JS", "NodeJS", "  Machine   Learning "], skill_key)
    assert got == ["node.js", "node.js", "nodejs", "machine learning"]


def test_resolve_and_strip_links(spark):
    df = spark.createDataFrame([
        ("/jobs/1/x?row=1&ref=kw",), ("https://other.test/jobs/2/y#top",), ("jobs/3/z",),
        ("//cdn.test/a",), ("/a/b/../c/./d?q",)], "h string")
    out = df.select(strip_query(resolve_href(F.col("h"), F.lit("https://www.site.test"))).alias("u")).collect()
    assert [r.u for r in out] == ["https://www.site.test/jobs/1/x", "https://other.test/jobs/2/y",
                                  "https://www.site.test/jobs/3/z", "https://cdn.test/a", "https://www.site.test/a/c/d"]


def test_vocabulary_lookup_is_exact(spark):
    df = spark.createDataFrame([("تمام وقت",), (" تمام وقت",), ("پروژه‌ای",), (None,)], "v string")
    got = [r[0] for r in df.select(vocab.lookup(vocab.EMPLOYMENT_TYPES, "v", default=None)).collect()]
    assert got == ["FULL_TIME", None, "PROJECT_BASED", None]
