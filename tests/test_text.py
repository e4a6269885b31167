"""Text expressions: entities, handles, lengthening, hashtags and tokens."""

from pyspark.sql import functions as F

from geoevents.functions import text as T


def apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_html_unescape_one_pass(spark):
    got = apply(spark, T.html_unescape, ["&amp;lt; &quot; &eacute;", "a &amp; b", "&nbsp;x&#39;", "no refs", None,
                                         "&amp", "fish &chips"])
    assert got == ['&lt; " é', "a & b", "\xa0x'", "no refs", None, "&", "fish &chips"]


def test_strip_handles_keeps_email(spark):
    got = apply(spark, T.strip_handles, ["@bob hi", "mail me at bob@example.com", "x@y", "@abcdefghijklmnopq rest",
                                         "@abcdefghijklmno@x"])
    assert got[0] == "  hi"
    assert got[1] == "mail me at bob@example.com"
    assert got[2] == "x@y"
    assert got[3] == " pq rest"
    assert got[4] == "@abcdefghijklmno@x"


def test_reduce_lengthening(spark):
    assert apply(spark, T.reduce_lengthening, ["waaaaay!!!!! 100000", "aaa", "😀😀😀😀😀"]) == \
        ["waaay!!! 1000", "aaa", "😀😀😀"]


def test_hashtags(spark):
    got = apply(spark, T.hashtags, ["#Storm hits #NYC_2024, a#b &#39; #é #_x ##y", None])
    assert got[0] == ["#Storm", "#NYC_2024", "#é", "#_x", "#y"]
    assert got[1] is None


def test_social_tokens(spark):
    cleaned = T.clean_social_text(F.col("t"))
    df = spark.createDataFrame([("@bob Sooooo bad :( #Storm don't http://t.co/x",)], "t string")
    tokens = df.select(T.social_tokens(cleaned)).first()[0]
    assert tokens == ["Sooo", "bad", ":(", "#Storm", "don't", "http://t.co/x"]


def test_social_tokens_with_marks_inside(spark):
    text = "8pm 8:30 8/10 do: ok:) don't so... :-D www.x.example/a #a_1 a<3b 3.5!!"
    assert apply(spark, T.social_tokens, [text]) == [[
        "8pm", "8:30", "8/10", "do", ":", "ok", ":)", "don't", "so", "...", ":-D", "www.x.example/a", "#a_1", "a", "<3", "b", "3.5", "!!"]]


def test_whitespace_tokens(spark):
    assert apply(spark, T.whitespace_tokens, ["  a  b\tc\n", ""]) == [["a", "b", "c"], []]
