"""Text expressions against Python's own implementations on many generated strings."""

import html
import html.entities
import random

import regex
from pyspark.sql import functions as F

from geoevents.functions import text as T

# Fragments mixed at random into made-up test strings.
PIECES = ["&amp;", "&lt;", "&gt;", "&quot;", "&#39;", "&eacute;", "&eacute", "&nbsp;", "&#233;", "&#x1F600;",
          "&amp;lt;", "&", ";", "#", "##", "#Storm", "x#y", "@bob", "a@b.com", "@", "_", "é", "😀", " ", "  ",
          "\n", "aaaa", "!!!!!", "1000", "ß", "İ", "word", "&copy", "&notit;", "&#0;", "&#128;"]


def strings(n=600, seed=7):
    rnd = random.Random(seed)
    return ["".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, 12))) for _ in range(n)]


def test_every_reference_is_decoded(spark):
    references = [f"&{name}" for name in html.entities.html5] + [f"&{name}x;" for name in ("amp", "notit", "copy", "AMPER", "x", "")]
    references += [f"&#{n};" for n in [*range(0, 300), 0xD7FF, 0xD800, 0xDFFF, 0xFDD0, 0xFFFE, 0xFFFF, 0x1F600, 0x10FFFF, 0x110000, 10 ** 30]]
    references += [f"&#x{n:X}" for n in (0x80, 0x9F, 0x1F600, 0x1FFFE, 1 << 90)] + ["&#", "&#x;", "&#x00000000000000000000041;"]
    df = spark.createDataFrame([(f"a{r} b{r}",) for r in references], "t string")
    wrong = [(r["t"], r["u"]) for r in df.select("t", T.html_unescape(F.col("t")).alias("u")).collect() if r["u"] != html.unescape(r["t"])]
    assert not wrong


def test_text_functions_match_python(spark):
    values = strings()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r["i"]: r for r in df.select(
        "i", T.html_unescape(F.col("t")).alias("u"), T.reduce_lengthening(F.col("t")).alias("l"),
        T.hashtags(F.col("t")).alias("h"), T.strip_handles(F.col("t")).alias("s")).collect()}
    hashtag = regex.compile(r"(?<![\p{L}\p{Nd}_&])#[\p{L}\p{Nd}_]+")
    handle = regex.compile(T.HANDLE)
    for i, v in enumerate(values):
        assert got[i]["u"] == html.unescape(v), v
        assert got[i]["l"] == regex.sub(r"(?s)(.)\1{3,}", r"\1\1\1", v), v
        assert got[i]["h"] == hashtag.findall(v), v
        assert got[i]["s"] == handle.sub(" ", v), v
