"""Region boxes, dictionaries for tags, lemmas and entities, sampling and heavy hitters."""

from collections import Counter

from pyspark.sql import functions as F

from geoevents.operators import annotate as A
from geoevents.operators.heavy_hitters import daily_heavy_hitters
from geoevents.operators.regions import assign_regions
from geoevents.operators.sampling import sample_n

REGIONS = [("ne_usa", -74.44, 40.23, -73.44, 41.23), ("halden", -74.1, 40.65, -73.8, 40.9),
           ("dateline", 170.0, -20.0, -170.0, 10.0), ("point", -73.95, 40.75, -73.95, 40.75),
           ("world", -180.0, -90.0, 180.0, 90.0)]


def test_regions_edges_overlaps_and_inverted_boxes(spark):
    regions = spark.createDataFrame(REGIONS, "name string, west double, south double, east double, north double")
    points = spark.createDataFrame([(1, -74.44, 40.23), (2, -73.95, 40.75), (3, 175.0, 0.0), (4, None, None)],
                                   "k long, lon double, lat double")
    for bound in (10**6, 0):
        got = sorted((r["k"], r["region"]) for r in assign_regions(points, regions, max_broadcast=bound).collect())
        assert got == [(1, "ne_usa"), (1, "world"), (2, "halden"), (2, "ne_usa"), (2, "point"), (2, "world"),
                       (3, "world")]


def test_entities_longest_then_leftmost(spark):
    gaz = spark.createDataFrame([("Halden", "LOCATION"), ("Halden City", "LOCATION"),
                                 ("Halden City Herald", "ORGANIZATION"), ("Vantor Bridge", "LOCATION"),
                                 ("Vantor Bridge", "ORGANIZATION"), ("Port  Sorrel", "LOCATION"),
                                 ("halden city", "LOCATION")], "phrase string, tag string")
    posts = spark.createDataFrame([(1, "the Halden City Herald says Halden City, Vantor Bridge Port Sorrel halden")],
                                  "k long, text string")
    got = [(r["position"], r["token"], r["tag"]) for r in
           A.entity_tokens(posts, ["k"], F.col("text"), gaz).orderBy("position").collect()]
    # "City," keeps its comma, so position 6 only matches the one-word phrase.
    assert got == [(2, "Halden", "ORGANIZATION"), (3, "City", "ORGANIZATION"), (4, "Herald", "ORGANIZATION"),
                   (6, "Halden", "LOCATION"), (8, "Vantor", "LOCATION"), (9, "Bridge", "LOCATION"),
                   (10, "Port", "LOCATION"), (11, "Sorrel", "LOCATION")]


def test_mentions_merge_runs(spark):
    tagged = spark.createDataFrame([(1, 2, "Halden", "ORG"), (1, 3, "City", "ORG"), (1, 5, "Lowmere", "LOC"),
                                    (1, 6, "Ada", "PER"), (1, 7, "Kervell", "PER")],
                                   "k long, position int, token string, tag string")
    got = sorted((r["mention"], r["tag"]) for r in A.mentions(tagged, ["k"]).collect())
    assert got == [("Ada Kervell", "PER"), ("Halden City", "ORG"), ("Lowmere", "LOC")]


def test_lemmas_pick_smallest(spark):
    lemmas = spark.createDataFrame([("geese", "goose"), ("axes", "axis"), ("axes", "axe"), ("axes", "axe")],
                                   "form string, lemma string")
    tokens = spark.createDataFrame([(1, "geese"), (2, "axes"), (3, "Geese")], "position int, token string")
    got = {r["position"]: r["lemma"] for r in A.lemmatize(tokens, lemmas).collect()}
    assert got == {1: "goose", 2: "axe", 3: "Geese"}


def test_pos_tags(spark):
    lex = spark.createDataFrame([("storm", "NN"), ("the", "DT"), ("run ", "VB")], "token string, tag string")
    tokens = spark.createDataFrame([(1, "#Storm"), (2, "the"), (3, "Storm"), (4, "run"), (5, "Halden"),
                                    (6, "walking"), (7, "42"), (8, "!")], "position int, token string")
    got = {r["position"]: r["tag"] for r in A.pos_tag(tokens, lex).collect()}
    assert got == {1: "HT", 2: "DT", 3: "NN", 4: "VB", 5: "NNP", 6: "VBG", 7: "CD", 8: "."}


def test_sample_is_a_function_of_the_table(spark):
    df = spark.range(0, 500).select((F.col("id") % 250).alias("v"), F.lit("x").alias("s"))
    a = sorted(sample_n(df, 30, 0).collect())
    b = sorted(sample_n(df.repartition(7), 30, 0).collect())
    assert a == b and len(a) == 30
    counts = Counter(r["v"] for r in a)
    assert max(counts.values()) <= 2
    assert sample_n(df.limit(5), 30, 0).count() == 5


def test_heavy_hitters_within_bounds(spark):
    rows = [("d1", "#a")] * 300 + [("d1", "#b")] * 30 + [("d1", f"#t{i}") for i in range(2000)]
    rows += [("d2", "#c")] * 50
    df = spark.createDataFrame(rows, "day string, tag string").repartition(5)
    got = {(r["day"], r["tag"]): r["count"] for r in daily_heavy_hitters(df, "day", "tag", 0.01, 0.0025).collect()}
    total = 2330
    assert ("d1", "#a") in got and abs(got[("d1", "#a")] - 300) <= 0.005 * total
    assert ("d1", "#b") in got
    assert not any(t.startswith("#t") for _, t in got)
    assert got[("d2", "#c")] == 50


def test_inline_and_joined_annotation_agree(spark, sf0001):
    from geoevents.functions import text as T
    from geoevents.plans import text
    posts = text.archive(spark, sf0001)
    dicts = [text.side_table(spark, sf0001, n) for n in ("lexicon", "lemmas", "gazetteer")]
    inline = text.annotations(posts, text.ARCHIVE_KEY, "tweet", *dicts)
    joined = text.joined_annotations(posts, text.ARCHIVE_KEY, T.social_tokens(T.clean_social_text(F.col("tweet"))),
                                     *dicts)
    cols = text.ARCHIVE_KEY + ["hashtags", "terms", "entities"]
    assert sorted(inline.select(*cols).collect()) == sorted(joined.select(*cols).collect())


def test_context_chooses_between_listed_tags(spark):
    lexicon = spark.createDataFrame([("the", "DT"), ("a", "DT"), ("we", "PRP"), ("they", "PRP"), ("house", "NN"), ("road", "NN"), ("see", "VBP"),
                                     ("close", "VBP"), ("flood", "NN"), ("flood", "VBP"), ("streets", "NNS")], "token string, tag string")
    texts = ["the house", "a road", "we see the road", "they close a house", "the flood", "they flood the streets", "Flood", ""]
    rows = [(k, position, token) for k, text in enumerate(texts) for position, token in enumerate(text.split(), 1)]
    tagged = A.possible_tags(spark.createDataFrame(rows, "k int, position int, token string"), ["k"], lexicon)
    found = {r["k"]: [(t["token"], t["tag"]) for t in r["tokens"]] for r in A.likeliest_tags(tagged, A.tag_transitions(tagged)).collect()}
    assert found[4] == [("the", "DT"), ("flood", "NN")]
    assert found[5] == [("they", "PRP"), ("flood", "VBP"), ("the", "DT"), ("streets", "NNS")]
    assert [len(found[k]) for k in range(7)] == [2, 2, 4, 4, 2, 4, 1]
